"""A quality classifier trained on pairwise preferences between documents (Bradley and Terry, 1952).

A document's raw score (``Ranker.merit``) is linear in its text features, and the probability that one document is
preferred to another is the logistic of the difference in raw scores. That defines a ranking but no absolute level,
so the threshold between kept and rejected documents is set at a quantile of the raw scores of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.learning import count_by_class, logistic, sample_per_class, sigmoid
from cohortwise.llm.tasks import with_struct_fields
from cohortwise.workspace import materialize

_SIGNAL_RATIOS = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_sentence_ends", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
    ("1", "n_words"),
)
# Each ratio and its square root. All lie in 0..1, so even very long texts stay close to the training range.
FEATURES = tuple(
    f"{func}({numerator} / greatest({denominator}, 1))"
    for numerator, denominator in _SIGNAL_RATIOS
    for func in ("", "sqrt")
)

# Raw scores are counted in bins of this width, so the quantile is computed from a histogram of bounded size.
_BIN_WIDTH = 2**-6
_MOST_STEPS, _SETTLED = 100, 1e-12


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per entry of ``FEATURES``."""

    weights: tuple[float, ...]

    def merit(self) -> Column:
        return sum(
            F.expr(feature) * weight for feature, weight in zip(FEATURES, self.weights)
        )


def preferences_from_labels(
    labels: DataFrame, most_per_class: int = 10_000, draws: int = 8
) -> DataFrame:
    """Build pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0 from the output of ``resolve_binary_labels``.

    Samples at most ``most_per_class`` documents per label. In each of ``draws`` rounds they are hashed into
    small groups and paired with a document of the other label, so the number of pairs grows linearly.
    """
    class_counts = count_by_class(labels)
    num_groups = max(1, min(*class_counts, most_per_class) // 16)
    sampled = sample_per_class(labels, class_counts, most_per_class).withColumn(
        "draw", F.explode(F.lit(list(range(draws))))
    )
    sampled = sampled.withColumn("lot", F.xxhash64("doc_id", "draw"))

    def collect_shuffled_ids(label: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("label") == label, F.struct("lot", "doc_id")))
        )["doc_id"]

    grouped_ids = sampled.groupBy("draw", F.pmod("lot", F.lit(num_groups))).agg(
        collect_shuffled_ids(1).alias("good"), collect_shuffled_ids(0).alias("bad")
    )
    exploded = grouped_ids.where("size(good) > 0 AND size(bad) > 0").selectExpr(
        "good",
        "bad",
        "explode(sequence(0, greatest(size(good), size(bad)) - 1)) AS turn",
    )
    return exploded.selectExpr(
        "good[turn % size(good)] AS winner", "bad[turn % size(bad)] AS loser"
    )


def fit_ranker(
    signals_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    ridge: float = 1e-5,
) -> Ranker:
    """Fit a ranker to pairs of ``winner`` and ``loser`` ids, using features from the output of ``with_signals``.

    At most ``max_pairs`` pairs are used, sampled by hash. Pairs with an unknown or null id are ignored, and
    features are averaged over rows with the same id. With no pairs, all documents get the same raw score.
    """
    pairs = preferences.select("winner", "loser")
    pairs = materialize(
        pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(max_pairs)
    )
    paired_ids = pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    mean_features = F.array(*(F.avg(F.expr(feature)) for feature in FEATURES)).alias(
        "features"
    )
    doc_features = (
        signals_df.join(F.broadcast(paired_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(mean_features)
    )
    doc_features = doc_features.toArrow().sort_by("doc_id")
    features = (
        doc_features["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    id_pairs = np.array(
        [column.to_numpy() for column in pairs.dropna().toArrow().columns]
    )
    id_pairs = id_pairs[:, np.isin(id_pairs, doc_features["doc_id"]).all(axis=0)]
    winners, losers = np.searchsorted(doc_features["doc_id"], id_pairs)
    return Ranker(
        tuple(
            _minimise_logistic_loss(
                features[winners] - features[losers], ridge
            ).tolist()
        )
    )


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the ridge-penalised mean of log(1 + exp(-difference . weights)) by Newton's method with step halving."""
    num_pairs = max(len(differences), 1)
    num_features = differences.shape[1]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / num_pairs
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(num_features)
    for _ in range(_MOST_STEPS):
        misrank_prob = sigmoid(-differences @ weights)
        gradient = ridge * weights - misrank_prob @ differences / num_pairs
        hessian = (
            ridge * np.eye(num_features)
            + (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _SETTLED:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _score_bin(ranker: Ranker) -> Column:
    return F.floor(ranker.merit() / _BIN_WIDTH).alias("bin")


def calibrate_reject_share(
    signals_df: DataFrame, ranker: Ranker, labels: DataFrame
) -> float:
    """Return the fraction of the corpus to reject that misclassifies the fewest labelled documents.

    Ties between thresholds are broken by taking the middle one. If no document is labelled 0, nothing is rejected.
    """
    binned = signals_df.select("doc_id", _score_bin(ranker))
    label_balance = (
        binned.join(labels, "doc_id").groupBy("bin").agg(F.sum(2 * F.col("label") - 1))
    )
    bins, net_positives = (
        np.array(sorted(label_balance.collect()), np.int64).reshape(-1, 2).T
    )
    extra_errors = np.cumulative_sum(net_positives, include_initial=True)
    best_splits = np.flatnonzero(extra_errors == extra_errors.min())
    if best_splits[0] == 0:
        return 0.0
    num_rejected_bins = best_splits[len(best_splits) // 2]
    threshold = bins[num_rejected_bins - 1 : num_rejected_bins + 1].mean()
    return binned.agg(F.avg((F.col("bin") <= float(threshold)).cast("int"))).first()[0]


def classify_quality(
    signals_df: DataFrame, ranker: Ranker, reject_share: float
) -> DataFrame:
    """Add ``score``, the probability of being preferred to a document at the ``reject_share`` quantile, and
    ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    The quantile is computed over all rows. Documents tied at the quantile, to within 1/64 in raw score, are kept.
    Null and empty texts are scored like any others, with their signals at 0.

    Ids are ignored, and duplicate rows get the same score. Long texts are measured in full, and empty input gives
    empty output. Other columns are preserved, unless an output column of the same name overwrites them.
    """
    histogram = sorted(signals_df.groupBy(_score_bin(ranker)).count().collect()) or [
        (0, 0)
    ]
    bins, row_counts = np.array(histogram, np.int64).T
    num_rejected_bins = np.searchsorted(
        np.cumsum(row_counts), round(reject_share * row_counts.sum()), side="right"
    )
    edges = np.append(bins[:num_rejected_bins][-1:] + 1, bins[num_rejected_bins:][:1])
    score = logistic(ranker.merit() - float(edges.mean() * _BIN_WIDTH))
    return with_struct_fields(
        signals_df,
        F.struct(score.alias("score"), (score >= 0.5).cast("int").alias("predicted")),
    )


def rank_by_labels(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and calibrate a ranker on the output of ``resolve_binary_labels``, then apply ``classify_quality``.

    ``signals_df`` is scanned several times, so materialize it first.
    """
    labels = materialize(
        labels.join(signals_df.select("doc_id"), "doc_id", "left_semi")
    )
    ranker = fit_ranker(signals_df, preferences_from_labels(labels))
    return classify_quality(
        signals_df, ranker, calibrate_reject_share(signals_df, ranker, labels)
    )
