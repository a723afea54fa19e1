"""Quality filtering by weak supervision: heuristic rules vote, and their accuracies are estimated from the corpus.

No labels are needed. Expectation-maximisation estimates each rule's accuracy on good and on bad documents
(Dawid and Skene, 1979). A document's posterior then combines all votes, so a single unreliable rule cannot
reject it, while negative votes from a few reliable rules outweigh many rules that detect no problem.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.limits import collect_model
from cohortwise.llm.learning import logistic, sigmoid
from cohortwise.llm.tasks import with_struct_fields


@dataclass(frozen=True)
class Rule:
    """A labelling function over the SQL expression ``measure``.

    Votes 1 at or beyond the ``good`` threshold and -1 at or beyond the ``bad`` threshold. Abstains with 0
    between the two, or when the measure is null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        normalized = (F.expr(self.measure) - self.bad) / (self.good - self.bad)
        return F.when(normalized >= 1, 1).when(normalized <= 0, -1).otherwise(0)


STANDARD_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.05, bad=0.2),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", good=0.7, bad=0.55),
    Rule("function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.08),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 5.5)", good=1.5, bad=2.5
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", good=0.05, bad=0.2),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule("stutter", "try_divide(n_stutters, n_words)", good=0.05, bad=0.15),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=0.82,
        bad=0.72,
    ),
    Rule("closed_lines", "try_divide(n_closed_lines, n_lines)", good=0.7, bad=0.4),
    Rule("sentences", "try_divide(n_sentence_ends, n_words)", good=0.025, bad=0.01),
)

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 4.0
_MOST_ITERATIONS, _SETTLED = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy on good and on bad documents."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and each rule's log-likelihood ratios for votes of 1 and -1."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from all rows of the output of ``with_signals``.

    Spark counts the rows for each vote pattern. The EM iterations need only those counts, of which
    there are at most ``3 ** len(rules)``. Empty input gives the prior accuracies.
    """
    patterns_df = signals_df.groupBy(F.array(*(rule.vote() for rule in rules))).count()
    pattern_counts = sorted(collect_model(patterns_df, "patterns of votes"))
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    row_counts = np.array([count for _, count in pattern_counts], float)
    positive_votes = (votes > 0).astype(float)
    negative_votes = (votes < 0).astype(float)

    def estimate_accuracy(weights: np.ndarray, correct_votes: np.ndarray) -> np.ndarray:
        return (weights @ correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / (
            weights @ (positive_votes + negative_votes) + PRIOR_VOTES
        )

    # Initialize with the classic heuristic filter: a document is good unless some rule votes against it.
    p_good = (~negative_votes.any(axis=1)).astype(float)
    for _ in range(_MOST_ITERATIONS):
        good_share = (row_counts @ p_good + 1) / (row_counts.sum() + 2)
        model = LabelModel(
            tuple(rules),
            good_share,
            estimate_accuracy(row_counts * p_good, positive_votes),
            estimate_accuracy(row_counts * (1 - p_good), negative_votes),
        )
        prior_log_odds, positive_weights, negative_weights = model.evidence()
        p_good, previous = (
            sigmoid(
                prior_log_odds
                + positive_votes @ positive_weights
                + negative_votes @ negative_weights
            ),
            p_good,
        )
        if np.abs(p_good - previous).max(initial=0) < _SETTLED:
            break
    return model


def apply_quality_rules(
    signals_df: DataFrame,
    model: LabelModel,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``quality`` (the posterior probability of being good), ``objections``, ``base_failed`` and ``kept``.

    A text fails the base checks if it has fewer than ``min_words`` words, as null and empty texts do, or if more
    than ``max_repeat_percent`` of its words are in repeated phrases. Any other text is kept if its quality is at
    least ``threshold``. Ids are ignored, and identical texts get identical results.

    Long texts are measured in full, and empty input gives empty output. Other columns are preserved,
    unless an output column of the same name overwrites them.
    """
    log_odds, positive_weights, negative_weights = model.evidence()
    for rule, positive_weight, negative_weight in zip(
        model.rules, positive_weights.tolist(), negative_weights.tolist()
    ):
        log_odds = (
            F.get(
                F.array(F.lit(negative_weight), F.lit(0.0), F.lit(positive_weight)),
                rule.vote() + 1,
            )
            + log_odds
        )
    quality = logistic(log_odds)
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote() < 0, rule.name) for rule in model.rules))
    )
    results = F.struct(
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
        quality.alias("quality"),
        failed_rules.alias("objections"),
    )
    return with_struct_fields(signals_df, results)
