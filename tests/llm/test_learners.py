"""Compare the three learned filters with row-by-row reference implementations and check for held-out label leakage."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import jobs, toxicity
from cohortwise.llm.quality_ranker import FEATURES, classify_quality, fit_ranker
from cohortwise.llm.quality_rules import (
    STANDARD_RULES,
    fit_label_model,
    apply_quality_rules,
)
from cohortwise.llm.signals import with_signals
from cohortwise.llm.texts import Texts
from cohortwise.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from cohortwise.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    junk,
    prose,
    table,
    write_corpus,
)


def logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


@pytest.fixture(scope="module")
def measured(spark):
    """Quality signals for texts with varying amounts of junk, so that rules disagree and preferences are noisy."""
    rng = random.Random(4)
    texts = [
        f"{prose(rng, rng.randint(20, 120))} {junk(rng, 10 + doc_id % 4 * 25)}"
        for doc_id in range(120)
    ]
    return materialize(with_signals(table(spark, enumerate(texts + EDGE_CASE_TEXTS))))


def test_posteriors_match_reference_expectation_maximisation(measured):
    def vote(rule, value: float | None) -> int:
        sign = 1 if rule.good > rule.bad else -1
        return (
            0
            if value is None
            else (sign * value >= sign * rule.good) - (sign * value <= sign * rule.bad)
        )

    rows = (
        measured.orderBy("doc_id")
        .selectExpr(*(rule.measure for rule in STANDARD_RULES))
        .collect()
    )
    votes = [list(map(vote, STANDARD_RULES, row)) for row in rows]
    posteriors = [float(-1 not in row) for row in votes]
    for _ in range(500):
        prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        odds = [prior / (1 - prior)] * len(posteriors)
        for rule_votes in zip(*votes):
            covered = [(v, p) for v, p in zip(rule_votes, posteriors) if v]
            sensitivity = (sum(p for v, p in covered if v > 0) + 3.2) / (
                sum(p for _, p in covered) + 4
            )
            specificity = (sum(1 - p for v, p in covered if v < 0) + 3.2) / (
                sum(1 - p for _, p in covered) + 4
            )
            likelihood_ratios = {
                1: sensitivity / (1 - specificity),
                0: 1,
                -1: (1 - sensitivity) / specificity,
            }
            odds = [
                row_odds * likelihood_ratios[v] for row_odds, v in zip(odds, rule_votes)
            ]
        posteriors = [row_odds / (1 + row_odds) for row_odds in odds]
    actual = (
        apply_quality_rules(measured, fit_label_model(measured))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(0.05 < p < 0.95 for p in posteriors) > 3
    assert [row.quality for row in actual] == pytest.approx(posteriors, abs=1e-6)


def test_ranker_matches_pairwise_gradient_descent(spark, measured):
    rng, ridge = random.Random(5), 0.01
    pairs = [
        sorted(rng.sample(range(120), 2), key=lambda doc_id: doc_id % 4)
        for _ in range(300)
    ]
    features = np.array(measured.orderBy("doc_id").selectExpr(*FEATURES).collect())
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(len(FEATURES))
    for _ in range(3_000):
        weights -= ridge * weights - (
            differences.T / (1 + np.exp(differences @ weights))
        ).mean(axis=1)
    ranker = fit_ranker(
        measured, table(spark, pairs, "winner long, loser long"), ridge=ridge
    )
    assert ranker.weights == pytest.approx(weights, abs=1e-5)

    scores = np.array(
        [
            row.score
            for row in classify_quality(measured, ranker, 0.25)
            .orderBy("doc_id")
            .collect()
        ]
    )
    raw_scores = features @ weights
    assert np.log(scores / (1 - scores)) == pytest.approx(
        raw_scores - np.quantile(raw_scores, 0.25), abs=0.03
    )


def extract_features(text: str | None) -> list[int]:
    return toxicity._distinct_features(Texts.of(pa.array([text], pa.string())))[
        1
    ].tolist()


def test_extracts_one_feature_per_distinct_word_bigram_and_skip_gram():
    for text in [*EDGE_CASE_TEXTS, prose(random.Random(1), 60)]:
        words = brute_force.benchmark_words(text)
        pairs = {
            (gap > 1, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])
        }
        assert len(extract_features(text)) == len(set(words)) + len(pairs)


def fit_reference_ftrl(
    shards: list[list[tuple[int, list[int]]]], config: TrainingConfig
) -> dict:
    """Fit FTRL one example at a time and return the log-odds contribution of each feature and the "bias" term."""
    examples = [example for shard in shards for example in shard]
    counts = [
        Counter(f for y, features in examples if y == label for f in features)
        for label in (0, 1)
    ]
    positive_fraction = (counts[1].total() + 1) / (
        counts[0].total() + counts[1].total() + 2
    )
    scales = {"bias": 3.0}
    for feature in counts[0] + counts[1]:
        ratio = (counts[1][feature] / positive_fraction + 4) / (
            counts[0][feature] / (1 - positive_fraction) + 4
        )
        scales[feature] = float(
            np.float32(abs(math.log(ratio)) * (1 if feature < 2**21 else 0.3))
        )

    def soft_threshold(z: float) -> float:
        return math.copysign(max(abs(z) - config.l1_per_epoch, 0), z)

    def learning_rate(n: float) -> float:
        return 1 / ((config.beta + math.sqrt(n)) / config.alpha + config.l2)

    state = {}
    for _ in range(config.epochs):
        shard_results = defaultdict(list)
        for shard in shards:
            shard_state = {}
            for label, features in shard:
                current = {
                    f: shard_state.get(f) or state.get(f, (0, 0))
                    for f in [*features, "bias"]
                }
                weights = {
                    f: -soft_threshold(z) * learning_rate(n)
                    for f, (z, n) in current.items()
                }
                error = (
                    logistic(sum(weight * scales[f] for f, weight in weights.items()))
                    - label
                )
                for f, (z, n) in current.items():
                    new_n = n + (error * scales[f]) ** 2
                    shard_state[f] = (
                        z
                        + error * scales[f]
                        - (new_n**0.5 - n**0.5) / config.alpha * weights[f],
                        new_n,
                    )
            for f, (z, n) in shard_state.items():
                shard_results[f].append((soft_threshold(z), n))
        nonzero = {
            f: [result for result in results if result[0]]
            for f, results in shard_results.items()
        }
        state = {
            f: np.sum(results, axis=0) / [len(shard_results[f]), len(results)]
            for f, results in nonzero.items()
            if results
        }
    return {f: -z * learning_rate(n) * scales[f] for f, (z, n) in state.items()}


@pytest.mark.parametrize("shard_count", [1, 3])
def test_toxicity_scores_match_reference_ftrl(spark, shard_count):
    # The insult is made up for the test.
    rng = random.Random(6)
    config = TrainingConfig(shard_rows=60 // shard_count, l1_per_epoch=0.1, l2=0.5)
    texts = [
        prose(rng, 25) + " you grubwit" * (doc_id % 3 == 0) for doc_id in range(80)
    ]
    docs_df = table(spark, enumerate(texts + EDGE_CASE_TEXTS)).selectExpr(
        "*", "int(doc_id % 3 = 0) AS label"
    )
    shards = [[] for _ in range(shard_count)]
    train_df = docs_df.where("doc_id < 60")
    for row_hash, label, text in sorted(
        train_df.select(F.xxhash64("text", "label"), "label", "text").collect()
    ):
        shards[row_hash % shard_count].append((label, extract_features(text)))
    weights = fit_reference_ftrl(shards, config)

    model = fit_toxicity(docs_df, train_df.drop("text"), config)
    feature_counts = Counter(
        feature for shard in shards for _, features in shard for feature in features
    )
    assert set(model.features) == weights.keys() - {"bias"} and 1 in map(
        feature_counts.get, model.features
    )
    expected = [
        logistic(sum(weights.get(f, 0) for f in [*extract_features(text), "bias"]))
        for text in texts + EDGE_CASE_TEXTS
    ]
    actual = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [(jobs.ranked_quality, 3, 1), (jobs.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, job, folds, fold
):
    rng, results = random.Random(7), []
    documents = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, 60)) for doc_id in range(90)
    ]
    held_out_ids = {
        doc_id
        for doc_id in range(90)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    for flipped_ids in (set(), held_out_ids):
        labels = [
            (doc_id, *[int((doc_id % 4 > 0) != (doc_id in flipped_ids))] * 2)
            for doc_id in range(90)
        ]
        rows = job(
            spark,
            write_corpus(
                spark, tmp_path_factory.mktemp("labels"), documents, labels, []
            ),
        ).collect()
        assert {row.doc_id for row in rows if row.held_out} == held_out_ids and {
            row.predicted for row in rows
        } == {0, 1}
        results.append(to_multiset(rows))
    assert results[0] == results[1]
