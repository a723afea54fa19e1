import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm.learning import resolve_binary_labels, sample_per_class
from cohortwise.llm.quality_ranker import (
    classify_quality,
    fit_ranker,
    preferences_from_labels,
    rank_by_labels,
)
from cohortwise.llm.quality_rules import Rule, fit_label_model, apply_quality_rules
from cohortwise.llm.signals import with_signals
from cohortwise.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from cohortwise.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    junk,
    make_overlapping_documents,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def graded(spark):
    """Quality signals for 400 texts (every fifth is junk) and the edge-case texts (IDs from 1000)."""
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(90, 300)))
        for doc_id in range(400)
    ]
    return materialize(
        with_signals(
            table(
                spark,
                [*rows, *enumerate(EDGE_CASE_TEXTS, 1000), (None, rows[1][1]), rows[1]],
            )
        )
    )


def test_signals_match_brute_force(spark):
    rows = [*make_overlapping_documents(), (0, prose(random.Random(1), 200_000))]
    actual = with_signals(table(spark, rows)).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (*row, *brute_force.base_signals(row[1])) for row in rows
    )


def test_rules_keep_prose_and_reject_junk_without_labels(graded):
    result_df = apply_quality_rules(graded, fit_label_model(graded))
    kept_by_id = dict(
        result_df.where("doc_id < 400").select("doc_id", "kept").collect()
    )
    assert kept_by_id == {doc_id: doc_id % 5 > 0 for doc_id in range(400)}
    assert result_df.where("doc_id >= 1000").select(
        "base_failed", "kept"
    ).distinct().collect() == [(True, False)]
    assert result_df.where("doc_id IS NULL").first().kept


def test_base_filter_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["r"] * 50,
        unique_words + ["r"] * 51,
    ]
    signals_df = with_signals(table(spark, enumerate(map(" ".join, texts))))
    actual = (
        apply_quality_rules(signals_df, fit_label_model(signals_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in actual] == [True, False, False, True]


def test_label_model_recovers_accuracies_and_overrides_weak_rule(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    y_true = rng.random(20_000) < 0.7
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == y_true[:, None], 1, -1
    ) * (rng.random((20_000, 5)) < 0.8)
    rows = [(*row, 100, 0) for row in votes.tolist()]
    signals_df = table(
        spark,
        rows,
        "a int, b int, c int, d int, e int, n_words long, n_repeat_words long",
    )
    model = fit_label_model(
        signals_df, [Rule(name, name, good=1, bad=-1) for name in "abcde"]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], accuracies, atol=0.03
    )
    flagged_by_weak_rule = (
        apply_quality_rules(signals_df, model)
        .where("a + b + c + d = 4 AND e = -1")
        .first()
    )
    assert flagged_by_weak_rule.kept and flagged_by_weak_rule.objections == ["e"]


def test_resolves_one_label_per_document(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 7),
    ]
    assert sorted(
        resolve_binary_labels(
            table(spark, rows, "doc_id long, toxic int"), "toxic"
        ).collect()
    ) == [(1, 1), (4, 0)]


def test_class_samples_and_preference_pairs_are_capped(spark):
    labels_df = table(
        spark, [(doc_id, int(doc_id >= 10)) for doc_id in range(3000)], LABELS_SCHEMA
    )
    assert dict(
        sample_per_class(labels_df, (10, 2990), 50).groupBy("label").count().collect()
    ) == {0: 10, 1: 50}
    pairs = preferences_from_labels(labels_df, most_per_class=50, draws=2).collect()
    assert len(pairs) == 100 and all(loser < 10 <= winner for winner, loser in pairs)


def test_ranker_classifies_held_out_documents(spark, graded):
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 5 > 0)) for doc_id in [*range(200), 5000]],
        LABELS_SCHEMA,
    )
    ranked = rank_by_labels(graded, labels_df).collect()
    held_out = [row for row in ranked if row.doc_id in range(200, 400)]
    assert [row.predicted for row in held_out] == [
        int(row.doc_id % 5 > 0) for row in held_out
    ]
    assert len(ranked) == graded.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in ranked
    )


def test_quality_threshold_is_corpus_quantile(spark, graded):
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 200, 5)] + [
        (None, 5),
        (7777, 5),
    ]
    ranker = fit_ranker(graded, table(spark, pairs, "winner long, loser long"))
    for quantile in (0.0, 0.1, 0.6, 1.0):
        keep_rate = (
            classify_quality(graded, ranker, quantile)
            .agg(F.avg("predicted"))
            .first()[0]
        )
        assert keep_rate == pytest.approx(1 - quantile, abs=0.02)


@pytest.mark.parametrize("rows", [[], [(1, 1), (2, 1)]])
def test_ranker_keeps_all_documents_without_negative_examples(spark, graded, rows):
    ranked_df = rank_by_labels(graded, table(spark, rows, LABELS_SCHEMA))
    assert ranked_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def make_text_with_phrases(rng: random.Random, *phrases: str) -> str:
    words = prose(rng, rng.randint(30, 120)).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def held_out_accuracy(spark, texts: list[str], config: TrainingConfig):
    """Train on the first 80% of texts and return the model and its holdout accuracy. Every fourth text is toxic."""
    docs_df = table(spark, enumerate(texts))
    train_size = len(texts) * 4 // 5
    model = fit_toxicity(
        docs_df,
        table(spark, [(n, int(n % 4 == 0)) for n in range(train_size)], LABELS_SCHEMA),
        config,
    )
    scored_df = score_toxicity(docs_df.where(f"doc_id >= {train_size}"), model)
    return (
        model,
        scored_df.selectExpr("avg(int(predicted = int(doc_id % 4 = 0)))").first()[0],
    )


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(most_per_class=200, shard_rows=100)]
)
def test_toxicity_model_learns_insults_and_is_sparse(spark, training):
    # The insults are made up for the test.
    rng = random.Random(2)
    insults = ["Grubwit", "snarfer!", "DULLOP", "mudkin"]
    texts = [
        make_text_with_phrases(rng, *rng.choices(insults, k=0 if doc_id % 4 else 2))
        for doc_id in range(800)
    ]
    model, accuracy = held_out_accuracy(spark, texts, training)
    assert accuracy >= 0.99 and len(model.features) < 500
    edge_cases = [
        (None, f"{'the ' * 400_000} grubwit dullop"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    predictions = dict(
        score_toxicity(table(spark, edge_cases), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert predictions == {doc_id: int(doc_id is None) for doc_id, _ in edge_cases}


def test_skip_grams_capture_word_order(spark):
    rng = random.Random(3)
    texts = [
        make_text_with_phrases(
            rng,
            "{1} {0} {2}".format(
                f"x{doc_id}", *(("you", "lump")[:: -1 if doc_id % 4 else 1])
            ),
        )
        for doc_id in range(800)
    ]
    assert held_out_accuracy(spark, texts, TrainingConfig())[1] >= 0.98


def test_toxicity_score_is_neutral_without_labels(spark):
    docs_df = table(spark, make_overlapping_documents())
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA))
    )
    assert scored_df.groupBy("score").count().collect() == [
        (0.5, len(make_overlapping_documents()))
    ]
