"""Test frequent phrases and their scores against brute-force n-gram counts, and check the Misra-Gries error bound."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm import collocations
from cohortwise.llm.bloom import FILTER_BYTES, BloomFilter
from cohortwise.llm.collocations import frequent_phrases, mine_collocations
from cohortwise.llm.misra_gries import COUNTERS, SUMMARY_SCHEMA, FrequentKeys, Summary
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    to_multiset,
    make_overlapping_documents,
    prose,
    table,
)

DOCUMENTS_SCHEMA = "lang string, text string"


def corpus() -> list[tuple]:
    rng = random.Random(3)
    phrases = [
        "New York City",
        "new\tyork  times",
        "é è ê",
        "ha ha ha ha ha ha ha",
        "one, two; three: four! five?",
    ]
    texts = [text for _, text in make_overlapping_documents(size=12)] + [
        " ".join(rng.choices(phrases, k=3)) for _ in range(60)
    ]
    return [
        (rng.choice(["en", "en", "", "und", None]), text)
        for text in texts + EDGE_CASE_TEXTS * 3
    ]


@pytest.mark.parametrize(
    ("settings", "large"), [((4, 5, 2000, 100), False), ((3, 3, 7, 60), True)]
)
def test_collocations_match_brute_force(spark, request, settings, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = table(spark, corpus(), DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(0) for name in [*INTERNAL_COLUMN_NAMES, "phrase", "n"]}
    )
    expected = brute_force.find_collocations(corpus(), *settings)
    assert len(expected) > 20 and to_multiset(
        mine_collocations(docs, *settings).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "filter_bytes", [8, 2**20], ids=["full filter", "sharp filter"]
)
def test_counts_are_exact_across_chunk_boundaries(spark, set_limit, filter_bytes):
    set_limit(COUNTERS, 100_000)
    set_limit(FILTER_BYTES, filter_bytes)
    rng = random.Random(4)
    unpunctuated_text = " ".join(
        rng.choices([letter * 120 for letter in "abcd"], k=40_000)
    )
    docs = [
        ("en", prose(rng, 20_000)),
        ("en", unpunctuated_text),
        ("de", prose(rng, 3_000)),
    ]
    expected = [
        (lang, " ".join(words), len(words), count)
        for lang, counts in brute_force.phrase_counts(docs, 5).items()
        for words, count in counts.items()
        if count >= 9
    ]
    assert to_multiset(
        frequent_phrases(table(spark, docs, DOCUMENTS_SCHEMA), 9).collect()
    ) == to_multiset(expected)


def test_input_without_words_returns_no_phrases(spark):
    for rows in ([], [(None, None), ("en", ""), ("en", ". ,")]):
        assert (
            mine_collocations(table(spark, rows, DOCUMENTS_SCHEMA), 1).collect() == []
        )


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 10**15 + 37
    left_count = 10**13 + 1
    right_count = 3 * 10**13 + 7
    phrase_count = 10**13 - 11
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    counts_df = table(spark, counts, "lang string, phrase string, words int, uses long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert mine_collocations(counts_df).collect() == [
        (
            "en",
            1,
            "x y",
            phrase_count,
            left_count,
            right_count,
            total_words,
            1000 * phrase_count * total_words // (left_count * right_count),
        )
    ]


@given(
    st.lists(st.lists(st.integers(0, 30) | st.just(2**32 - 1), min_size=1), min_size=1),
    st.integers(1, 12),
)
def test_merged_summaries_keep_every_frequent_key(streams, threshold):
    true_counts = Counter(key for stream in streams for key in stream)
    capacity = true_counts.total() // threshold + 1
    summaries = []
    for stream in streams:
        exact_summary = Summary(
            *(
                column.astype(np.uint32)
                for column in np.unique(stream, return_counts=True)
            )
        )
        summaries.append(
            Summary.merge(
                [Summary.unpack(exact_summary.pack(), len(exact_summary.keys))],
                capacity,
            )
        )
    while len(summaries) > 1:
        summaries = [*summaries[2:], Summary.merge(summaries[:2], capacity)]
    keys, counts, error = summaries[0]
    counters = dict(zip(keys.tolist(), counts.tolist()))
    assert len(counters) <= capacity and error < threshold
    assert all(
        count - error <= counters.get(key, 0) <= count
        for key, count in true_counts.items()
    )


def test_finds_frequent_keys_that_occur_once_per_task(spark):
    rng = np.random.default_rng(5)
    finder = FrequentKeys(threshold=50, partitions=3, key_bits=32, backlog=64)
    frequent_slots, rare_slots = (
        finder.slots(rng.integers(2**64, size=size, dtype=np.uint64))
        for size in (20, (50, 400))
    )
    batches = [
        summary
        for task_slots in rare_slots
        for summary in finder.summarize([np.append(task_slots, frequent_slots)])
    ]
    summaries_df = table(
        spark,
        (row.values() for batch in batches for row in batch.to_pylist()),
        SUMMARY_SCHEMA,
    )
    assert {row.slot for row in finder.survivors(summaries_df).collect()} == set(
        frequent_slots.tolist()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = BloomFilter.of(spark.range(30_000)).may_hold(np.arange(130_000))
    assert might_contain[:30_000].all() and might_contain[30_000:].mean() < 0.005
