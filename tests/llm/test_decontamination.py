import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import decontamination
from cohortwise.llm.decontamination import INDEX_BYTES, decontaminate, scrub
from cohortwise.llm.fm_index import FMIndex
from cohortwise.llm.items import BENCHMARK_BYTES
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_overlapping_documents, prose, table

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "block_bytes", [None, 900, 200], ids=["whole", "in blocks", "in passes"]
)
def test_hits_items_and_clean_texts_match_brute_force(
    spark, set_limit, monkeypatch, block_bytes
):
    materialized_columns = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    if block_bytes:
        set_limit(BENCHMARK_BYTES, block_bytes)
        set_limit(INDEX_BYTES, 3_000)
    rows = make_overlapping_documents()
    excerpts = [
        " - ".join(text.split()[3:20]).encode().upper().decode() for _, text in rows[:6]
    ]
    items = [
        *zip([9, 10, 100, 2, 2, None], excerpts),
        (11, excerpts[0]),
        (11, excerpts[0]),
        (12, "two, words"),
    ]
    items += [
        (13, "ab " * 12),
        (14, None),
        (15, " ?! "),
        (16, "words that no document has"),
    ]
    expected = []
    for doc_id, text in rows:
        words, (hit_positions, item_ids) = brute_force.benchmark_words(
            text
        ), brute_force.benchmark_hits(text, items, 10)
        clean_words = tuple(
            word for position, word in enumerate(words) if position not in hit_positions
        )
        expected.append(
            (doc_id, text, len(words), len(hit_positions), item_ids, clean_words)
        )
    actual = decontaminate(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert to_multiset(
        (*row[:5], brute_force.benchmark_words(row.clean_text)) for row in actual
    ) == to_multiset(expected)
    assert all(row.clean_text == row.text for row in actual if not row.n_hit)
    assert set(materialized_columns) == (
        {"identity", "spans", "item_ids", "findings"} if block_bytes == 200 else set()
    )


def test_spans_are_merged_and_never_cross_documents(spark):
    rows = [(1, "x, É b c d! y a"), (2, "b z")]
    items_df = table(spark, [(1, "É b"), (2, "c d"), (3, "a b")], ITEMS_SCHEMA)
    actual = (
        decontaminate(table(spark, rows).coalesce(1), items_df)
        .select("spans", "clean_text")
        .collect()
    )
    assert actual == [([(3, 11)], "x, ! y a"), ([], "b z")]


def test_finds_item_at_end_of_very_long_text(spark):
    rng = random.Random(2)
    item_text = prose(rng, 12)
    result_df = decontaminate(
        table(spark, [(1, f"{prose(rng, 500) * 900} {item_text}")]),
        table(spark, [(5, item_text)], ITEMS_SCHEMA),
    )
    assert result_df.select("n_words", "n_hit", "item_ids").first() == (
        450_012,
        12,
        ["5"],
    )


def test_empty_benchmark_produces_no_hits(spark):
    result_df = decontaminate(
        table(spark, make_overlapping_documents()), table(spark, [], ITEMS_SCHEMA)
    )
    assert (
        result_df.count() == len(make_overlapping_documents())
        and result_df.where("n_hit > 0 OR NOT text <=> clean_text").isEmpty()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=8),
)
def test_fm_index_locates_every_occurrence(text, query):
    query = [symbol if symbol in text else -1 for symbol in query]
    starts = np.arange(len(query))
    matches = FMIndex(np.array(text, int)).find(
        np.array(query), starts, len(query) - starts
    )
    expected = [
        (start, position)
        for start in starts
        for position in range(len(text))
        if text[position : position + len(query) - start] == query[start:]
    ]
    assert sorted(zip(*matches)) == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), max_size=80),
    st.integers(1, 7),
)
def test_fm_index_finds_all_overlapping_windows_with_shared_searches(
    text, query, window
):
    query = [symbol if symbol in text else -1 for symbol in query]
    starts = np.arange(len(query) - window + 1)
    matches = FMIndex(np.array(text, int)).find(
        np.array(query, int), starts, np.full(len(starts), window)
    )
    expected = [
        (start, position)
        for start in starts
        for position in range(len(text))
        if text[position : position + window] == query[start : start + window]
    ]
    assert sorted(zip(*matches)) == expected


def test_unmatched_windows_average_less_than_one_search_step():
    text, query = np.random.default_rng(1).integers(1, 300, (2, 50_000))
    index = FMIndex(text)
    starts = np.arange(len(query) - 9)
    assert (
        not index.find(query, starts, np.full(len(starts), 10))[0].size
        and index.steps < len(starts) / 3
    )


def test_scrub_removes_matches_created_by_earlier_removals(spark):
    first_item = "a b c d e f g h i j"
    second_item = "k l m n o p q r s t"
    nested_text = f"x k l m a b c d e {second_item} f g h i j n o p q r s t y"
    rows = [
        (1, nested_text, "own"),
        (1, nested_text, "own"),
        (None, first_item, "own"),
        (3, "a b", "own"),
        (4, None, "own"),
    ]
    docs = table(spark, rows, "doc_id long, text string, changed string")
    actual = (
        scrub(docs, table(spark, enumerate([first_item, second_item]), ITEMS_SCHEMA))
        .drop("text")
        .collect()
    )
    expected = [(1, "own", "x  y", 2)] * 2 + [
        (None, "own", "", 0),
        (3, "own", "a b", None),
        (4, "own", None, None),
    ]
    assert to_multiset(actual) == to_multiset(expected)
