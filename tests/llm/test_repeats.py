import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.llm import substring_dedup, suffix_dedup
from cohortwise.llm.anchors import AnchorSelector
from cohortwise.llm.shards import FAN_IN, SHARD_BYTES, Routes, ShardedCorpus, unpack
from cohortwise.llm.substring_dedup import (
    AUTOMATON_WORDS,
    FINGERPRINT_BITS,
    remove_repeated_passages,
)
from cohortwise.llm.suffix_dedup import ANCHOR_ROWS, remove_repeated_bytes
from cohortwise.llm.suffix_sort import HASH_BASE, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_overlapping_documents, prose, table


@pytest.fixture(params=["one shard", "many shards in regions"])
def sharding(request, set_limit) -> None:
    if request.param != "one shard":
        set_limit(SHARD_BYTES, 5_000)
        set_limit(FAN_IN, 3)
        set_limit(ANCHOR_ROWS, 6)


def assert_bytes_removed(spark, rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            *row,
            bytes(byte for i, byte in enumerate(data) if i not in removed),
            len(removed - {p + 1 for p in removed}),
        )
        for row, (_, data), removed in zip(
            rows, encoded, brute_force.find_repeated_positions(encoded, window)
        )
    ]
    actual = remove_repeated_bytes(table(spark, rows), window).select(
        "doc_id", "text", "kept_bytes", F.size("spans")
    )
    assert to_multiset(actual.collect()) == to_multiset(expected)


def assert_words_removed(spark, rows, window):
    tokenized = [(doc_id, tuple(brute_force.words_of(text))) for doc_id, text in rows]
    expected = [
        (
            *row,
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
        for row, (_, words), removed in zip(
            rows, tokenized, brute_force.find_repeated_positions(tokenized, window)
        )
    ]
    actual = remove_repeated_passages(table(spark, rows), window).collect()
    assert to_multiset(
        (*row[:4], brute_force.words_of(row.kept_text)) for row in actual
    ) == to_multiset(expected)
    assert all(row.kept_text == row.text for row in actual if not row.n_removed)


@pytest.mark.parametrize("window", [50, 7, 1])
def test_repeated_bytes_match_brute_force(spark, sharding, window):
    assert_bytes_removed(spark, make_overlapping_documents(window), window)


@pytest.mark.parametrize("window", [50, 3, 1])
def test_repeated_passages_match_brute_force(spark, sharding, window):
    assert_words_removed(spark, make_overlapping_documents(window), window)


def test_dedup_matches_brute_force_on_binary_alphabet(spark, sharding):
    rng = random.Random(3)
    rows = [
        (rng.randrange(80), " ".join(rng.choices("ab", [5, 1], k=rng.randrange(150))))
        for _ in range(100)
    ]
    assert_bytes_removed(spark, rows, 50)
    assert_words_removed(spark, rows, 25)


def test_keeps_duplicates_shorter_than_window(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[10:59])),
        (3, " ".join(words[100:150])),
    ]
    removed_df = remove_repeated_passages(table(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed_df.collect()) == {1: 0, 2: 0, 3: 50}
    rows = [(1, rows[0][1]), (2, rows[0][1][:49]), (3, rows[0][1][100:150])]
    spans = dict(
        remove_repeated_bytes(table(spark, rows)).select("doc_id", "spans").collect()
    )
    assert spans == {1: [], 2: [], 3: [(0, 50)]}


def test_detects_duplicate_at_end_of_long_document(spark, set_limit):
    set_limit(SHARD_BYTES, 100_000)
    rng = random.Random(5)
    suffix = prose(rng, 60)
    rows = [
        (1, f"{prose(rng, 30_000)} {suffix}"),
        (2, f"{'z ' * 100_000}{suffix}"),
        (3, "z " * 70),
    ]
    assert_bytes_removed(spark, rows, 50)
    assert_words_removed(spark, rows, 50)


def test_detects_all_duplicates_despite_fingerprint_collisions(
    spark, set_limit, monkeypatch
):
    set_limit(SHARD_BYTES, 20_000)
    set_limit(FINGERPRINT_BITS, 3)
    calls = []
    original = substring_dedup._recurring_passages
    monkeypatch.setattr(
        substring_dedup,
        "_recurring_passages",
        lambda *args: calls.append(args) or original(*args),
    )
    assert_words_removed(spark, make_overlapping_documents(), 50)
    assert len(calls) == 3


def test_deduplicates_nested_excerpts_of_heavily_duplicated_text(spark, set_limit):
    set_limit(AUTOMATON_WORDS, 2_000)
    rng = random.Random(7)
    words = prose(rng, 200).split()
    excerpts = [
        words[start : start + rng.randint(50, 99)]
        for start in rng.choices(range(100), k=150)
    ]
    texts = [" ".join(doc_words) for doc_words in [words] * 100 + excerpts * 2]
    assert_words_removed(spark, list(zip(rng.sample(range(400), 400), texts)), 50)


@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(5, 20))))
def test_splitting_overlapping_passages_covers_each_window_once(spans):
    sources, positions, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    passages = pa.table({"home": sources, "position": positions, "earliest": sources})
    origins = [(src, pos + i) for src, pos, length in spans for i in range(length)]
    segments = substring_dedup._split_overlapping_passages(
        passages, np.cumsum([0, *lengths]), 5
    ).tolist()
    windows = [
        origins[start + i] for start, length, _ in segments for i in range(length - 4)
    ]
    assert sorted(windows) == sorted(
        {(src, pos + i) for src, pos, length in spans for i in range(length - 4)}
    )
    assert all(
        origins[start + length - 1] == (src, origins[start][1] + length - 1)
        for start, length, src in segments
    )


def test_fan_in_bounds_copies_per_group_for_text_in_every_shard(
    spark, set_limit, monkeypatch
):
    set_limit(SHARD_BYTES, 1_000)
    set_limit(FAN_IN, 4)
    exchanges, original = [], suffix_dedup._per_group
    monkeypatch.setattr(
        suffix_dedup,
        "_per_group",
        lambda df, func: exchanges.append(df) or original(df, func),
    )
    assert_bytes_removed(
        spark, [(doc_id, prose(random.Random(1), 20)) for doc_id in range(100)], 50
    )
    assert len(exchanges) == 3
    for messages in (exchange.toArrow() for exchange in exchanges):
        copies = Counter(
            (address, text)
            for i, address in enumerate(messages["address"].to_pylist())
            for text in unpack(messages[i : i + 1], suffix_dedup._PIECES)["text"]
            .drop_null()
            .to_pylist()
        )
        assert max(copies.values()) <= 4


@pytest.mark.parametrize(
    ("shards", "fan_in"),
    [(1, 2), (2_048, 2_048), (2_049, 46), (8_600, 93), (17_000_000, 258)],
)
def test_routing_minimizes_exchange_count_then_fan_in(shards, fan_in):
    assert Routes.among(shards, 2_048) == Routes(shards, fan_in, fan_in)


def test_duplicate_rows_are_distributed_across_shards(spark, set_limit):
    set_limit(SHARD_BYTES, 20_000)
    text = prose(random.Random(2), 60)
    rows = [
        (1, text),
        *[(7, f"{text} and more")] * 150,
        *[(None, None)] * 150,
        *make_overlapping_documents(),
    ]
    corpus = ShardedCorpus(table(spark, rows))
    counts_df = corpus.scan(
        lambda shard: pa.table({"address": [len(shard.rows)], "parcel": [b""]})
    )
    shard_sizes = [row.address for row in counts_df.collect()]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 75
    assert_bytes_removed(spark, rows, 50)
    assert_words_removed(spark, rows, 50)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_all_passes_reuse_one_document_shuffle(spark, tmp_path, monkeypatch, operator):
    passes, original = [], ShardedCorpus.deliver
    monkeypatch.setattr(
        ShardedCorpus,
        "deliver",
        lambda *args: passes.append(original(*args)) or passes[-1],
    )
    table(spark, make_overlapping_documents()).write.parquet(str(tmp_path / "docs"))
    operator(spark.read.parquet(str(tmp_path / "docs")))
    passes[-1].collect()
    final_plan = (
        passes[-1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


@settings(max_examples=150, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=120),
    st.integers(1, 30),
    st.sampled_from([HASH_BASE, 1, 0]),
)
def test_suffix_sort_handles_hash_collisions(text, depth, base):
    """Base 1 makes all anagrams collide; base 0 makes all inputs collide."""
    starts = np.arange(len(text))
    sorter = SuffixSorter(np.frombuffer(text.encode(), np.uint8), base)
    order, is_new_key = sorter.classes(
        starts, np.minimum(depth, len(text) - starts), starts % 2
    )
    keys = [(start % 2, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert is_new_key.tolist() == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 15))
def test_each_window_has_one_content_defined_anchor(texts, window):
    joined = "".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    runs = AnchorSelector(window, 100).runs(
        np.frombuffer(joined.encode(), np.uint8), bounds
    )
    anchors = [
        (pos, anchor - pos, key)
        for start, n, anchor, key in zip(*runs)
        for pos in range(start, start + n)
    ]
    window_starts = [
        pos
        for start, end in zip(bounds, bounds[1:])
        for pos in range(start, end - window + 1)
    ]
    assert [pos for pos, _, _ in anchors] == window_starts
    content_anchors = {
        (joined[start : start + window], *anchor) for start, *anchor in anchors
    }
    assert len(content_anchors) == len({content for content, _, _ in content_anchors})
