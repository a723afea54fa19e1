import json
import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortwise.errors import InputError
from cohortwise.limits import BROADCAST_BYTES
from cohortwise.llm import token_counts
from cohortwise.llm.encoder import WordwiseEncoder
from cohortwise.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from cohortwise.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    plan_sequences,
)
from cohortwise.llm.texts import Texts
from cohortwise.llm.token_counts import (
    TRANSDUCER_STATES,
    count_tokens,
    count_tokens_per_text,
)
from cohortwise.llm.transducer import Transducer
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_overlapping_documents, prose, table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
_CHARACTERS = "'''  \n\t.,!-1aelrstvmdİΣé日\u0301\u0085\u00a0\u2028\u180e"
_FRAGMENTS = [*_CHARACTERS, "<|endoftext|>", "ing", "the", "aaaaaaa", "=" * 33]
_FRAGMENT_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=90).map("".join)
EDGE_CASE_TEXT_LISTS = st.lists(st.text() | _FRAGMENT_TEXTS, min_size=1, max_size=6)


def read_tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    tokenizers = {
        name: Tokenizer.from_str(read_tokenizer_json(name))
        for name in (WORD_BPE, BYTE_BPE)
    }
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="module")
def transducer() -> Transducer:
    return Transducer(read_tokenizer_json(WORD_BPE))


@pytest.fixture(scope="module")
def encoder() -> WordwiseEncoder:
    return WordwiseEncoder(read_tokenizer_json(BYTE_BPE))


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_transducer_counts_match_reference_tokenizer(transducer, library, texts):
    counts = count_tokens_per_text(transducer, Texts.of(pa.array(texts)))
    assert counts.tolist() == [len(library(WORD_BPE, text)) for text in texts]


def test_counts_are_exact_for_words_spanning_many_chunks(transducer, library):
    rng = random.Random(4)
    texts = [
        prefix + unit * 3_001
        for prefix in ("", "x", " é ")
        for unit in ("a", "ha", "!", "-", "日", "🙂", "'r", "7")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("abcdefghijklmnopqrstuvwxyz", "!?.-=", "日本語のé")
    ]
    counts = count_tokens_per_text(transducer, Texts.of(pa.array(texts)))
    assert counts.tolist() == [len(library(WORD_BPE, text)) for text in texts]


def test_counts_are_exact_for_concatenated_vocabulary_tokens(transducer, library):
    rng = random.Random(6)
    tokens = [
        token.removesuffix("</w>")
        for token in json.loads(read_tokenizer_json(WORD_BPE))["model"]["vocab"]
    ]
    texts = ["".join(rng.choices(tokens, k=3)) for _ in range(3_000)]
    counts = count_tokens_per_text(transducer, Texts.of(pa.array(texts)))
    assert counts.tolist() == [len(library(WORD_BPE, text)) for text in texts]


def test_state_eviction_between_blocks_preserves_counts(spark, set_limit, library):
    set_limit(TRANSDUCER_STATES, 10)
    rows = [(-99, prose(random.Random(1), 400) * 500), *make_overlapping_documents()]
    expected = [
        (*row, len((row[1] or "").encode()), len(library(WORD_BPE, row[1])))
        for row in rows
    ]
    assert to_multiset(
        count_tokens(table(spark, rows), WORD_BPE).collect()
    ) == to_multiset(expected)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(InputError, match="word ends"):
        count_tokens(table(spark, []), BYTE_BPE)


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, library, texts):
    ids, bounds = encoder.encode(Texts.of(pa.array(texts)))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        library(BYTE_BPE, text) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(texts=EDGE_CASE_TEXT_LISTS, size=st.integers(1, 12))
def test_text_segmentation_preserves_token_ids_and_counts(
    encoder, transducer, library, texts, size
):
    with pytest.MonkeyPatch.context() as monkeypatch:
        for module in ("encoder", "texts"):
            monkeypatch.setattr(f"cohortwise.llm.{module}.STRETCH_BYTES", size)
        ids, bounds = encoder.encode(Texts.of(pa.array(texts)))
        counts = token_counts._count(
            SimpleNamespace(get=lambda: transducer), 10**6, Texts.of(pa.array(texts))
        )
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        library(BYTE_BPE, text) for text in texts
    ]
    assert counts["n_tokens"].tolist() == [
        len(library(WORD_BPE, text)) for text in texts
    ]


@pytest.mark.parametrize(("capacity", "broadcast_bytes"), [(1024, 2**20), (64, 0)])
def test_sequence_packing_round_trips_all_documents(
    spark, set_limit, library, capacity, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rows = make_overlapping_documents() + [
        (9000 + extra, " the" * (capacity + extra))
        for extra in (-2, -1, 0, capacity - 1, 50_000)
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*library(BYTE_BPE, text), 2]
        bounds = [0, *range(len(ids), 0, -capacity)[::-1]]
        expected += [
            (doc_id, i, a, b - a, ids[a:b])
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    assigned_df = assign_chunks_to_sequences(
        split_into_chunks(table(spark, rows), BYTE_BPE, capacity), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    chunks = sorted(assigned_df.collect(), key=lambda row: row.offset)
    sequence_lengths = defaultdict(int)
    for row in chunks:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / capacity + 1
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in chunks
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InputError, match="length"):
        assign_chunks_to_sequences(
            table(spark, [(3,), (length,)], "length long"), capacity=10
        )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=30))
def test_packing_plan_has_exactly_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for repeats, pattern in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(length * copies for length, copies in pattern) <= len(counts)
        for length, copies in pattern:
            slot_counts[length] += repeats * copies
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_fitted_patterns_use_fewer_sequences_than_best_fit():
    histogram = np.bincount([40] * 1000 + [30] * 2000, minlength=101)
    assert sum(layout.repeats for layout in plan_sequences(histogram)) == 1000
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram.tolist())) > 1150
    )


def count_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("capacity", [2048, 4096])
def test_fit_considers_last_enumerated_patterns_at_large_capacities(capacity):
    histogram = np.ones(capacity + 1, np.int64)
    assert sum(map(len, enumerate_exact_patterns(histogram))) == round(
        (capacity + 3) ** 2 / 12
    )
    short_length = capacity // 3 - 1
    histogram[[capacity - 2 * short_length, short_length]] = 100_000, 200_000
    assert (
        count_sequences(plan_sequences(histogram))
        <= 1.001 * (histogram @ np.arange(capacity + 1)) / capacity
    )


def test_small_packing_plans_are_near_brute_force_optimum():
    rng, optimality_gaps = random.Random(1), []
    for _ in range(150):
        lengths = rng.choices(range(1, 21), k=rng.randint(1, 11))
        optimal_count = brute_force.min_sequence_count(lengths, 20)
        optimality_gaps.append(
            count_sequences(plan_sequences(np.bincount(lengths, minlength=21)))
            - optimal_count
        )
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_packing_plan_is_no_worse_than_best_fit_on_sample_data(
    sample_dir, library, scale
):
    texts = pq.read_table(
        os.path.join(os.path.dirname(sample_dir), scale, "documents.parquet")
    )["text"].to_pylist()
    histogram = np.bincount(
        [len(library(BYTE_BPE, text)) % 1024 + 1 for text in texts], minlength=1025
    )
    assert count_sequences(plan_sequences(histogram)) <= count_sequences(
        best_fit_decreasing(histogram.tolist())
    )
