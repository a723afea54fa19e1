"""Test that chunking texts preserves results and keeps a kernel's peak memory close to the text size."""

import random
import tracemalloc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortwise.llm import decontamination, lexical_search, simhash, toxicity
from cohortwise.llm.signals import measure
from cohortwise.llm.texts import Spans, Texts
from tests.llm import brute_force
from tests.llm.corpus import make_overlapping_documents, prose

ITEMS = pa.table(
    {
        "item_id": ["1", "2", "3"],
        "text": [make_overlapping_documents()[0][1], "of the", "ab " * 12],
    }
)


def search_items(texts: Texts) -> dict:
    benchmark_ngrams = SimpleNamespace(
        get=lambda: [decontamination._BenchmarkNgrams(ITEMS, 10)]
    )
    empty_spans = Spans(*np.empty((2, 0), np.int64), texts.bounds).to_arrow()
    return decontamination._find_contamination(
        benchmark_ngrams,
        10,
        None,
        texts,
        empty_spans,
        pa.nulls(len(texts), pa.list_(pa.string())),
    )


KERNELS = {
    "signals": measure,
    "fingerprints": partial(simhash._compute_fingerprints, 4),
    "features": lambda texts: dict(enumerate(toxicity._distinct_features(texts))),
    "terms": lambda texts: lexical_search._InvertedIndex(ITEMS)
    .count_terms(texts)
    ._asdict(),
    "benchmark": search_items,
}


def results(name: str, texts: list[str | None]) -> dict:
    return {
        key: pa.array(column).to_pylist()
        for key, column in KERNELS[name](Texts.of(pa.array(texts))).items()
    }


@given(
    st.lists(st.text("ab \n", max_size=80), min_size=1, max_size=4),
    st.integers(0, 4),
    st.integers(1, 30),
)
def test_each_ngram_appears_in_exactly_one_chunk(texts, overlap, size):
    def get_ngrams(row: int, text: str) -> list[tuple]:
        words = brute_force.words_of(text)
        return [
            (row, *words[start : start + overlap + 1])
            for start in range(len(words) - overlap)
        ]

    parts = [
        (row, part.decode())
        for chunk in Texts.of(pa.array(texts)).stretches(overlap=overlap, size=size)
        for row, part in enumerate(chunk.texts.to_arrow().to_pylist(), chunk.rows.start)
    ]
    assert [ngram for part in parts for ngram in get_ngrams(*part)] == [
        ngram for text in enumerate(texts) for ngram in get_ngrams(*text)
    ]


@pytest.mark.parametrize("name", KERNELS)
def test_small_chunks_do_not_change_results(request, name):
    texts = [text for _, text in make_overlapping_documents(size=15)]
    batches = [
        texts,
        texts[:1],
        [" " * 500],
        ["x" * 500 + " y. " + " " * 500 + "\nz" * 50],
    ]
    expected = [results(name, batch) for batch in batches]
    request.getfixturevalue("short_stretches")
    assert [results(name, batch) for batch in batches] == expected


def test_word_and_line_signals_match_brute_force(short_stretches):
    texts = [text for _, text in make_overlapping_documents(size=15)]
    actual = results("signals", texts)
    words_per_doc = list(map(brute_force.words_of, texts))
    lines_per_doc = [
        list(filter(None, map(brute_force.words_of, (text or "").split("\n"))))
        for text in texts
    ]
    assert actual["n_distinct_words"] == [len(set(words)) for words in words_per_doc]
    assert actual["n_stutters"] == [
        sum(map(str.__eq__, words, words[1:])) for words in words_per_doc
    ]
    assert actual["n_lines"] == list(map(len, lines_per_doc))
    assert actual["n_closed_lines"] == [
        sum(words[-1][-1] in ".!?\"'" for words in lines) for lines in lines_per_doc
    ]


@pytest.mark.parametrize("name", ["signals", "fingerprints", "terms", "benchmark"])
def test_peak_memory_is_small_multiple_of_text_size(monkeypatch, name):
    monkeypatch.setattr("cohortwise.llm.texts.STRETCH_BYTES", 2**15)
    monkeypatch.setattr("cohortwise.llm.signals._WINDOWS_AT_ONCE", 2**14)
    texts = Texts.of(pa.array([prose(random.Random(1), 10_000) * 30]))
    tracemalloc.start()
    KERNELS[name](texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * len(texts.data)
