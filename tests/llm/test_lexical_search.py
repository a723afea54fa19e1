"""Compare BM25 rankings with a brute-force reference that scores every document for every benchmark item."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortwise import limits
from cohortwise.llm.items import BENCHMARK_BYTES
from cohortwise.llm.lexical_search import Bm25, _TopKHeaps, rank_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RESULT_COLUMN_NAMES,
    INTERNAL_COLUMN_NAMES,
    to_multiset,
    make_overlapping_documents,
    prose,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_ranking_handles_edge_cases_and_column_collisions(spark):
    docs = make_overlapping_documents()
    items = [
        *enumerate(
            [docs[0][1], docs[5][1][:80], "THE the The", "absent", *EDGE_CASE_TEXTS]
        ),
        (None, docs[-2][1]),
    ]
    items += [items[0], (0, "same line")]
    extra_columns = {
        name: F.lit(0)
        for name in [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES, "rank", "item"]
    }
    actual_df = rank_documents(
        table(spark, docs).withColumns(extra_columns),
        table(spark, items, ITEMS_SCHEMA).withColumns(extra_columns),
    )
    assert actual_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force.bm25_ranking(docs, items, 10)
    )


def test_breaks_ties_consistently_across_partitions_item_blocks_and_partial_merges(
    spark, set_limit
):
    rng = random.Random(2)
    duplicate_text = prose(rng, 30)
    long_text = prose(rng, 200_000)
    docs = [
        (doc_id, duplicate_text if doc_id % 3 else prose(rng, 30))
        for doc_id in rng.sample(range(600), 600)
    ]
    docs += [(1, duplicate_text)] * 2 + [
        (None, duplicate_text),
        (600, f"{long_text} needle"),
    ]
    items = [
        ("copy", duplicate_text),
        ("last word", "needle"),
        *((str(i), prose(rng, 12)) for i in range(3)),
    ]
    set_limit(BENCHMARK_BYTES, 500)
    set_limit(limits.GROUP_ROWS, 1)
    benchmark_df = table(spark, items, "item_id string, text string")
    actual_df = rank_documents(
        table(spark, docs).repartition(7), benchmark_df, top=4, bm25=Bm25(12, 75)
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force.bm25_ranking(docs, items, 4, 12, 75)
    )


def test_ranking_is_empty_without_terms_or_rows(spark):
    for docs, items in (
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, None), (2, "")], [(1, "word")]),
    ):
        assert (
            rank_documents(
                table(spark, docs), table(spark, items, ITEMS_SCHEMA)
            ).collect()
            == []
        )


def test_heaps_keep_top_k_regardless_of_insertion_order():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 4, (300, 5))
    doc_ids = [*rng.permutation(299).tolist(), None]
    heaps = _TopKHeaps(5, 6)
    for start in range(0, 300, 7):
        heaps.offer(
            pa.array(doc_ids[start : start + 7], pa.int64()), scores[start : start + 7]
        )
    entries = pa.table(heaps.entries()).to_pylist()
    for item in range(5):
        top_k = sorted(
            (-entry["score"], entry["doc_id"])
            for entry in entries
            if entry["item"] == item
        )
        assert top_k == sorted(zip(-scores[:-1, item], doc_ids))[:6]


def test_length_factors_avoid_int64_overflow():
    assert Bm25().length_factors(
        np.array([10**8]), 10**11, 3 * 10**13
    ).tolist() == [30_000_010]
