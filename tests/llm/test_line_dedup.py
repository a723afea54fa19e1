"""Compare line deduplication with an in-memory reference and test the line index's levelled runs."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from cohortwise.llm.line_dedup import LineDeduplicator, remove_common_lines
from cohortwise.llm.line_index import LineIndex
from cohortwise.sources.files import VersionedDocumentStore
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, prose, table

RESULT_COLUMNS = ["doc_id", "n_lines", "dropped_lines", "kept_text"]
FOOTER_NOTICE = "This made-up notice stands at the foot of many pages"


def make_pages(seed: int, doc_ids: list[int | None]) -> brute_force.Documents:
    rng = random.Random(seed)
    line_pool = [
        FOOTER_NOTICE,
        f" \t{FOOTER_NOTICE.upper()}\r",
        f" {FOOTER_NOTICE}",
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ]
    line_pool += [f"{FOOTER_NOTICE} of kind {variant}" for variant in range(25)]
    return [
        (
            doc_id,
            "\n".join(rng.choices([*line_pool, prose(rng, 12)], k=rng.randint(1, 6))),
        )
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_keeps_common_lines_only_in_document_with_max_id(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = [
        *make_pages(1, [*range(-5, 35), 7, 34, None, None]),
        *enumerate(EDGE_CASE_TEXTS, start=40),
    ]
    docs += [(3, f"{FOOTER_NOTICE}\nrepeated row")] * 40 + [
        (4, "\n".join([FOOTER_NOTICE, "short"] * 30_000))
    ]
    # Cover every ordering of dropped, empty and other lines at the start and end of a text.
    line_sequences = [
        lines
        for count in (1, 2, 3)
        for lines in product([FOOTER_NOTICE, "", "é"], repeat=count)
    ]
    docs += enumerate(map("\n".join, line_sequences), start=-100)
    actual = (
        remove_common_lines(table(spark, docs), batches=2 if large else 3)
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.without_common_lines(docs, [docs], 40, 5)
    )


def test_incremental_ingest_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def open_deduplicator() -> LineDeduplicator:
        return LineDeduplicator(
            LineIndex(spark, str(tmp_path), buckets=2, merge_every=2), min_documents=3
        )

    def interrupt(*_):
        raise InterruptedError

    batches = [
        make_pages(first_id, list(range(first_id, 30, 3))) for first_id in range(3)
    ]
    results = [open_deduplicator().ingest(1, table(spark, batches[0]))]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedDocumentStore, "add", interrupt)
        open_deduplicator().ingest(2, table(spark, batches[1]))
    results += [
        open_deduplicator().ingest(batch_id, table(spark, batches[batch_id - 1]))
        for batch_id in (2, 3, 1)
    ]

    for batch_id, result_df in zip((1, 2, 3, 1), results):
        expected = brute_force.without_common_lines(
            batches[batch_id - 1], batches[:batch_id], 40, 3
        )
        assert to_multiset(result_df.select(RESULT_COLUMNS).collect()) == to_multiset(
            expected
        )
    reprocessed = (
        open_deduplicator()
        .clean(table(spark, batches[0]))
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert to_multiset(reprocessed) == to_multiset(
        brute_force.without_common_lines(batches[0], batches, 40, 3)
    )
    with pytest.raises(ValueError, match="cannot follow"):
        open_deduplicator().ingest(5, table(spark, []))


def test_index_runs_are_sorted_compacted_and_read_without_shuffle(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=3, merge_every=2)
    levels = []
    for batch_id in range(1, 6):
        index.add(
            batch_id,
            spark.range(10 * batch_id).selectExpr(
                "xxhash64(id) AS high", "id AS low", f"{batch_id}L AS doc_id"
            ),
        )
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert sorted(row[1:] for row in index.totals().collect()) == [
        (n, 5 - n // 10, 1 + n // 10) for n in range(50)
    ]
    for file in tmp_path.glob("level_*/*.parquet"):
        assert (hashes := pq.read_table(file)["high"].to_pylist()) == sorted(hashes)

    unseen_df = index.unseen(
        spark.range(48, 52).selectExpr("xxhash64(id) AS high", "id AS low")
    )
    join_plan, merge_plan = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (unseen_df, index.totals())
    )
    assert (
        join_plan.count("SortMergeJoin"),
        join_plan.count("Exchange"),
        merge_plan.count("Exchange"),
    ) == (2, 1, 0)
    assert sorted(row.low for row in unseen_df.collect()) == [50, 51]
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]
