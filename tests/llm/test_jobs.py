"""Test the audit jobs and the pipeline on the sample tables and on small synthetic tables."""

import hashlib
import os
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortwise.llm import jobs, jobs_sql
from cohortwise.llm.shards import SHARD_BYTES
from tests.llm import brute_force
from tests.llm.corpus import (
    RESULT_COLUMN_NAMES,
    INTERNAL_COLUMN_NAMES,
    to_multiset,
    junk,
    make_overlapping_documents,
    prose,
    table,
    write_corpus,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rows = make_overlapping_documents()
    benchmark = [
        (10, rows[0][1][:200]),
        (9, rows[0][1][50:250]),
        (None, rows[1][1]),
        (3, "two words"),
        (4, None),
    ]
    labels = [(rows[0][0], 1, 0), (None, 0, None)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, benchmark
    )


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_documents(data_dir: str) -> brute_force.Documents:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def assert_matches_sql(spark, data_dir, job) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        actual_df = job(spark, data_dir)
        assert actual_df.columns == expected.columns and to_multiset(
            actual_df.collect()
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_overlap,
        jobs.repeated_passages,
        jobs.best_matches,
        jobs.common_lines,
    ],
)
def test_audits_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(spark, data_dir, job)


def test_collocations_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        spark,
        os.path.join(os.path.dirname(sample_dir), "sf0.01"),
        jobs.strongest_collocations,
    )


def test_repeated_bytes_audit_hashes_remaining_bytes(spark, data_dir):
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in read_documents(data_dir)
    ]
    expected = []
    for (doc_id, data), removed in zip(
        encoded, brute_force.find_repeated_positions(encoded, 50)
    ):
        digest = hashlib.sha256(
            bytes(byte for offset, byte in enumerate(data) if offset not in removed)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(offset - 1 not in removed for offset in removed),
                digest,
            )
        )
    assert to_multiset(jobs.repeated_bytes(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir):
    expected = [
        (doc_id, f"{brute_force.fingerprint(text):016x}")
        for doc_id, text in read_documents(data_dir)
    ]
    assert to_multiset(
        row[:2] for row in jobs.simhash_groups(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_token_audits_match_tokenizers_library(spark, sample_dir):
    texts = dict(read_documents(sample_dir))
    word_tokenizer = load_tokenizer("word_bpe_49k.json")
    byte_tokenizer = load_tokenizer("byte_bpe_50k.json")
    counts = {
        doc_id: len(word_tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(jobs.token_counts(spark, sample_dir).collect()) == to_multiset(
        expected
    )
    token_ids = {
        doc_id: [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    packed = jobs.packed_pieces(spark, sample_dir).collect()
    assert sum(row.length for row in packed) == sum(map(len, token_ids.values()))
    for row in packed:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4")
        )


@pytest.mark.parametrize(
    ("job", "label", "verdict", "judged", "least"),
    [
        (jobs.rule_quality, "quality", "int(kept)", "NOT base_failed", 0.97),
        (jobs.ranked_quality, "quality", "predicted", "held_out", 0.95),
        (jobs.toxicity_scores, "toxic", "predicted", "held_out", 0.85),
    ],
)
def test_filters_meet_per_class_recall_on_held_out_labels(
    spark, sample_dir, job, label, verdict, judged, least
):
    large_sample_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    predictions_df = (
        job(spark, large_sample_dir)
        .where(judged)
        .selectExpr("doc_id", f"{verdict} AS verdict")
    )
    predictions_df = predictions_df.join(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "doc_id"
    )
    recall_by_class = dict(
        predictions_df.groupBy(label)
        .agg(F.expr(f"avg(int(verdict = {label}))"))
        .collect()
    )
    assert min(recall_by_class[0], recall_by_class[1]) >= least


def test_pipeline_resumes_after_interruption_and_applies_every_stage(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    texts = {
        doc_id: (prose if doc_id % 5 else junk)(rng, rng.randint(150, 400))
        for doc_id in range(150)
    }
    shared_passage = prose(rng, 60)
    question = prose(rng, 20)
    original = prose(rng, 3_000)
    texts |= {200: original, 201: original, 202: f"{original} More."}
    texts |= {
        203: f"{prose(rng, 200)} {shared_passage}",
        204: f"{shared_passage} {prose(rng, 200)}",
    }
    texts[205] = f"{prose(rng, 200)} {question}"
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(100)]
    data_dir = write_corpus(spark, tmp_path, texts.items(), labels, [(1, question)])

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(corpus_pipeline, "scrub", interrupt)
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    # The first stage now raises if rerun, so the resumed pipeline must skip it as complete.
    monkeypatch.setattr(corpus_pipeline, "rank_by_labels", interrupt)
    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    *stage_dfs, _ = corpus_pipeline.stage_tables(
        spark, data_dir, f"{tmp_path}/out"
    ).values()
    assert all(
        df.dtypes == [("doc_id", "bigint"), ("text", "string"), ("n_chars", "bigint")]
        for df in stage_dfs
    )
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    filtered, doc_deduped, passage_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    assert filtered == {
        doc_id: text for doc_id, text in texts.items() if doc_id % 5 or doc_id >= 200
    }
    assert doc_deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (201, 202)
    }
    assert passage_deduped == doc_deduped | {
        204: texts[204].removeprefix(shared_passage)
    }
    assert decontaminated == passage_deduped | {
        205: texts[205].removesuffix(question) + "."
    }
    token_ids = {doc_id: [] for doc_id in decontaminated}
    for row in sorted(packed):
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = load_tokenizer(corpus_pipeline.TOKENIZER_FILE)
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == decontaminated

    write_corpus(spark, tmp_path, [(1, "other documents")], labels, [])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")


def test_quality_stage_filters_edge_case_and_long_rows_without_shuffle(spark, tmp_path):
    rng = random.Random(10)
    labeled = [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(150, 400)))
        for doc_id in range(100)
    ]
    high_quality = [
        (None, labeled[1][1]),
        labeled[2],
        (5_000, labeled[3][1]),
        (5_001, prose(rng, 200_000)),
    ]
    low_quality = [
        (None, labeled[0][1]),
        labeled[5],
        (5_000, labeled[10][1]),
        (5_002, f"{labeled[15][1]} " * 600),
    ]
    low_quality += [(100, None), (105, "")]
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(106)]
    docs_df = table(spark, labeled + high_quality + low_quality).withColumns(
        {name: F.lit(0) for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES}
    )

    filtered_df = corpus_pipeline.keep_good_documents(
        spark, docs_df, write_corpus(spark, tmp_path, [], labels, [])
    )
    assert (
        "Exchange"
        not in filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .replace("BroadcastExchange", "")
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(row[:2] for row in filtered_df.collect()) == to_multiset(
        [row for row in labeled if row[0] % 5] + high_quality
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_column_collisions_and_empty_input(
    spark, odd_corpus, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    extra_columns = INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    wide_df = docs_df.withColumns({column: F.lit(column) for column in extra_columns})
    baseline_df, actual_df, empty_df = (
        stage(spark, df, odd_corpus) for df in (docs_df, wide_df, docs_df.limit(0))
    )
    assert empty_df.collect() == [] and empty_df.dtypes == baseline_df.dtypes
    if stage is corpus_pipeline.pack_sequences:
        assert to_multiset(actual_df.collect()) == to_multiset(baseline_df.collect())
    else:
        assert (
            actual_df.dtypes == wide_df.dtypes
            and not baseline_df.where("text IS NULL OR trim(text) = ''").isEmpty()
        )
        assert to_multiset(actual_df.collect()) == to_multiset(
            (*row, *extra_columns) for row in baseline_df.collect()
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stages_leave_long_clean_text_unchanged(spark, odd_corpus, name):
    rows = [(1, prose(random.Random(9), 200_000))]
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, rows), odd_corpus
        ).collect()
        == rows
    )


def test_drops_document_when_all_words_are_removed(spark, odd_corpus):
    passage = prose(random.Random(1), 50)
    docs_df = table(spark, [(1, passage), (2, passage), (3, "Two words!"), (4, "")])
    assert {
        row.doc_id
        for row in corpus_pipeline.cut_repeated_passages(
            spark, docs_df, odd_corpus
        ).collect()
    } == {1, 3, 4}
    assert corpus_pipeline.cut_benchmark_passages(
        spark, docs_df.offset(2), odd_corpus
    ).collect() == [(4, "")]


def test_decontamination_stage_does_not_shuffle_texts(spark, sample_dir):
    result_df = corpus_pipeline.cut_benchmark_passages(
        spark, jobs.read_documents(spark, sample_dir), sample_dir
    )
    assert (
        "Exchange"
        not in result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .replace("BroadcastExchange", "")
    )


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and every second shuffle map output, and return the number of map outputs dropped."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    tracker = jsc.sc().env().mapOutputTracker()
    removed_count = 0
    shuffles = tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index, map_status in list(enumerate(shuffle.mapStatuses()))[::2]:
            if map_status is not None:
                shuffle.removeMapOutput(map_index, map_status.location())
                removed_count += 1
    tracker.incrementEpoch()
    return removed_count


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_bytes,
        jobs.repeated_passages,
        jobs.simhash_groups,
        jobs.packed_pieces,
        jobs.best_matches,
    ],
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, odd_corpus, set_limit, job
):
    set_limit(SHARD_BYTES, 5_000)
    result_df = job(spark, odd_corpus)
    expected = to_multiset(result_df.collect())
    assert simulate_executor_loss(spark) > 0
    assert to_multiset(result_df.collect()) == expected
