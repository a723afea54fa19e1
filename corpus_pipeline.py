"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All but the last preserve the input columns, regardless of their names. Every stage
processes long texts in chunks without truncation and returns an empty table for empty input. Duplicate
rows are treated identically, except in the second stage, which deduplicates them.
"""

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.decontamination import scrub
from cohortwise.llm.learning import resolve_binary_labels, in_fold
from cohortwise.llm.packing import split_into_chunks, assign_chunks_to_sequences
from cohortwise.llm.quality_ranker import rank_by_labels
from cohortwise.llm.signals import with_signals
from cohortwise.llm.simhash import drop_near_duplicates
from cohortwise.llm.skew import sparse_left_join
from cohortwise.llm.substring_dedup import remove_repeated_passages
from cohortwise.sources.files import JsonDirectory
from cohortwise.sources.tables import read_table, get_table_version
from cohortwise.workspace import materialize, resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the pairwise ranker rejects.

    A third of the labels is held out for evaluation. Rows are scored on their text alone, including null
    and empty texts, regardless of id. If there are no negative labels, all documents are kept.
    """
    train_labels = resolve_binary_labels(
        read_table(spark, sf_dir, "labels").where(~in_fold(3, 1)), "quality"
    )
    text_hash = F.xxhash64("text").alias("digest")
    ranked_df = rank_by_labels(
        materialize(
            with_signals(docs.select("doc_id", text_hash, "text")).drop("text")
        ),
        train_labels,
    )
    join_key = F.struct("doc_id", "digest").alias("identity")
    rejected_df = materialize(
        ranked_df.where("predicted = 0").select(join_key, "predicted").distinct()
    )
    keyed_df = docs.select(
        F.struct("doc_id", text_hash).alias("identity"), F.struct("*").alias("row")
    )
    return (
        sparse_left_join(keyed_df, rejected_df, "identity", ranked_df.select(join_key))
        .where("predicted IS NULL")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower id.

    Documents that lose all their words are dropped. Null or empty texts and rows with a null id are unchanged.
    """
    deduped_df = remove_repeated_passages(_wrap_documents(docs), window=50)
    return _replace_text(
        deduped_df.where("n_removed = 0 OR n_removed < n_words"),
        F.col("kept_text"),
        F.col("n_removed") > 0,
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every word 10-gram that appears in a benchmark item, repeating until none remain.

    Documents that lose all their words are dropped. Null and empty texts are kept, and ids are ignored.
    """
    scrubbed_df = scrub(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _replace_text(
        scrubbed_df.where("NOT words_left <=> 0"),
        F.col("clean_text"),
        F.isnotnull("words_left"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and sequence positions. Null or empty text yields only the end token."""
    packed_df = assign_chunks_to_sequences(
        split_into_chunks(docs, TOKENIZER_FILE, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` and return the final stage's output. See ``stage_tables``."""
    return stage_tables(spark, sf_dir, output_dir)[STAGES[-1][0]]


def stage_tables(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Run the stages and return their outputs, keyed by stage name.

    Each stage writes Parquet to a new directory under its name, which the next stage reads. Stages already
    completed in the same ``output_dir`` for the same input files are skipped, so an interrupted run resumes.
    Nothing is overwritten. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    tables = {}
    docs = read_table(spark, sf_dir, "documents")
    upstream_version = [
        get_table_version(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
        if output_dir
    ]
    for name, stage in STAGES:
        completion_markers = JsonDirectory(spark, f"{base_dir}/{name}/_completed")
        marker = hashlib.sha256(
            repr([upstream_version, TOKENIZER_FILE, SEQUENCE_TOKENS]).encode()
        ).hexdigest()
        if marker not in completion_markers.names():
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}/{attempt_id}")
            completion_markers.add(marker, attempt_id)
        upstream_version = completion_markers.read(marker)
        docs = tables[name] = spark.read.parquet(
            f"{base_dir}/{name}/{upstream_version}"
        )
    return tables


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _replace_text(wrapped_df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Unwrap the rows with the new text, recomputing ``n_chars`` (if present) where the text changed."""
    row = F.col("row").withField("text", text)
    for field in wrapped_df.schema["row"].dataType:
        if field.name == "n_chars":
            row = row.withField(
                "n_chars",
                F.when(is_changed, F.length(text).cast(field.dataType)).otherwise(
                    row.n_chars
                ),
            )
    return wrapped_df.select(row.alias("row")).select("row.*")
