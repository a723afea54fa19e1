"""Corpus audit jobs. Each applies one operator to all of ``documents`` and returns the full result.

Each job takes a Spark session and a directory containing ``documents`` (doc_id, text, lang) and, where needed,
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). When an operator outputs texts or
token IDs, the job returns their digests, so that two runs can be compared without storing a corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.collocations import mine_collocations
from cohortwise.llm.decontamination import decontaminate
from cohortwise.llm.learning import resolve_binary_labels, in_fold
from cohortwise.llm.lexical_search import rank_documents
from cohortwise.llm.line_dedup import remove_common_lines
from cohortwise.llm.packing import split_into_chunks, assign_chunks_to_sequences
from cohortwise.llm.quality_ranker import rank_by_labels
from cohortwise.llm.quality_rules import fit_label_model, apply_quality_rules
from cohortwise.llm.signals import with_signals
from cohortwise.llm.simhash import near_duplicate_groups
from cohortwise.llm.substring_dedup import remove_repeated_passages
from cohortwise.llm.suffix_dedup import remove_repeated_bytes
from cohortwise.llm.token_counts import count_tokens
from cohortwise.llm.toxicity import fit_toxicity, score_toxicity
from cohortwise.llm.url_lists import filter_captures
from cohortwise.sources.tables import read_table
from cohortwise.workspace import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep using rules weighted by their estimated accuracies. No labels are needed."""
    signals_df = materialize(with_signals(read_documents(spark, data_dir)).drop("text"))
    scored_df = apply_quality_rules(signals_df, fit_label_model(signals_df))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.concat_ws(",", "objections").alias("objections")
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", failed_rules
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and hash the matching item IDs."""
    overlap_df = decontaminate(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window,
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(read_documents(spark, data_dir), window)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), shingle, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def ranked_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    held_out = in_fold(3, 1)
    labels = resolve_binary_labels(
        read_table(spark, data_dir, "labels").where(~held_out), "quality"
    )
    signals_df = materialize(with_signals(read_documents(spark, data_dir)).drop("text"))
    return rank_by_labels(signals_df, labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def listed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all ``captures`` (url, fetched_at) against the ``url_entries`` that were active at fetch time."""
    return filter_captures(
        read_table(spark, data_dir, "captures"),
        read_table(spark, data_dir, "url_entries"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    held_out = in_fold(5, 0)
    docs = read_documents(spark, data_dir)
    labels = resolve_binary_labels(
        read_table(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window)
    whitespace_pattern = r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+"
    normalized_text = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), whitespace_pattern, " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(F.trim(normalized_text)).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count every document's tokens, and flag documents with more than ``limit``."""
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    capacity: int = 1024,
) -> DataFrame:
    """Assign every document chunk to a training sequence, with a checksum of its token IDs."""
    chunks_df = split_into_chunks(
        read_documents(spark, data_dir), tokenizer_file, capacity
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def best_matches(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top documents by BM25 for each benchmark item, to surface possible paraphrased leaks."""
    return rank_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), top
    )


def strongest_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Return each language's frequent phrases with the highest association scores, such as names and boilerplate."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), min_count, top=top
    )


def common_lines(
    spark: SparkSession, data_dir: str, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Count each document's lines dropped by cross-document line deduplication, and hash the remaining lines."""
    deduped_df = remove_common_lines(
        read_documents(spark, data_dir), min_length, min_documents
    )
    digest = _sha256(F.coalesce("kept_text", F.lit(""))).alias("kept_sha256")
    return deduped_df.select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        digest,
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
