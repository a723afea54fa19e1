"""Shared helpers for model-based filters: label cleaning, deterministic sampling and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logistic(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` by majority vote.

    Null IDs, values other than 0 and 1, and documents with tied votes are dropped.
    """
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    means_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(label_col).alias("mean"))
        .where("mean != 0.5")
    )
    return means_df.select("doc_id", (F.col("mean") > 0.5).cast("int").alias("label"))


def count_by_class(labels: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        labels.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )


def sample_per_class(
    labels: DataFrame, class_counts: tuple[int, int], max_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows per label, using a hash of ``doc_id``."""
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**40)) / 2**40
    # Pre-filter so that the sort input is not much larger than the final sample.
    negative_df, positive_df = (
        labels.where(
            (F.col("label") == label) & (sample_key * count < 2 * max_rows + 100)
        )
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
        for label, count in enumerate(class_counts)
    )
    return negative_df.union(positive_df)
