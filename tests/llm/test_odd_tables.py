"""Test every operator on empty tables, null values and colliding column names."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql import identifier
from cohortwise.llm.decontamination import decontaminate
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
from tests.llm.corpus import (
    RESULT_COLUMN_NAMES,
    INTERNAL_COLUMN_NAMES,
    to_multiset,
    make_overlapping_documents,
    table,
)


def make_labels(docs_df: DataFrame) -> DataFrame:
    return (
        docs_df.selectExpr("doc_id", "int(pmod(doc_id, 2)) AS label")
        .dropna()
        .distinct()
    )


OPERATORS = {
    "rules": lambda df: apply_quality_rules(
        with_signals(df), fit_label_model(with_signals(df))
    ),
    "benchmark": lambda df: decontaminate(
        df, df.sparkSession.sql("SELECT 1 AS item_id, 'of the' AS text")
    ),
    "bytes": remove_repeated_bytes,
    "simhash": near_duplicate_groups,
    "ranker": lambda df: rank_by_labels(with_signals(df), make_labels(df)),
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(df, make_labels(df))),
    "passages": remove_repeated_passages,
    "tokens": lambda df: count_tokens(df, "word_bpe_49k.json"),
    "packing": lambda df: assign_chunks_to_sequences(
        split_into_chunks(df, "byte_bpe_50k.json")
    ),
    "lines": lambda df: remove_common_lines(df, min_documents=2, batches=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_and_nulls(spark, name):
    empty_df, nulls_df = (
        OPERATORS[name](table(spark, rows))
        for rows in ([], [(None, None), (None, None), (1, None)])
    )
    assert empty_df.dtypes == nulls_df.dtypes
    assert empty_df.collect() == [] and to_multiset(
        row[:1] for row in nulls_df.collect()
    ) == to_multiset([(None,), (None,), (1,)])


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_changing_results(spark, name):
    docs_df = table(spark, make_overlapping_documents(size=12)).coalesce(1)
    baseline_df = OPERATORS[name](docs_df)
    actual_df = OPERATORS[name](
        docs_df.withColumns(
            {
                column: F.lit(column)
                for column in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
            }
        )
    )
    assert to_multiset(actual_df.select(baseline_df.columns).collect()) == to_multiset(
        baseline_df.collect()
    )
    if name not in ("simhash", "packing"):
        assert actual_df.select(
            *map(identifier, INTERNAL_COLUMN_NAMES)
        ).distinct().collect() == [tuple(INTERNAL_COLUMN_NAMES)]
