"""Helpers for building input tables and comparing job output with reference SQL results."""

import importlib
import importlib.util
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortwise.catalog import Job

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema string and tuple or dict rows."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Append each table to ``<name>.parquet`` in ``data_dir`` as a new part file."""
    for name, arrow_table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def count_scanned_rows(df: DataFrame) -> int:
    """Count rows output by scan nodes before filtering. ``df`` must already be collected and have no shuffle."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in float_columns:
            matches = np.isclose(
                left.fill_null(0), right.fill_null(0), rtol=1e-9, atol=1e-10
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = left.equals(right) or [
                a == b for a, b in zip(left.to_pylist(), right.to_pylist())
            ]
        if not np.all(matches):
            mismatched_rows = [
                table.slice(np.argmin(matches), 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {mismatched_rows[0]}, expected {mismatched_rows[1]}"
            )
