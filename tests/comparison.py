"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def read_records_as_pandas(data_dir: str) -> pd.DataFrame:
    """Read the fact table for brute-force checks, adding ``people`` and ``week_start``."""
    query = """
        SELECT *, greatest(males, 0)::BIGINT + greatest(females, 0) AS people,
               date_trunc('week', administration_date)::DATE AS week_start
        FROM vaccinations
    """
    return run_in_duckdb(query, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas for brute-force checks."""
    return df.toArrow().to_pandas()


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in _to_arrow(table).columns]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(count_read.asNondeterministic()()), read_counter


def count_stored_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, across all table versions."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def read_collections(target_dir: Path) -> dict[str, list[dict]]:
    """Read each JSON Lines collection in ``target_dir``, with documents in deterministic order."""

    def read_lines(collection_dir: Path) -> list[bytes]:
        part_files = collection_dir.glob("*.json")
        return [
            line
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]

    return {
        child.name: list(map(json.loads, sorted(read_lines(child))))
        for child in target_dir.iterdir()
    }


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, including duplicates but ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(actual_col, expected_col, rtol=1e-9, atol=1e-12)
            matches |= np.logical_and(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert not len(
            mismatches
        ), f"{collect_rows(actual.take(mismatches))} != {collect_rows(expected.take(mismatches))}"


def assert_matches_sql(actual: pa.Table | DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``query`` in DuckDB on ``data_dir``."""
    assert_tables_equal(actual, run_in_duckdb(query, data_dir))


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    def to_sortable(column: pa.ChunkedArray):
        if pa.types.is_list(column.type):
            return pa.array(map(repr, column.to_pylist()), pa.string())
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    table = pa.table(
        [to_sortable(column) for column in table.columns], table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
