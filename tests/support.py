"""Helpers for building small raw tables and for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crustline.catalog import specifications
from crustline.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

at = datetime.fromisoformat
cached_specifications = cache(specifications)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table using the raw table's declared schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(folder: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a raw table as a new Parquet part file."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to every raw table, writing an empty file for omitted tables."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    spark_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(table)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, comparing floats with a small tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_meets_specification(
    job_name: str, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that a job's columns, types and rows match its SQL specification run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(cached_specifications()[job_name])
    expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{result_df.dtypes} are not {expected_types}"
    assert_same_rows(result_df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, omitting AQE initial plans."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and (skip_depth is None or depth < skip_depth):
            skip_depth = depth
        elif skip_depth is None or depth < skip_depth:
            skip_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
