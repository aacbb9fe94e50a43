"""Readers for the raw tables at ``<data_dir>/<table>.parquet`` (a Parquet file or directory)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64
from pyspark.sql.types import StructType

from crustline.sources.concurrency import map_concurrently
from crustline.sources.file_schemas import check_file_schemas
from crustline.sources.files import is_file, glob_paths
from crustline.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(data_dir, table))


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the raw table exists in ``data_dir``."""
    return bool(glob_paths(spark, _table_path(data_dir, table)))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    path = _table_path(data_dir, table)
    if is_file(spark, path):
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        path = _table_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files that are more than a week older than the latest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def read_actual_schemas(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, StructType]:
    """Infer each table's schema from its files, reading only the Parquet footers."""
    return map_concurrently(
        spark,
        lambda table: spark.read.parquet(_table_path(data_dir, table)).schema,
        tables,
    )


def read_validated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read raw tables, raising if any file does not match its table's declared schema."""

    def validate_table(table: str) -> None:
        check_file_schemas(spark, table, _table_path(data_dir, table), SCHEMAS[table])

    map_concurrently(spark, validate_table, tables)
    return {table: read_table(spark, data_dir, table) for table in tables}


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([_table_path(data_dir, table) for table in tables])
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
