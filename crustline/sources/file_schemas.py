"""Distributed validation of every file in a Parquet table against the declared schema.

Spark infers a table's schema from one file and returns null for columns missing from other files.
A renamed ``cancellation`` column would therefore silently mark cancelled orders as delivered.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructField, StructType

from crustline.operators.profiling import union_all
from crustline.sources.schemas import SchemaMismatchError, check_schema

# A SQL literal for each data type, chosen to fall outside the range of real data.
MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "string": "'\U0010ffff\U0010ffff no such column'",
    "date": "DATE '+99999-07-13'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-07-13 01:02:03'",
}


def check_file_schemas(
    spark: SparkSession, table: str, path: str, expected: StructType
) -> None:
    """Raise `SchemaMismatchError` if any file has an extra column, missing column or wrong type."""
    for schema in _read_merged_schemas(spark, [path], expected):
        check_schema(table, schema, expected)
    if len(_list_input_files(spark, [path], expected)) > 1:
        violations = union_all(
            _find_rows_missing_column(spark, path, field) for field in expected
        )
        if violation := violations.agg(F.min(struct("file", "column"))).first()[0]:
            raise SchemaMismatchError(
                f"{table}: {violation.column} is missing from {violation.file}"
            )


def _read_merged_schemas(
    spark: SparkSession, paths: Sequence[str], expected: StructType
) -> Iterator[StructType]:
    """Yield the merged schema of the file footers, or several schemas if column types conflict."""
    try:
        yield spark.read.option("mergeSchema", True).parquet(*paths).schema
    except Py4JJavaError as error:
        files = _list_input_files(spark, paths, expected)
        if "CANNOT_MERGE_SCHEMAS" not in str(error) or len(files) < 2:
            raise
        yield from _read_merged_schemas(spark, files[: len(files) // 2], expected)
        yield from _read_merged_schemas(spark, files[len(files) // 2 :], expected)


def _list_input_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[str]:
    return sorted(map(unquote, spark.read.schema(schema).parquet(*paths).inputFiles()))


def _find_rows_missing_column(
    spark: SparkSession, path: str, field: StructField
) -> DataFrame:
    """Return the file path and column name for each row in a file that lacks ``field``.

    A sentinel default value distinguishes a missing column from stored nulls. Files that have the
    column are usually skipped based on their footer statistics.
    """
    sentinel = MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    sentinel_field = StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
    )
    df = spark.read.schema(StructType([sentinel_field])).parquet(path)
    return df.filter(col(field.name) == expr(sentinel)).select(
        col("_metadata.file_path").alias("file"), lit(field.name).alias("column")
    )
