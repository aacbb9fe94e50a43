"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Parquet dictionary encoding is disabled for these columns because their values rarely repeat.
HIGH_CARDINALITY_COLUMNS = (
    "order_id",
    "message_id",
    "update_id",
    "order_time",
    "pickup_time",
)


def parquet_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    """Return a Parquet writer that writes a ``_SUCCESS`` marker regardless of session config."""
    return (
        rows.write.format("parquet")
        .mode(mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .options(
            **{
                f"parquet.enable.dictionary#{name}": False
                for name in HIGH_CARDINALITY_COLUMNS
            }
        )
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_json_file(spark: SparkSession, file: str) -> dict | None:
    """Read a small JSON file, returning None if it is missing, truncated or invalid JSON."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def write_json_file(spark: SparkSession, file: str, content: dict) -> None:
    """Write a small JSON file."""
    write_bytes(spark, file, json.dumps(content).encode())


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(content))


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
