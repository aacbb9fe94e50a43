"""Versioned Parquet tables that can be overwritten atomically without deleting files.

A table is a directory of versions (``v1``, ``v2``, ...); the latest committed one is current.
Readers see the previous version until the new one commits, so a failed write has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crustline.sources import files

VERSION_GLOB = "v[0-9]*"


def add(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` as the next version under the ``table`` directory and return its path."""
    version_paths = files.glob_paths(rows.sparkSession, f"{table}/{VERSION_GLOB}")
    folder = f"{table}/v{max(map(_parse_version_number, version_paths), default=0) + 1}"
    if partition_by:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    files.parquet_writer(rows, "errorifexists").save(folder, partitionBy=partition_by)
    return folder


def find_current_versions(
    spark: SparkSession, parent: str, tables: str = "*"
) -> dict[str, str]:
    """Map each table in ``parent`` that matches the glob ``tables`` to its current version path."""
    markers = files.glob_paths(
        spark, f"{parent}/{tables}/{VERSION_GLOB}/{files.SUCCESS_MARKER}"
    )
    committed = filter(
        _parse_version_number, (marker.rsplit("/", 1)[0] for marker in markers)
    )
    return {
        folder.split("/")[-2]: folder
        for folder in sorted(committed, key=_parse_version_number)
    }


def superseded(spark: SparkSession, parent: str) -> list[str]:
    """List versions, committed or not, older than the current one of each table in ``parent``."""
    current_versions = {
        table: _parse_version_number(folder)
        for table, folder in find_current_versions(spark, parent).items()
    }
    version_paths = files.glob_paths(spark, f"{parent}/*/{VERSION_GLOB}")
    return [
        path
        for path in version_paths
        if 0
        < _parse_version_number(path)
        < current_versions.get(path.split("/")[-2], 0)
    ]


def _parse_version_number(folder: str) -> int:
    """Return the version number, or 0 for an unrelated directory such as ``v1-backup``."""
    suffix = folder.rsplit("/v", 1)[1]
    return int(suffix) if suffix.isdecimal() else 0
