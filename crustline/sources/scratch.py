"""Materialize reused intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from crustline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique directory on shared storage that lasts until the application exits.

    Only local sessions may fall back to the system temp directory.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    scratch_dir = f"{base_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, label)
    files.parquet_writer(rows, "append").save(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_as_view(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` and register the result as a temp view, replacing any existing one."""
    materialized_df = materialize(rows, name)
    materialized_df.createOrReplaceTempView(name)
    return materialized_df
