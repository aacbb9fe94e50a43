"""The nightly full refresh: a resumable pipeline of load, clean and report stages."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crustline.operators.profiling import union_all
from crustline.plans.cleaning import (
    DELIVERIES,
    TABLES_TO_CLEAN,
    ITEMS,
    JUNCTION,
    store_clean_tables,
)
from crustline.plans.loading import store_raw_tables
from crustline.plans.report_packs import (
    ORDER_REPORTS,
    RUNNER_REPORTS,
    build_standard_reports,
)
from crustline.sources import files
from crustline.sources.concurrency import map_concurrently
from crustline.sources.database import Database
from crustline.sources.raw import fingerprint_tables
from crustline.sources.schemas import BASE_TABLE_SCHEMAS

logger = logging.getLogger(__name__)

HEADLINE_REPORTS = (
    "total_items_ordered",
    "delivered_order_count",
    "delivered_changed_items",
    "duration_range",
    "prep_size_correlation",
)

# Maps each stage to its reports and the lookup table needed besides cleaned orders and deliveries.
REPORT_STAGES = {
    "order_reports": (ORDER_REPORTS, "pizza_names"),
    "runner_reports": (RUNNER_REPORTS, "runners"),
}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
    database_name: str = "",
) -> DataFrame:
    """Load and clean the raw tables, write all 26 reports, and return one row of headline metrics.

    Each stage reads the output of upstream stages, and a failure stops all downstream stages. With
    ``resume``, stages that already completed for the same input files are skipped.
    """
    database = Database(spark, output_dir, database_name)
    stages = _StageRunner(
        database, fingerprint_tables(spark, data_dir, BASE_TABLE_SCHEMAS), resume
    )

    def run_report_stage(stage: str) -> None:
        reports, lookup_table = REPORT_STAGES[stage]
        tables = database.read_all(ITEMS, DELIVERIES, lookup_table)
        stages.run(
            stage, lambda: database.replace_all(build_standard_reports(tables, reports))
        )

    stages.run("load", lambda: store_raw_tables(database, data_dir))
    stages.run(
        "clean",
        lambda: store_clean_tables(database, database.read_all(*TABLES_TO_CLEAN)),
    )
    map_concurrently(spark, run_report_stage, REPORT_STAGES)
    return _compute_headline_metrics(database)


class _StageRunner:
    """Runs stages and writes a checkpoint for each with its input fingerprint and output tables."""

    def __init__(self, database: Database, inputs: str, resume: bool):
        self.database = database
        self.inputs = inputs
        self.resume = resume

    def run(
        self, stage: str, write_tables: Callable[[], Mapping[str, DataFrame]]
    ) -> None:
        spark = self.database.spark
        checkpoint_path = self.database.path(f"_stages/{stage}.json")
        if self.resume and self._is_valid(files.read_json_file(spark, checkpoint_path)):
            logger.info("stage %s is up to date", stage)
            return
        logger.info("running stage %s", stage)
        tables = write_tables()
        folders = self.database.current_folders()
        output_folders = {table: folders[table] for table in tables}
        files.write_json_file(
            spark, checkpoint_path, {"inputs": self.inputs, "stored": output_folders}
        )

    def _is_valid(self, checkpoint: dict | None) -> bool:
        """Return whether the checkpoint matches these inputs and its tables are still current."""
        if checkpoint is None or checkpoint["inputs"] != self.inputs:
            return False
        return checkpoint["stored"].items() <= self.database.current_folders().items()


def _compute_headline_metrics(database: Database) -> DataFrame:
    stored = database.read_all(*BASE_TABLE_SCHEMAS, JUNCTION, *HEADLINE_REPORTS)
    metrics = union_all(
        [
            *[
                stored[table].select(lit(1).alias("raw_rows"))
                for table in BASE_TABLE_SCHEMAS
            ],
            stored[JUNCTION].select(lit(1).alias("junction_rows")),
            *[stored[report] for report in HEADLINE_REPORTS],
        ],
        fill_missing=True,
    )
    count_columns = metrics.columns[:2]
    report_columns = metrics.columns[2:]
    return metrics.agg(
        *[count(name).alias(name) for name in count_columns],
        *[F.max(name).alias(name) for name in report_columns],
    )
