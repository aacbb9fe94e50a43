"""Tests for publishing the clean tables and running reports on them without the raw data."""

import pytest

from crustline.plans.clean_database import (
    PUBLISHED_TABLES,
    run_reports,
    publish_clean_database,
    query_clean_database,
)
from crustline.sources import versions
from crustline.sources.database import Database, DatabaseNameConflictError
from tests.support import assert_meets_specification, assert_same_rows, write_tables


def test_catalog_is_updated_only_after_all_tables_are_written(
    spark, tmp_path, monkeypatch
):
    def publish(distance: str, folder: str = "out") -> None:
        attempts = [(1, 2, None, distance, "9 mins", "null")]
        data_dir = write_tables(tmp_path / distance, runner_orders=attempts)
        publish_clean_database(spark, data_dir, str(tmp_path / folder), "parlour")

    def fail_on_items(df, table, *args, original_add=versions.add):
        if table.endswith("/items"):
            raise OSError("disk full")
        return original_add(df, table, *args)

    publish("3km")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(versions, "add", fail_on_items)
        publish("4km")
    with pytest.raises(DatabaseNameConflictError):
        publish("5km", folder="elsewhere")
    assert not (tmp_path / "elsewhere").exists()
    assert_same_rows(
        spark.sql("SELECT * FROM parlour.deliveries"), [(1, 2, None, 3, 9, None)]
    )

    publish("6km")
    assert_same_rows(
        spark.sql("SELECT * FROM parlour.deliveries"), [(1, 2, None, 6, 9, None)]
    )
    tables_df = (
        spark.sql("SHOW TABLES IN parlour")
        .filter("NOT isTemporary")
        .select("tableName")
    )
    assert_same_rows(tables_df, zip(PUBLISHED_TABLES))


def test_reports_are_read_only_and_do_not_need_raw_tables(spark, messy_dir, tmp_path):
    output_dir = tmp_path / "trattoria"
    missing_dir = str(tmp_path / "nowhere")
    first_df = query_clean_database(
        spark, messy_dir, str(output_dir), reports=["duration_range"]
    )
    paths_before = sorted(output_dir.rglob("*"))

    new_session = spark.newSession()
    second_df = query_clean_database(
        new_session, missing_dir, str(output_dir), reports=["duration_range"]
    )
    assert_same_rows(second_df, first_df.collect())
    results = run_reports(
        Database(new_session, output_dir), "delivered_by_product", "prep_moments"
    )
    for report_name, report_df in results.items():
        assert_meets_specification(report_name, report_df, messy_dir)
    assert len(results) == 2 and sorted(output_dir.rglob("*")) == paths_before


def test_rejects_unknown_report_and_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="no such standard report: profit"):
        run_reports(Database(spark, tmp_path), "profit")
    with pytest.raises(ValueError, match="not a name"):
        Database(spark, tmp_path, "a.b")
