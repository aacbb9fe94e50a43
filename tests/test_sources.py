"""Tests for raw table reads and for table writes that are safe to retry after an interruption."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, raise_error

from crustline.sources import scratch
from crustline.sources.concurrency import map_concurrently
from crustline.sources.database import Database, DatabaseNameConflictError
from crustline.sources.incremental import BatchLog, KeyedTable
from crustline.sources.raw import fingerprint_tables, read_validated_tables
from crustline.sources.schemas import BASE_TABLE_SCHEMAS, SchemaMismatchError
from tests.support import add_file, to_arrow_table, assert_same_rows, create_df

KEY_VALUE_SCHEMA = "id bigint, v string"


def simulate_interrupted_write(folder: str) -> None:
    """Delete the _SUCCESS marker to simulate a write interrupted just before completion."""
    (Path(folder.removeprefix("file:")) / "_SUCCESS").unlink()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"pizza_id": [1]}, "pizza_name is missing"),
        ({"pizza_id": ["1"], "pizza_name": ["a"]}, "pizza_id is string, not bigint"),
        ({"pizza_id": [1], "pizza_name": ["a"], "price": [9]}, "price is not declared"),
    ],
)
def test_rejects_table_with_schema_mismatch(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "pizza_names.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_validated_tables(spark, str(tmp_path), "pizza_names")


def test_accepts_int32_ids_and_reordered_columns(spark, tmp_path):
    columns = {"pizza_name": ["a"], "pizza_id": pa.array([1], pa.int32())}
    pq.write_table(pa.table(columns), tmp_path / "pizza_names.parquet")
    names_df = read_validated_tables(spark, str(tmp_path), "pizza_names")["pizza_names"]
    assert names_df.dtypes == [("pizza_id", "bigint"), ("pizza_name", "string")]
    assert_same_rows(names_df, [(1, "a")])


def test_reads_files_with_mixed_int32_and_int64_ids(spark, tmp_path):
    add_file(tmp_path, "pizza_names", [(2**40, None)])
    int32_table = pa.table({"pizza_id": pa.array([1], pa.int32()), "pizza_name": ["a"]})
    pq.write_table(int32_table, tmp_path / "pizza_names.parquet" / "narrow.parquet")
    names_df = read_validated_tables(spark, str(tmp_path), "pizza_names")["pizza_names"]
    assert_same_rows(names_df, [(2**40, None), (1, "a")])


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("runners", "runner_id"),
        ("runners", "registration_date"),
        ("customer_orders", "order_time"),
    ],
)
def test_distinguishes_missing_column_from_null_values(spark, tmp_path, table, column):
    null_rows = [[None] * len(BASE_TABLE_SCHEMAS[table])]
    add_file(tmp_path, table, null_rows)
    incomplete_table = to_arrow_table(table, null_rows).drop_columns(column)
    pq.write_table(incomplete_table, tmp_path / f"{table}.parquet" / "stray.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"{column} is missing from .*stray.parquet"
    ):
        read_validated_tables(spark, str(tmp_path), table)


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    add_file(tmp_path, "pizza_names", [(1, "a")])
    before = fingerprint_tables(spark, str(tmp_path), ["pizza_names"])
    assert fingerprint_tables(spark, str(tmp_path), ["pizza_names"]) == before
    add_file(tmp_path, "pizza_names", [(1, "a")])
    assert fingerprint_tables(spark, str(tmp_path), ["pizza_names"]) != before


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = scratch.materialize(spark.range(3), "numbers")
    assert_same_rows(scratch_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in scratch_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    row_counts = []

    def run_job(name):
        if name == "bad":
            raise ValueError(name)
        row_counts.append(spark.range(5).count())

    with pytest.raises(ValueError, match="bad"):
        map_concurrently(spark, run_job, ["bad", "a", "b"])
    assert row_counts == [5, 5]


def test_rejects_database_location_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Database(spark, tmp_path / "shop[1]")


def test_partially_written_table_is_unreadable_until_replaced(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    simulate_interrupted_write(database.current_folders()["t"])
    with pytest.raises(FileNotFoundError):
        database.read("t")
    database.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert_same_rows(database.read("t"), [(2, "new")])


def test_replace_is_atomic_and_preserves_existing_files(spark, tmp_path):
    database = Database(spark, tmp_path)
    old_df = database.replace("t", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    old_df.write.parquet(str(tmp_path / "t" / "v1-backup"))
    with pytest.raises(Exception, match="disk full"):
        database.replace(
            "t", old_df.withColumn("v", raise_error("disk full").cast("string"))
        )
    assert_same_rows(database.read("t"), [(1, "old")])

    for _ in range(9):
        database.replace("t", database.read("t").withColumn("id", col("id") + 1))
    assert_same_rows(database.read("t"), [(10, "old")])
    assert_same_rows(old_df, [(1, "old")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "t" / "v1-backup")), [(1, "old")]
    )


def test_publish_points_catalog_to_latest_table_version(spark, tmp_path):
    database = Database(spark, tmp_path)
    for rows in ([(1, "old")], [(2, "new")]):
        database.publish({"t": create_df(spark, KEY_VALUE_SCHEMA, rows)})
        assert_same_rows(spark.table(f"{database.catalog_name}.t"), rows)


def test_publish_rejects_catalog_name_used_by_another_location(spark, tmp_path):
    tables_a, tables_b = (
        {"t": create_df(spark, KEY_VALUE_SCHEMA, [(1, value)])} for value in "ab"
    )
    Database(spark, tmp_path / "a" / "twin").publish(tables_a)
    with pytest.raises(DatabaseNameConflictError, match="crustline_twin"):
        Database(spark, tmp_path / "b" / "twin").publish(tables_b)
    assert not (tmp_path / "b").exists()
    Database(spark, tmp_path / "b" / "twin", "other_twin").publish(tables_b)
    assert_same_rows(spark.table("crustline_twin.t"), [(1, "a")])
    assert_same_rows(spark.table("other_twin.t"), [(1, "b")])


def test_lists_superseded_versions_and_batches(spark, tmp_path):
    database = Database(spark, tmp_path)
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    keyed_table = KeyedTable(
        spark, database.path("k"), df.schema, ["id"], compact_every=2
    )
    for batch_id in range(4):
        keyed_table.upsert(batch_id, df)
    for _ in range(2):
        database.replace("t", df)
    assert [
        f.removeprefix(database.location) for f in database.superseded_folders()
    ] == [
        "/k/changes/batch=1/v1",
        "/k/changes/batch=2/v1",
        "/k/snapshots/batch=0/v1",
        "/t/v1",
    ]


def test_batch_log_appends_by_column_name_and_skips_existing_ids(spark, tmp_path):
    initial_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")])
    log = BatchLog(spark, str(tmp_path), initial_df.schema)
    assert_same_rows(log.read(), [])
    log.append_unseen(initial_df, "id")
    log.append_unseen(
        create_df(spark, "v string, id bigint", [("b", 2), ("c", 3)]), "id"
    )
    log.append_unseen(create_df(spark, KEY_VALUE_SCHEMA, []), "id")
    assert_same_rows(log.read(), [(1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(ValueError, match="already holds batch 2"):
        log.write(0, initial_df)


def test_batch_log_lookup_prunes_batches_by_id_range(spark, tmp_path):
    batches = [
        [(None, "a")],
        [(1, "b"), (5, "c")],
        [],
        [(6, "d"), (7, "e")],
        [(8, "f")],
    ]
    lookup_df = create_df(spark, KEY_VALUE_SCHEMA, [(5, "x"), (6, "y")])
    log = BatchLog(spark, str(tmp_path), lookup_df.schema)
    for batch_id, rows in enumerate(batches):
        log.write(batch_id, create_df(spark, KEY_VALUE_SCHEMA, rows))
    # Simulate a min/max statistics file truncated by an interrupted job.
    (tmp_path / "batch=1" / "v1" / "_span_of_id.json").write_text('{"least": 1, "grea')

    for reader in (log, BatchLog(spark, str(tmp_path), lookup_df.schema)):
        matched_df = reader.look_up(lookup_df, "id")
        assert_same_rows(matched_df, [(5, "c", 1), (6, "d", 3)])
        assert {file.split("/")[-3] for file in matched_df.inputFiles()} == {
            "batch=1",
            "batch=3",
        }


def test_batch_log_ignores_incomplete_batch_and_replaces_it_on_retry(spark, tmp_path):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    log = BatchLog(spark, str(tmp_path), df.schema)
    log.append_unseen(df, "id")
    simulate_interrupted_write(log.folder(0))
    reopened_log = BatchLog(spark, str(tmp_path), df.schema)
    assert_same_rows(reopened_log.read(), [])
    reopened_log.append_unseen(df, "id")
    assert_same_rows(reopened_log.read(), [(1, "a")])


@pytest.mark.parametrize("compact_every", [2, 50])
def test_keyed_table_upserts_deletes_and_replays(spark, tmp_path, compact_every):
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")]
    initial_df = create_df(spark, KEY_VALUE_SCHEMA, initial_rows)
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id"], compact_every)
    assert table.last_batch() is None
    table.replace(0, initial_df)
    batches = {
        1: [(1, "x"), (4, "y")],
        2: [(2, None), (None, "z"), (4, None)],
        3: [(4, "back")],
    }
    for batch_id in (1, 2, 2, 3):
        table.upsert(
            batch_id,
            create_df(spark, KEY_VALUE_SCHEMA, batches[batch_id]),
            deleted=isnull("v"),
        )

    assert_same_rows(
        KeyedTable.open(spark, str(tmp_path)).read(), table.read().collect()
    )
    assert table.last_batch() == 3
    assert_same_rows(
        table.read(), [(1, "x"), (3, "c"), (3, "d"), (None, "z"), (4, "back")]
    )
    assert_same_rows(table.read(before=1), initial_rows)
    assert_same_rows(table.upserted_by(2), [(None, "z")])
    assert (tmp_path / "snapshots" / "batch=2").exists() == (compact_every == 2)
    with pytest.raises(ValueError, match="already holds batch 3"):
        table.upsert(0, initial_df)
