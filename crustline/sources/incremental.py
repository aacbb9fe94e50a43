"""Incremental Parquet tables with exactly-once writes of numbered batches.

Each batch is written to its own directory and becomes visible only once the write commits. A job
that is stopped and replayed therefore neither loses nor duplicates rows, and write cost scales with
the batch size rather than the table size. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from crustline.operators.joins import BatchIds
from crustline.operators.profiling import union_all
from crustline.sources import files, versions

BATCH_COLUMN = "batch"
DELETED_COLUMN = "deleted"
LAYOUT_FILE = "_layout.json"

# Minimum size of the changes, as a fraction of the snapshot size, that justifies compaction.
COMPACTION_RATIO = 0.1


class BatchLog:
    """An append-only table stored under ``<path>/batch=<id>``. Batches are listed once, on init."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        current_versions = versions.find_current_versions(
            spark, path, f"{BATCH_COLUMN}=*"
        )
        self._folders = {
            int(name.partition("=")[2]): folder
            for name, folder in current_versions.items()
        }
        self._spans: dict[str, dict] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            batch for batch in self._folders if before is None or batch < before
        )

    def folder(self, batch: int) -> str:
        """Return the directory of a committed batch."""
        return self._folders[batch]

    def write(self, batch: int, df: DataFrame) -> None:
        """Write the latest batch, resolving columns by name, unless it is already committed."""
        _check_batch_order(self.path, batch, max(self._folders, default=None))
        if batch in self._folders:
            # A replayed stream commits its state only if the batch is recomputed.
            df.write.format("noop").mode("append").save()
        else:
            aligned_df = df.select(self.schema.names)
            folder = f"{self.path}/{BATCH_COLUMN}={batch}"
            self._folders[batch] = versions.add(aligned_df, folder, self.partition_by)

    def append_unseen(
        self,
        incoming_df: DataFrame,
        id_column: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        batch: int | None = None,
    ) -> None:
        """Apply ``transform`` to the rows whose ID is in no earlier batch and append the result.

        Rows that share an ID must be exact duplicates and are deduplicated. ``batch`` defaults to
        the next batch ID.
        """
        prior_batches = self.batches(before=batch)
        new_df = incoming_df.distinct()
        if prior_batches:
            new_df = new_df.join(
                self.look_up(incoming_df, id_column, batch), id_column, "left_anti"
            )
        self.write(
            max(prior_batches, default=-1) + 1 if batch is None else batch,
            transform(new_df),
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.scan(self.batches()).drop(BATCH_COLUMN)

    def look_up(
        self, df: DataFrame, id_column: str, before: int | None = None
    ) -> DataFrame:
        """Return the stored rows that may share an ID with ``df``, prefiltered by `BatchIds`."""
        lookup_ids = BatchIds(df, id_column)
        return lookup_ids.narrow(
            self.scan(self.may_hold(lookup_ids, self.batches(before)))
        )

    def may_hold(self, lookup_ids: BatchIds, batches: Iterable[int]) -> list[int]:
        """Return the batches whose min/max ID range overlaps that of ``lookup_ids``.

        All other batches can be skipped, so lookup cost does not grow with the table's history as
        long as IDs increase over time.
        """
        return [
            batch
            for batch in batches
            if _ranges_overlap(lookup_ids, self._span(batch, lookup_ids.key))
        ]

    def scan(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = StructType([*self.schema]).add(BATCH_COLUMN, "long")
        folders = [self.folder(batch) for batch in batches]
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        if not self.partition_by:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        reader = self.spark.read.schema(self.schema)
        scans = (
            reader.parquet(self.folder(b)).withColumn(BATCH_COLUMN, lit(b))
            for b in batches
        )
        return union_all(scans).select(schema.names)

    def size_in_bytes(self, batches: Iterable[int]) -> int:
        """Return the total on-disk size of the given batches."""
        return sum(
            files.size_in_bytes(self.spark, self.folder(batch)) for batch in batches
        )

    def _span(self, batch: int, id_column: str) -> dict:
        """Return a batch's min and max ID, computed lazily and cached in a sidecar file."""
        stats_path = f"{self.folder(batch)}/_span_of_{id_column}.json"
        id_range = self._spans.get(stats_path) or files.read_json_file(
            self.spark, stats_path
        )
        if id_range is None:
            bounds = F.min(id_column).alias("least"), F.max(id_column).alias("greatest")
            id_range = self.scan([batch]).agg(*bounds).first().asDict()
            files.write_json_file(self.spark, stats_path, id_range)
        self._spans[stats_path] = id_range
        return id_range


class KeyedTable:
    """A merge-on-read table that supports upserts, stored as a snapshot plus a change log.

    A change replaces all earlier rows with the same key; key comparison is null-safe. Every
    ``compact_every`` batches, the changes are compacted into a new snapshot if they are large
    enough. Snapshots are partitioned by the ``partition_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 25,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = schema.names
        self.key = list(key)
        self.compact_every = compact_every
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = BatchLog(
            spark,
            f"{path}/changes",
            StructType([*schema]).add(DELETED_COLUMN, "boolean"),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the table at its current state, for reading while another job writes to it."""
        metadata = files.read_json_file(spark, f"{path}/{LAYOUT_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no keyed table")
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    @classmethod
    def open_or_start(
        cls,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        build_initial_df: Callable[[], DataFrame],
        batch: int = 0,
        partition_by: Sequence[str] = (),
    ) -> "KeyedTable":
        """Open the table, calling ``build_initial_df`` to create it only if it does not exist."""
        if versions.find_current_versions(spark, f"{path}/snapshots"):
            return cls.open(spark, path)
        initial_df = build_initial_df()
        table = cls(spark, path, initial_df.schema, key, partition_by=partition_by)
        table.replace(batch, initial_df)
        return table

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been written yet."""
        snapshot_ids, change_ids = self._parts()
        return max(snapshot_ids + change_ids, default=None)

    def replace(self, batch: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as of ``batch``. Duplicate keys are allowed."""
        _check_batch_order(self.path, batch, self.last_batch())
        if self.last_batch() is None:
            metadata = {
                "schema": self.schema.jsonValue(),
                "key": self.key,
                "partition_by": self._snapshots.partition_by,
            }
            files.write_json_file(self.spark, f"{self.path}/{LAYOUT_FILE}", metadata)
        self._snapshots.write(batch, df)

    def upsert(self, batch: int, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert one row per changed key, deleting the keys for which ``deleted`` is true."""
        df = df.withColumn(DELETED_COLUMN, lit(False) if deleted is None else deleted)
        snapshot_ids, change_ids = self._parts(before=batch)
        if not snapshot_ids:
            self.replace(batch, df.filter(~col(DELETED_COLUMN)))
            return
        self._changes.write(batch, df)
        change_ids.append(batch)
        if len(change_ids) % self.compact_every == 0 and self._is_worth_compacting(
            snapshot_ids, change_ids
        ):
            self.replace(batch, self._combine(snapshot_ids, change_ids))

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Return the current rows, or the table's state before the given batch.

        ``where`` is pushed down to the snapshot and change log scans. If it matches a row, it must
        also match all later rows with that key, as any predicate on the key itself does.
        """
        snapshot_ids, change_ids = self._parts(before)
        condition = lit(True) if where is None else where
        return self._combine(snapshot_ids, change_ids, lambda df: df.filter(condition))

    def look_up(
        self,
        df: DataFrame,
        id_column: str,
        before: int | None = None,
        match_nulls: bool = False,
    ) -> DataFrame:
        """Like `read`, but limited to rows that may match ``df`` on a key column."""
        snapshot_ids, change_ids = self._parts(before)
        if not snapshot_ids:
            return self.read(before)
        lookup_ids = BatchIds(df, id_column, match_nulls)
        return self._combine(
            snapshot_ids,
            self._changes.may_hold(lookup_ids, change_ids),
            lookup_ids.narrow,
        )

    def upserted_by(self, batch: int) -> DataFrame:
        """Return the rows written by a batch, excluding deletes."""
        if batch not in self._changes.batches():
            return self._snapshots.scan([batch]).drop(BATCH_COLUMN)
        return (
            self._changes.scan([batch])
            .filter(~col(DELETED_COLUMN))
            .select(self.columns)
        )

    def superseded(self) -> list[str]:
        """Return the snapshot and change directories superseded by the latest snapshot.

        They are listed only once a later batch commits; until then a replay may still read them.
        """
        snapshot_ids, _ = self._parts(before=self.last_batch())
        latest_id = max(snapshot_ids, default=-1)
        old_snapshots = map(
            self._snapshots.folder, self._snapshots.batches(before=latest_id)
        )
        return [
            *old_snapshots,
            *map(self._changes.folder, self._changes.batches(latest_id + 1)),
        ]

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        latest_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch for batch in self._changes.batches(before) if batch > latest_id
        ]

    def _is_worth_compacting(
        self, snapshot_ids: list[int], change_ids: list[int]
    ) -> bool:
        threshold = COMPACTION_RATIO * self._snapshots.size_in_bytes(snapshot_ids)
        return self._changes.size_in_bytes(change_ids) >= threshold

    def _combine(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        snapshot_df = prefilter(self._snapshots.scan(snapshot_ids).drop(BATCH_COLUMN))
        if not change_ids:
            return snapshot_df
        changes_df = prefilter(self._changes.scan(change_ids))
        changed_keys_df = changes_df.select(
            [col(name).alias(f"changed_{name}") for name in self.key]
        )
        join_condition = [
            col(name).eqNullSafe(col(f"changed_{name}")) for name in self.key
        ]
        unchanged_df = snapshot_df.join(changed_keys_df, join_condition, "anti")
        if len(change_ids) > 1:
            values = struct(
                *(name for name in changes_df.columns if name not in self.key)
            )
            latest_df = changes_df.groupBy(self.key).agg(
                max_by(values, BATCH_COLUMN).alias("newest")
            )
            changes_df = latest_df.select(*self.key, "newest.*")
        return unchanged_df.unionByName(
            changes_df.filter(~col(DELETED_COLUMN)).select(self.columns)
        )


def _ranges_overlap(lookup_ids: BatchIds, id_range: dict) -> bool:
    if lookup_ids.least is None or id_range["least"] is None:
        return False
    return (
        lookup_ids.least <= id_range["greatest"]
        and id_range["least"] <= lookup_ids.greatest
    )


def _check_batch_order(path: str, batch: int, latest_batch: int | None) -> None:
    """Reject out-of-order batches.

    A stream that lost its checkpoint restarts at batch 0 and would mix data from two runs.
    """
    if latest_batch is not None and batch < latest_batch:
        raise ValueError(
            f"{path} already holds batch {latest_batch} and cannot take batch {batch}"
        )
