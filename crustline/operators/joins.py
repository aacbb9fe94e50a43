"""Joins and lookups that handle data skew, where one id accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, col, count, isnotnull

# About 50 MB in memory, for rows with an id and one or two numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

# Estimated row size. An id is hot once its rows would fill a shuffle partition.
ROW_BYTES = 64
# Maximum number of ids to inline in a query plan as literals.
MAX_HOT_IDS = 1_000
# Expected number of sampled rows for an id exactly at the threshold; sets the sample fraction.
MIN_SAMPLE_HITS = 10


def hot_id_rows(spark: SparkSession) -> int:
    """Return the row count at which an id is hot, based on the advisory partition size."""
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return (
        1
        + spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(partition_size)
        // ROW_BYTES
    )


def find_hot_ids(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return the ids estimated to have at least ``min_rows`` rows, with their sample ``count``.

    An id with five times as many rows is missed with a probability of about 10^-12. That is good
    enough to choose between strategies that give the same result.
    """
    min_hits = min(MIN_SAMPLE_HITS, min_rows)
    sample_df = rows.select(key).dropna().sample(min_hits / min_rows, seed=0)
    return sample_df.groupBy(key).count().filter(col("count") >= min_hits)


def hot_id_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two large tables, where ``lookup`` has few rows per id. Null join keys are dropped.

    Eagerly samples ``rows`` to detect hot ids. Their matching lookup rows are counted and
    broadcast, so the hot rows avoid a shuffle. All other rows are shuffled once. If there are too
    many hot ids or matches, this falls back to Spark's skew handling, as in `skew_join`.
    """
    rows = rows.filter(isnotnull(key))
    hot_ids_df = find_hot_ids(rows, key, hot_id_rows(rows.sparkSession))
    hot_ids = collect_ids_if_small(hot_ids_df, key)
    if hot_ids is None:
        return skew_join(rows, disable_broadcast(lookup), key, how)
    if not hot_ids:
        return rows.join(disable_broadcast(lookup), key, how)
    is_hot = col(key).isin(hot_ids)
    hot_lookup = lookup.filter(is_hot)
    hot_df = skew_join(
        rows.filter(is_hot),
        broadcast_if_small(hot_lookup, hot_lookup.count()),
        key,
        how,
    )
    return (
        rows.filter(~is_hot)
        .join(disable_broadcast(lookup), key, how)
        .unionByName(hot_df)
    )


def collect_ids_if_small(rows: DataFrame, key: str) -> list[int] | None:
    """Collect the ids to the driver, or return None if there are more than ``MAX_HOT_IDS``."""
    id_rows = rows.select(key).orderBy(key).take(MAX_HOT_IDS + 1)
    return [row[key] for row in id_rows] if len(id_rows) <= MAX_HOT_IDS else None


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on an integer key so that Spark can split a hot id across many tasks.

    Use this when ``lookup`` is often small enough for Spark to broadcast, or ``rows`` would be
    expensive to sample. ``lookup`` must have few rows per id, normally one.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Grouping by the key just
    before or after the join prevents that. Joining on the key's bitwise complement matches the
    same rows, but gives the join its own shuffles.
    """
    lookup_key = f"lookup_{key}"
    left_key = bitwise_not(key)
    right_key = bitwise_not(lookup_key)
    join_condition = (
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
    )
    return rows.join(
        lookup.withColumnRenamed(key, lookup_key), join_condition, how
    ).drop(lookup_key)


class BatchIds:
    """A batch's ids, with their range and count computed once for pruning stored tables."""

    def __init__(self, batch: DataFrame, key: str, match_nulls: bool = False):
        self.ids = batch.select(key)
        self.key = key
        self.match_nulls = match_nulls
        row_count = count("*" if match_nulls else key)
        self.least, self.greatest, self.count = batch.agg(
            F.min(key), F.max(key), row_count
        ).first()

    def narrow(self, history: DataFrame) -> DataFrame:
        """Prune rows of ``history`` whose id is not in the batch, without a shuffle.

        The id range filter lets Parquet skip most of a history whose ids increase over time. If
        the batch is small enough, a broadcast semi join on its ids is also applied. Otherwise
        some non-matching rows remain for the caller's join to drop.
        """
        stored_id = col(self.key)
        batch_id = col("wanted_id")
        in_range = stored_id.between(self.least, self.greatest)
        pruned_df = history.filter(
            in_range | stored_id.isNull() if self.match_nulls else in_range
        )
        if self.count > MAX_BROADCAST_ROWS:
            return pruned_df
        join_condition = (
            stored_id.eqNullSafe(batch_id)
            if self.match_nulls
            else stored_id == batch_id
        )
        return pruned_df.join(
            broadcast(self.ids.toDF("wanted_id")), join_condition, "left_semi"
        )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, for a join side that grows with order volume.

    Spark estimates size from compressed files, and would broadcast millions of narrow rows.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for ``row_count`` narrow rows, or a sort-merge join if too many."""
    return (
        broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else disable_broadcast(rows)
    )


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery, usable in any row without a join."""
    return rows.agg(aggregate).scalar()
