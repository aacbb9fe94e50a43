"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    transform,
)

from crustline.operators.joins import broadcast_if_small
from crustline.sources.scratch import materialize

# Maximum number of rows an id can have before its duplicate rows are salted.
MAX_ROWS_PER_ID = 32


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return transform(array(value), body)[0]


def materialize_lookup(df: DataFrame, label: str, width: int = 1) -> DataFrame:
    """Materialize and count one side of a join, so it is broadcast only if known to be small.

    Otherwise it is shuffled directly from its files, which lets Spark split a skewed key on the
    other side. ``width`` is the row size relative to a row of an id and one or two numbers.
    """
    materialized = materialize(df, label)
    return broadcast_if_small(materialized, materialized.count() * width)


def with_duplicate_salt(docs: DataFrame) -> DataFrame:
    """Add a ``copy`` salt to rows of ``doc_id`` and ``text`` so hashing spreads duplicate rows.

    For an id (including null) with more than ``MAX_ROWS_PER_ID`` rows, identical rows are numbered
    from 0. Other rows get null, which leaves their hashes unchanged. Duplicates are counted and
    then regenerated in chunks, so no single task handles them all and the numbering is
    deterministic across task retries.
    """
    count = col("count")
    chunk_start = col("first")
    id_counts = docs.groupBy(col("doc_id").alias("crowded_id")).count()
    skewed_ids = id_counts.filter(count > MAX_ROWS_PER_ID).drop("count")
    if skewed_ids.isEmpty():
        return docs.withColumn("copy", lit(None).cast("long"))

    skewed_ids = materialize_lookup(skewed_ids, "crowded_ids")
    same_id = col("doc_id").eqNullSafe(col("crowded_id"))
    duplicate_counts = (
        docs.join(skewed_ids, same_id, "left_semi").groupBy("doc_id", "text").count()
    )
    chunk_size = ceil(sqrt(count))
    chunks = duplicate_counts.withColumn(
        "first", explode(sequence(lit(0), count - 1, chunk_size))
    )
    # Chunks are small until exploded, so fix the partition count to prevent coalescing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = explode(
        sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)
    ).alias("copy")
    salted = chunks.repartition(num_partitions, "doc_id", "text", "first").select(
        "doc_id", "text", salt
    )
    return docs.join(skewed_ids, same_id, "left_anti").unionByName(
        salted, allowMissingColumns=True
    )


def choose_lane_count(num_rows: int) -> int:
    """Choose the number of lanes (hash buckets), keeping both their size and their count small."""
    return 1 + 4 * math.isqrt(num_rows)


def compute_lane_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the ``offset`` of each group and ``lane``: the group's row count in earlier lanes.

    Adding a row's rank within its lane gives consecutive row numbers across the group, without
    moving the whole group to a single task.
    """
    lane_window = Window.partitionBy(group_col).orderBy("lane")
    counts = df.groupBy(group_col, "lane").count()
    offset = F.sum("count").over(lane_window) - col("count")
    return counts.select(group_col, "lane", offset.alias("offset"))
