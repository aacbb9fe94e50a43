"""Assign documents to shards balanced by byte size, token count and row count.

Identical texts form a group and are assigned together. A group's *demand* is its bytes, tokens and
rows as fractions of one shard's capacity. In descending order of size, each group is assigned to
the shard whose residual capacity has the highest dot product with that demand (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

For parallelism, groups are processed in waves (batches of similarly sized groups). Each wave is
hash-partitioned into lanes, and each lane packs its groups into an equal fraction of every shard's
residual capacity. Only the shard loads are collected to the driver, and later waves of smaller
groups correct the imbalance left by earlier ones.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    md5,
    octet_length,
    pmod,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from crustline.llm.frames import (
    unique_column_name,
    choose_lane_count,
    compute_lane_offsets,
    materialize_lookup,
    with_duplicate_salt,
)
from crustline.llm.tokens import broadcast_encoder, token_count
from crustline.operators.joins import broadcast_if_small, disable_broadcast
from crustline.sources.scratch import materialize

DIMENSIONS = ("size", "n_tokens", "n_rows")
# Dot product weights. Bytes take priority when the three dimensions cannot all be balanced.
DIMENSION_WEIGHTS = (16, 4, 1)
# Bytes per record in addition to the text: an id and a length.
RECORD_OVERHEAD = 16
GROUPS_PER_LANE = 20_000
# Maximum ratio between the largest and smallest demand within a wave.
WAVE_RATIO = 256
# Groups larger than a shard are split into pieces of roughly this fraction of shard capacity.
PIECE_CAPACITY_FRACTION = 0.05


def assign_shards(
    docs_df: DataFrame, num_shards: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    The result also contains ``doc_id``, ``size`` (UTF-8 bytes plus ``RECORD_OVERHEAD``),
    ``n_tokens`` and ``text_crc32``. A group is split only if it exceeds shard capacity in some
    dimension, using a hash of the id plus a salt for heavily duplicated ids. Individual texts are
    never split. Null text is treated as empty, and rows with null or duplicate ids each get a slot.
    Ties are broken by hash, so the result is independent of input partitioning. Other columns are
    dropped, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    records_df = materialize(_measure_records(docs_df, tokenizer_file), "record_sizes")
    totals = records_df.agg(
        *(coalesce(F.sum(name), lit(0)) for name in DIMENSIONS)
    ).first()
    capacity = np.maximum(totals, 1) / num_shards

    records_df = records_df.withColumn("piece", _piece_index(records_df, capacity))
    groups_df = materialize(
        _aggregate_demands(records_df, ["group", "piece"], capacity), "group_demands"
    )
    lane = pmod(
        xxhash64("doc_id", "group", "copy"),
        lit(choose_lane_count(totals[-1] // num_shards)),
    )
    assigned_df = records_df.join(
        _assign_groups_to_shards(groups_df, num_shards), ["group", "piece"]
    ).withColumn("lane", lane)
    assigned_df = materialize(assigned_df, "placed_records")

    lane_window = Window.partitionBy("shard", "lane").orderBy("group", "doc_id")
    offsets_df = materialize_lookup(
        compute_lane_offsets(assigned_df, "shard"), "slot_offsets"
    )
    ranked_df = assigned_df.withColumn("rank", row_number().over(lane_window))
    slot = (col("offset") + col("rank") - 1).alias("slot")
    return ranked_df.join(offsets_df, ["shard", "lane"]).select(
        "doc_id", "size", "n_tokens", "text_crc32", "shard", slot
    )


def write_shards(docs_df: DataFrame, assignment_df: DataFrame, folder: str) -> None:
    """Write documents to ``<folder>/shard=<n>`` as Parquet files range-partitioned by slot.

    Rows with the same id and text are written consecutively. An existing ``shard`` column is
    overwritten. The write fails if ``folder`` already exists.
    """
    location_col = unique_column_name(docs_df, "place")
    first_locations_df = assignment_df.groupBy("doc_id", "text_crc32").agg(
        F.min(struct("shard", "slot")).alias("at")
    )
    lookup_df = first_locations_df.select(struct("*").alias(location_col))
    same_id = col("doc_id").eqNullSafe(col(location_col).doc_id)
    same_text = _checksum("text") == col(location_col).text_crc32
    assigned_df = docs_df.join(disable_broadcast(lookup_df), same_id & same_text)
    sort_keys = ["shard", col(location_col).at.slot]
    assigned_df = assigned_df.withColumn("shard", col(location_col).at.shard)
    sorted_df = assigned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.drop(location_col).write.partitionBy("shard").parquet(folder)


def fit_by_dot_product(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``demands`` to a bin, given each bin's ``residual`` capacity."""
    residual = residual.copy()
    bin_indices = np.empty(len(demands), np.int32)
    for i, (demand, weighted_demand) in enumerate(
        zip(demands, demands * DIMENSION_WEIGHTS)
    ):
        bin_indices[i] = best_bin = residual.dot(weighted_demand).argmax()
        residual[best_bin] -= demand
    return bin_indices


def _checksum(text: str) -> Column:
    return crc32(coalesce(text, lit("")))


def _measure_records(docs_df: DataFrame, tokenizer_file: str | None) -> DataFrame:
    encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_file)
    text = coalesce("text", lit(""))
    return with_duplicate_salt(docs_df.select("doc_id", "text")).select(
        "doc_id",
        "copy",
        unhex(md5(text)).alias("group"),
        _checksum("text").alias("text_crc32"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        token_count(docs_df.sparkSession, encoder, "text").alias("n_tokens"),
        lit(1).alias("n_rows"),
    )


def _aggregate_demands(
    records_df: DataFrame, keys: list[str], capacity: np.ndarray
) -> DataFrame:
    demands = [
        (F.sum(name) / float(dim_capacity)).alias(name)
        for name, dim_capacity in zip(DIMENSIONS, capacity)
    ]
    return (
        records_df.groupBy(*keys)
        .agg(*demands)
        .withColumn("load", greatest(*DIMENSIONS))
    )


def _piece_index(records_df: DataFrame, capacity: np.ndarray) -> Column:
    """Return each record's piece index within its group.

    Fewer than three groups per shard can be oversized, so they are safe to collect to the driver.
    """
    oversized_groups = (
        _aggregate_demands(records_df, ["group"], capacity)
        .filter(col("load") > 1)
        .collect()
    )
    if not oversized_groups:
        return lit(0)
    piece_counts = map_from_arrays(
        lit([row.group.hex().upper() for row in oversized_groups]),
        lit(
            [math.ceil(row.load / PIECE_CAPACITY_FRACTION) for row in oversized_groups]
        ),
    )
    return pmod(
        F.hash("doc_id", "copy"), coalesce(piece_counts[F.hex("group")], lit(1))
    )


def _assign_groups_to_shards(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return a lookup table from (group, piece) to ``shard``, marked for broadcast if small."""
    wave = greatest(floor(-log(float(WAVE_RATIO), "load")), lit(0))
    wave_sizes = dict(groups_df.groupBy(wave).count().collect()) or {0: 0}
    residual = np.ones((num_shards, len(DIMENSIONS)))
    wave_dfs = []
    for wave_index, wave_size in sorted(wave_sizes.items()):
        if wave_dfs:
            for shard, *used_capacity in (
                wave_dfs[-1].groupBy("shard").sum(*DIMENSIONS).collect()
            ):
                # Round so that floating-point summation order does not affect the result.
                residual[shard] -= np.round(used_capacity, 6)
        num_lanes = 1 + wave_size // GROUPS_PER_LANE
        packed_df = _pack_lanes(
            groups_df.filter(wave == wave_index), residual / num_lanes, num_lanes
        )
        wave_dfs.append(materialize(packed_df, "placed_groups"))
    assignment_df = reduce(DataFrame.unionByName, wave_dfs).select(
        "group", "piece", "shard"
    )
    return broadcast_if_small(assignment_df, 4 * sum(wave_sizes.values()))


def _pack_lanes(
    groups_df: DataFrame, residual: np.ndarray, num_lanes: int
) -> DataFrame:
    def pack_lane(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("load", "descending"),
            ("group", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        demands = np.column_stack([table[name] for name in DIMENSIONS])
        # Permute the shards per lane so ties break differently and imbalances do not accumulate.
        shard_order = np.random.default_rng(table["lane"][0].as_py()).permutation(
            len(residual)
        )
        shard_ids = shard_order[fit_by_dot_product(demands, residual[shard_order])]
        return table.append_column("shard", pa.array(shard_ids, pa.int32()))

    bucketed_df = groups_df.withColumn(
        "lane", pmod(xxhash64("group", "piece"), lit(num_lanes))
    )
    schema = bucketed_df.withColumn("shard", lit(0)).schema
    return bucketed_df.groupBy("lane").applyInArrow(pack_lane, schema)
