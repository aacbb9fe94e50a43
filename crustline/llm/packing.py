"""Length bucketing: group sequences into training batches with minimal padding.

The first pass computes only document lengths. Dynamic programming over the length histogram then
selects the bucket boundaries. The second pass shuffles the texts once, tokenizes them and ranks the
sequences within each bucket, which determines their batches. Token ids are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crustline.llm.frames import (
    choose_lane_count,
    compute_lane_offsets,
    materialize_lookup,
    with_duplicate_salt,
)
from crustline.llm.tokens import broadcast_encoder, token_count
from crustline.llm.words import lengths_to_offsets, offsets_to_parent_indices
from crustline.llm.workers import iter_utf8_chunks
from crustline.sources.scratch import materialize

# The end-of-text token id of the default tokenizer.
END_OF_TEXT_ID = 50256

SEQUENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "n_tokens": pa.int32(),
        "padded_length": pa.int32(),
        "batch_id": pa.int64(),
        "slot": pa.int32(),
        "ids": pa.list_(pa.int32()),
    }
)


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise total padding for the histogram."""
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))
    # cost[k, j]: minimum tokens, including padding, for the j shortest lengths in exactly k buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    previous_end = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], previous_end[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = previous_end[bucket, end]
    return boundaries[::-1]


def pack_documents(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, split into sequences and assign each to a batch.

    Returns one row per sequence: ``doc_id``, ``piece`` (zero-based; all but a document's last have
    ``max_length`` tokens), ``n_tokens``, ``padded_length``, ``batch_id``, ``slot`` and ``ids``.
    Batch ids and slots are contiguous from 0. Each batch has a single padded length and as many
    sequences as fit in ``token_budget``; only the last batch of a bucket may have fewer.

    No tokens are dropped. Null or empty text yields only ``end_id``, and rows with null or duplicate
    ids are packed normally. Sequences within a bucket are ordered by a hash of id and text, so the
    order is independent of partitioning, and heavily duplicated rows are salted to spread them over
    the bucket. Other columns are dropped, and empty input produces empty output.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= token_budget, and at least one bucket"
        )
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    texts = with_duplicate_salt(docs.select("doc_id", "text"))
    texts = texts.select(
        "doc_id", "text", xxhash64("doc_id", "text", "copy").alias("draw")
    )

    doc_length = token_count(spark, encoder, "text") + 1
    doc_lengths = materialize(
        texts.select("draw", doc_length.alias("length")), "document_lengths"
    )
    piece_starts = sequence(lit(0), col("length") - 1, lit(max_length))
    piece_length = least(col("length") - col("start"), lit(max_length))
    pieces = doc_lengths.withColumn("start", explode(piece_starts)).withColumn(
        "length", piece_length
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    layout = _BucketLayout(
        histogram, find_optimal_boundaries(histogram, buckets) or [1], token_budget
    )

    bucket = sum(
        (col("length") > boundary).cast("int")
        for boundary in layout.boundaries.tolist()
    )
    lane = pmod("draw", lit(choose_lane_count(sum(histogram.values()))))
    offsets = compute_lane_offsets(
        pieces.withColumns({"bucket": bucket, "lane": lane}), "bucket"
    )
    first_ranks = [
        F.sum(when(col("bucket") == bucket_index, col("offset")).otherwise(0))
        for bucket_index in range(len(layout.boundaries))
    ]
    lane_offsets = offsets.groupBy("lane").agg(array(*first_ranks).alias("first_ranks"))

    def encode_and_assign_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_ranks = {}
        for record_batch in record_batches:
            for rows, chunk in iter_utf8_chunks(record_batch["text"]):
                doc_indices, sequences = _split_into_sequences(
                    encoder().ended_lists(chunk, end_id), max_length
                )
                parent_rows = record_batch[rows].drop_columns("text").take(doc_indices)
                assignments = layout.place(
                    parent_rows, sequences["n_tokens"], next_ranks
                )
                columns = {"doc_id": parent_rows["doc_id"], **sequences, **assignments}
                yield pa.record_batch(columns).select(SEQUENCES_SCHEMA.names).cast(
                    SEQUENCES_SCHEMA
                )

    return (
        texts.withColumn("lane", lane)
        .repartition("lane")
        .join(
            materialize_lookup(lane_offsets, "lane_offsets", width=len(first_ranks)),
            "lane",
        )
        .sortWithinPartitions("lane", "draw", "doc_id")
        .mapInArrow(encode_and_assign_batches, from_arrow_schema(SEQUENCES_SCHEMA))
    )


def collate(sequences: DataFrame, pad_id: int = END_OF_TEXT_ID) -> DataFrame:
    """Aggregate packed sequences into one row per batch: ``doc_ids``, ``lengths`` and ``input_ids``.

    ``input_ids`` is a 2D array, right-padded with ``pad_id``, that fits within the token budget.
    """
    members = array_sort(collect_list(struct("slot", "doc_id", "n_tokens", "ids")))
    batches = sequences.groupBy("batch_id", "padded_length").agg(
        members.alias("members")
    )

    def pad_sequence(member: Column) -> Column:
        padding = array_repeat(lit(pad_id), col("padded_length") - member.n_tokens)
        return concat(member.ids, padding)

    return batches.select(
        "batch_id",
        col("members.doc_id").alias("doc_ids"),
        col("members.n_tokens").alias("lengths"),
        transform("members", pad_sequence).alias("input_ids"),
    )


def _split_into_sequences(
    documents: pa.ListArray, max_length: int
) -> tuple[np.ndarray, dict]:
    """Return each sequence's document index, and its ``piece``, ``n_tokens`` and ``ids``."""
    doc_offsets = documents.offsets.to_numpy()
    piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // max_length))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    sequence_offsets = np.append(
        doc_offsets[doc_indices] + piece * max_length, doc_offsets[-1]
    ).astype(np.int32)
    token_ids = pa.ListArray.from_arrays(sequence_offsets, documents.values)
    return doc_indices, {
        "piece": piece,
        "n_tokens": np.diff(sequence_offsets),
        "ids": token_ids,
    }


class _BucketLayout:
    """The padded length, batch size and first batch id of each bucket."""

    def __init__(
        self, histogram: Mapping[int, int], boundaries: Sequence[int], token_budget: int
    ):
        self.boundaries = np.array(boundaries)
        self.capacities = token_budget // self.boundaries
        bucket_sizes = np.zeros_like(self.boundaries)
        for length, count in histogram.items():
            bucket_sizes[self.boundaries.searchsorted(length)] += count
        self.first_batches = lengths_to_offsets(-(-bucket_sizes // self.capacities))

    def place(
        self, rows: pa.RecordBatch, lengths: np.ndarray, next_ranks: dict
    ) -> dict:
        """Assign each sequence its lane's next batch slot, updating ``next_ranks`` in place."""
        buckets = self.boundaries.searchsorted(lengths)
        ranks = np.empty(len(buckets), np.int64)
        for row, (lane, bucket) in enumerate(
            zip(rows["lane"].to_pylist(), buckets.tolist())
        ):
            if lane not in next_ranks:
                next_ranks[lane] = rows["first_ranks"][row].as_py()
            ranks[row] = next_ranks[lane][bucket]
            next_ranks[lane][bucket] += 1
        batch_offset, slot = np.divmod(ranks, self.capacities[buckets])
        return {
            "padded_length": self.boundaries[buckets],
            "batch_id": self.first_batches[buckets] + batch_offset,
            "slot": slot,
        }
