"""Read and write a tokenised corpus as ORC files sorted by document id.

A corpus folder contains two tables. ``documents`` has one row per document, with its token ids in
an integer array that ORC run-length encodes. Small stripes allow parallel reads, and their
statistics, row indexes and Bloom filters let a ``doc_id`` lookup skip nearly all of them.
``parts`` has one row per file with the total token count of all earlier files, and is written last.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from crustline.llm.frames import with_duplicate_salt
from crustline.llm.tokens import broadcast_encoder
from crustline.llm.workers import prepare_workers, iter_utf8_chunks
from crustline.operators.joins import broadcast_if_small

DOCUMENTS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
PARTS_SCHEMA = "part int, base long"
ORC_OPTIONS = {
    "compression": "zstd",
    # Format version 0.12 enables adaptive run-length encoding (RLEv2) for integers.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.rows.between.memory.checks": "1000",
}


def write_token_files(
    docs_df: DataFrame,
    corpus_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the corpus to ``corpus_dir``.

    The directory must not already contain a corpus. Null or empty text is stored as just
    ``end_id``. Null document ids sort first. All rows with a duplicate id are stored, in an order
    that depends only on their texts; a heavily duplicated row is spread across several files. Other
    columns are dropped, and empty input produces an empty corpus. At most one file is written per
    shuffle partition.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice, texts in iter_utf8_chunks(batch["text"]):
                token_ids = encoder().ended_lists(texts, end_id)
                offsets = token_ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": np.full(len(texts), partition_id, np.int32),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids,
                    }
                )
                tokens_written += offsets[-1]

    # Shuffle before tokenising: text is smaller than token ids, and range sampling skips encoding.
    texts_df = with_duplicate_salt(docs_df.select(col("doc_id").cast("long"), "text"))
    texts_df = texts_df.select("doc_id", "text", xxhash64("text", "copy").alias("tie"))
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded_df = sorted_df.mapInArrow(encode_partition, DOCUMENTS_SCHEMA)
    writer = encoded_df.write.options(**ORC_OPTIONS).option(
        "orc.stripe.size", stripe_bytes
    )
    writer.orc(f"{corpus_dir}/documents")

    part_sizes_df = (
        _read_documents(spark, corpus_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    base_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", base_offset.alias("base")).write.orc(
        f"{corpus_dir}/parts"
    )


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is decoded only if used.
    """
    parts_df = spark.read.schema(PARTS_SCHEMA).orc(f"{corpus_dir}/parts")
    joined_df = _read_documents(spark, corpus_dir).join(
        broadcast_if_small(parts_df, parts_df.count()), "part"
    )
    start = col("base") + col("offset")
    return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def ids_checksum(ids_col: Column | str) -> Column:
    """Compute the CRC-32 of a token id array, encoding each id as a little-endian uint32."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return checksum(ids_col)


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{corpus_dir}/documents")
