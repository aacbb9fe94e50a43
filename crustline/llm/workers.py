"""Runs NumPy and Arrow code on the executors, over a bounded amount of text at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from crustline.sources import files
from crustline.sources.scratch import create_scratch_folder

# Work arrays take some tens of times the size of their text.
CHUNK_BYTES = 2 << 20
BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE_DIR = Path(__file__).parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the executors, and keep Arrow batches small unless a size is set."""
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, 4 * CHUNK_BYTES)
    archive_name = f"{PACKAGE_DIR.name}.zip"
    already_sent = any(
        file.endswith(archive_name) for file in spark.sparkContext.listFiles
    )
    if already_sent or not PACKAGE_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = f"{create_scratch_folder(spark, 'code')}/{archive_name}"
    files.write_bytes(spark, location, content.getvalue())
    spark.sparkContext.addPyFile(location)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as bytes, with null as the empty text."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_utf8_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of whole texts of about ``CHUNK_BYTES``, each with its place in the array."""
    encoded = to_utf8_bytes(texts)
    first = size = 0
    for end, text in enumerate(encoded, 1):
        size += len(text)
        if size >= CHUNK_BYTES or end == len(encoded):
            yield slice(first, end), encoded[first:end]
            first, size = end, 0


def make_text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """Turn a function of a list of UTF-8 texts, and any further arrays, into a column function."""
    prepare_workers(spark)

    def in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        parts = [
            function(chunk, *(other[rows] for other in others)).cast(result)
            for rows, chunk in iter_utf8_chunks(texts)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    in_chunks.__name__ = function.__name__
    # Spark would copy a deterministic function into every filter on its result, and run it twice.
    return arrow_udf(in_chunks, from_arrow_type(result)).asNondeterministic()
