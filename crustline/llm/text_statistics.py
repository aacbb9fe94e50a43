"""Language-agnostic, document-level statistics for separating prose from low-quality text."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from crustline.llm.words import WHITESPACE, offsets_to_parent_indices, split_words
from crustline.llm.workers import make_text_udf

# Byte classes, each reported as a fraction of the text's total bytes.
BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": b"#$%&*+/<=>@\\^_`{|}~[]",
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "space_share": WHITESPACE,
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
}
WORD_STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
)
LINE_STATISTICS = ("mean_line_bytes", "repeated_line_share", "unfinished_line_share")
STATISTIC_NAMES = (*BYTE_CLASSES, *WORD_STATISTICS, *LINE_STATISTICS)

# Word and bigram repetition rates grow with text length. Counting repeats within segments of this
# many words prevents long texts from being scored as repetitive.
SEGMENT_WORDS = 200
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”。")


def statistics_column(spark: SparkSession, text_col: Column | str) -> Column:
    """Return a struct column with the fields in ``STATISTIC_NAMES``, all 0 for null or empty text."""
    return make_text_udf(
        spark, text_statistics, pa.struct(dict.fromkeys(STATISTIC_NAMES, pa.float64()))
    )(text_col)


def text_statistics(texts: Sequence[bytes]) -> pa.StructArray:
    """Compute the statistics for a batch of UTF-8 encoded texts."""
    line_stats = np.array([_compute_line_statistics(text) for text in texts]).T
    columns = [
        *_compute_byte_ratios(texts),
        *_compute_word_statistics(texts),
        *line_stats,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.float64()) for c in columns], STATISTIC_NAMES
    )


def _compute_byte_ratios(texts: Sequence[bytes]) -> list[np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    return [
        counts[:, list(class_bytes)].sum(axis=1) / sizes
        for class_bytes in BYTE_CLASSES.values()
    ]


def _compute_word_statistics(texts: Sequence[bytes]) -> list[np.ndarray]:
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    doc_indices = offsets_to_parent_indices(words.bounds)
    vocab_size = len(words.vocabulary)

    def average_per_word(
        value_doc_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(value_doc_indices, values, len(texts)) / np.maximum(
            n_words, 1
        )

    positions = np.arange(len(doc_indices)) - words.bounds[doc_indices]
    is_segment_start = positions % SEGMENT_WORDS == 0
    segment_ids = np.cumsum(is_segment_start) - 1
    segment_doc_indices = doc_indices[is_segment_start]
    keys = segment_ids * vocab_size + words.codes
    unique_keys, key_counts = np.unique(keys, return_counts=True)
    top_word_counts = np.zeros(len(segment_doc_indices), np.int64)
    np.maximum.at(top_word_counts, unique_keys // vocab_size, key_counts)
    bigrams = np.sort((keys[:-1] * vocab_size + words.codes[1:])[~is_segment_start[1:]])
    return [
        n_words.astype(float),
        average_per_word(doc_indices, words.lengths),
        average_per_word(doc_indices[words.lengths <= SHORT_WORD_BYTES]),
        average_per_word(doc_indices[words.lengths >= LONG_WORD_BYTES]),
        average_per_word(segment_doc_indices[unique_keys // vocab_size]),
        average_per_word(segment_doc_indices, top_word_counts),
        average_per_word(
            segment_doc_indices[
                bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2
            ]
        ),
    ]


def _compute_line_statistics(text: bytes) -> tuple[float, float, float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not lines:
        return 0.0, 0.0, 0.0
    total_bytes = sum(map(len, lines))
    n_unterminated = sum(not line.endswith(SENTENCE_ENDS) for line in lines)
    return (
        total_bytes / len(lines),
        1 - sum(map(len, set(lines))) / total_bytes,
        n_unterminated / len(lines),
    )
