"""Vectorised word splitting that avoids allocating a Python object per word.

Nested lists are stored as flat values plus Arrow-style offsets: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offset of each word within its text, and its length in bytes.
    starts: np.ndarray
    lengths: np.ndarray


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE
) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII ``separators``, which must include the space."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalised = b" ".join([*texts, b""]).translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalised, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    encoded = slice_by_offsets(
        normalised.translate(None, b" "), lengths_to_offsets(lengths)
    ).dictionary_encode()
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        relative_starts,
        lengths,
    )


def slice_by_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, starting at 0."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
