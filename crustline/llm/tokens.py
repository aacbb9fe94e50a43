"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crustline.llm.words import lengths_to_offsets, concat_ranges, slice_by_offsets
from crustline.llm.workers import make_text_udf

# Per-worker cache limit (about 25 MB). Eviction keeps the oldest pieces, which tend to be the
# most frequent.
MAX_KNOWN_PIECES = 600_000
PIECES_PER_CALL = 4_096

# Character classes for the byte-level pre-tokenizer regex. A text can be split between a character
# and the next byte if the character's class is at least the class that the byte requires.
UNSURE, VISIBLE, LETTER, NEVER = range(4)
# Latin, Greek and Cyrillic, whose classes are stable across all Unicode versions in use.
CLASSIFIED_CHARACTERS = range(0x500)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes UTF-8 texts without truncation, padding or added special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def counts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self.ids(texts)[1])

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the per-text offsets into them."""
        encodings, offsets = self._encode(texts)
        return (
            np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32),
            offsets,
        )

    def spans(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character index in its text, and per-text offsets."""
        encodings, offsets = self._encode(texts)
        spans = np.array(
            [span for e in encodings for span in e.offsets], np.int64
        ).reshape(-1, 2)
        return spans[:, 0], spans[:, 1], offsets

    def ended_lists(self, texts: Sequence[bytes], end_id: int) -> pa.ListArray:
        """Return one list of token IDs per text, with ``end_id`` appended."""
        ids, offsets = self.ids(texts)
        list_offsets = pa.array(offsets + np.arange(len(offsets)), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, np.insert(ids, offsets[1:], end_id)
        )

    def _encode(self, texts: Sequence[bytes]) -> tuple[list[Encoding], np.ndarray]:
        encodings = [
            self.tokenizer.encode(t.decode(), add_special_tokens=False) for t in texts
        ]
        return encodings, lengths_to_offsets([len(encoding) for encoding in encodings])


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that matches `Encoder` but caches the tokens of each distinct word.

    A token never crosses from a visible character to whitespace, or from a letter to a non-letter.
    Texts are split into pieces at these boundaries, and only cache misses go to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        self.class_needed = _build_preceding_class_table(
            protected=b"".join(added.values())
        )
        self.class_by_ending = _build_byte_pair_class_table()
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self.token_bytes[token_id] = len(added.get(token_id, token))
        self.known = pa.array([], pa.large_binary())
        self.known_ids = np.empty(0, np.int32)
        self.known_bounds = lengths_to_offsets([])

    @staticmethod
    def suits(definition: dict) -> bool:
        """Check for plain byte-level BPE with the standard regex and no other text processing."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not (definition["normalizer"] or definition["post_processor"])
            and definition["model"]["type"] == "BPE"
            and all(
                byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet()
            )
            and not any(
                definition["model"].get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in definition["added_tokens"]
            )
        )

    def counts(self, texts: Sequence[bytes]) -> np.ndarray:
        _, lengths, piece_offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(lengths)[piece_offsets])

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths, piece_offsets = self._look_up(texts)
        return (
            self.known_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[piece_offsets],
        )

    def spans(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = self.ids(texts)
        byte_offsets = lengths_to_offsets(self.token_bytes[ids])
        is_char_start = np.frombuffer(b"".join(texts), np.uint8) & 0xC0 != 0x80
        char_counts = np.cumulative_sum(
            is_char_start, dtype=np.int32, include_initial=True
        )
        text_starts = np.repeat(
            char_counts[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        return (
            char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[byte_offsets[1:]] - text_starts,
            offsets,
        )

    def _look_up(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's start and length in ``known_ids``, and per-text piece offsets."""
        data = b"".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._may_cut(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = slice_by_offsets(data, boundaries).dictionary_encode()
        cache_indices = self._places(pieces.dictionary)
        starts = self.known_bounds[cache_indices]
        lengths = self.known_bounds[cache_indices + 1] - starts
        codes = pieces.indices.to_numpy()
        return (
            starts.take(codes),
            lengths.take(codes),
            np.searchsorted(boundaries, text_starts),
        )

    def _may_cut(self, data: bytes) -> np.ndarray:
        """Return a mask of the positions, 0 to ``len(data)`` inclusive, that no token can span."""
        required = np.frombuffer(data.translate(self.class_needed), np.uint8)
        candidates = np.flatnonzero(required != NEVER)
        preceding_pairs = np.ndarray(len(data), "<u2", b"  " + data, strides=1)
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[candidates] = (
            self.class_by_ending.take(preceding_pairs[candidates])
            >= required[candidates]
        )
        return is_safe

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if len(self.known) > MAX_KNOWN_PIECES:
            new_size = MAX_KNOWN_PIECES * 3 // 4
            self.known, self.known_bounds = (
                self.known[:new_size],
                self.known_bounds[: new_size + 1],
            )
            self.known_ids = self.known_ids[: self.known_bounds[-1]]
        hits = pc.index_in(self.known, value_set=pieces)
        indices = np.full(len(pieces), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self.known) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return indices

    def _learn(self, pieces: pa.Array) -> None:
        starts = range(0, len(pieces), PIECES_PER_CALL)
        batches = (
            self._ids_of_pieces(pieces[start : start + PIECES_PER_CALL])
            for start in starts
        )
        ids = np.fromiter(chain.from_iterable(batches), np.int32)
        piece_ends = lengths_to_offsets(pc.binary_length(pieces))[1:]
        id_ends = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), piece_ends)
        self.known = pa.concat_arrays([self.known, pieces])
        self.known_bounds = np.concatenate(
            [self.known_bounds, len(self.known_ids) + id_ends]
        )
        self.known_ids = np.concatenate([self.known_ids, ids])

    def _ids_of_pieces(self, pieces: pa.Array) -> list[int]:
        """Encode pieces, concatenating them where no token changes, as long inputs are faster."""
        data = b"".join(pieces.to_pylist())
        offsets = lengths_to_offsets(pc.binary_length(pieces))
        split_points = offsets[~self._may_cut(data)[offsets]].tolist()
        segments = [data[start:end].decode() for start, end in pairwise(split_points)]
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self.tokenizer.encode_batch_fast([segments], **options)[0].ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a callable that gets the worker's cached encoder."""
    text = Path(tokenizer_file or default_tokenizer_path()).read_text(encoding="utf-8")
    definition = spark.sparkContext.broadcast(text)
    return lambda: load_encoder(definition.value)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the fastest exact encoder for a tokenizer's JSON definition."""
    # Each task has a single core, and Spark already parallelises across tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    encoder_cls = (
        ByteLevelEncoder
        if ByteLevelEncoder.suits(json.loads(tokenizer.to_str()))
        else Encoder
    )
    return encoder_cls(tokenizer)


def token_count(
    spark: SparkSession, encoder: Callable[[], Encoder], text: Column | str
) -> Column:
    """Return a column with the token count of ``text``, or 0 where it is null."""

    def count_tokens(texts: list[bytes]) -> pa.Array:
        return pa.array(encoder().counts(texts))

    return make_text_udf(spark, count_tokens, pa.int64())(text)


def _build_preceding_class_table(protected: bytes) -> bytes:
    def get_required_class(byte: int) -> int:
        if byte >= 128 or chr(byte).isalpha() or byte in protected:
            return NEVER
        return VISIBLE if byte in b" \t\n\r" else LETTER

    return bytes(map(get_required_class, range(256)))


def _build_byte_pair_class_table() -> np.ndarray:
    classes = np.full((256, 256), UNSURE, np.uint8)
    for character in map(chr, CLASSIFIED_CHARACTERS):
        if character.isprintable() and not character.isspace():
            reversed_bytes = tuple(reversed(character.encode()))
            classes[reversed_bytes] = LETTER if character.isalpha() else VISIBLE
    return classes.ravel()
