"""Shingling, MinHash signatures, LSH band keys and odd sketches.

An odd sketch flips one bit for each MinHash value. Values shared by two sets cancel in the XOR of
their sketches, so the Hamming distance measures only their difference, which is most precise for
high similarities (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using
Odd Sketches", 2014). A sketch takes 64 bytes, compared with 1,152 for the full signature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from crustline.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)

NUM_PERMUTATIONS = 288
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Sized so that a batch of shingles across all permutations fits in the CPU cache.
SHINGLE_BATCH_SIZE = 512

FINGERPRINT_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``percent`` is the Jaccard threshold on word shingle sets.

    ``miss`` bounds the false negative rate of both the band and sketch filters for a pair exactly
    at the threshold. Both rates fall steeply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-6

    def __post_init__(self):
        if not 50 <= self.percent < 100 or self.shingle_words < 1:
            raise ValueError(
                "need a percent from 50 to 99, and shingles of at least one word"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows)`` setting with the most rows per band that satisfies ``miss``."""
        options = [
            (
                math.ceil(
                    math.log(self.miss) / math.log1p(-((self.percent / 100) ** rows))
                ),
                rows,
            )
            for rows in range(1, NUM_PERMUTATIONS + 1)
        ]
        return [
            (bands, rows) for bands, rows in options if bands * rows <= NUM_PERMUTATIONS
        ][-1]

    @cached_property
    def max_odd_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair."""
        set_bit_ratios = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        transition = np.diag(1 - set_bit_ratios[:-1], 1) + np.diag(
            set_bit_ratios[1:], -1
        )
        threshold = self.percent / 100
        probabilities = (set_bit_ratios == 0).astype(float)
        # Each MinHash value that differs between the sets flips two random bits.
        for _ in range(NUM_PERMUTATIONS):
            probabilities = threshold * probabilities + (1 - threshold) * (
                probabilities @ transition @ transition
            )
        return int(np.searchsorted(np.cumsum(probabilities), 1 - self.miss))

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes; short texts yield one shingle."""
        words = split_words(texts)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), "u8"
        )
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[
            np.arange(len(words.codes))
            + padding * offsets_to_parent_indices(words.bounds)
        ] = vocab_hashes[words.codes]
        hashes = padded.copy()
        for shift in range(1, self.shingle_words):
            hashes[:-shift] = _mix_hash(hashes[:-shift]) + padded[shift:]
        sets = []
        for text_index, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            num_shingles = max(end - start - padding, min(end - start, 1))
            shingles = np.sort(hashes[start + padding * text_index :][:num_shingles])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def shingle_lists(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return `shingle_sets` as an Arrow list array of signed integers."""
        sets = self.shingle_sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def fingerprints(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest, band keys and odd sketch."""
        sets = self.shingle_sets(texts)
        signatures = compute_minhash_signatures(sets)
        bands, rows = self.banding
        band_keys = signatures[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            _to_list_array(band_keys),
            _to_list_array(build_odd_sketches(signatures)),
        ]
        return pa.StructArray.from_arrays(columns, fields=FINGERPRINT_TYPE)


def compute_minhash_signatures(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one signature per set, hashing each permutation's id together with its minimum."""
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    # Multiplying by an odd number permutes 32-bit values.
    multipliers = _mix_hash(permutation_ids).astype(np.uint32)[:, None] | 1
    min_hashes = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(min_hashes, shingle_sets):
        values = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + SHINGLE_BATCH_SIZE]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return _mix_hash(permutation_ids << 32 | min_hashes)


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each MinHash signature into ``SKETCH_WORDS`` 64-bit words of parity bits."""
    sketches = np.zeros((len(signatures), SKETCH_WORDS), np.uint64)
    word, bit = np.divmod(signatures % SKETCH_BITS, 64)
    np.bitwise_xor.at(
        sketches, (np.arange(len(signatures))[:, None], word), np.uint64(1) << bit
    )
    return sketches


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every sketch in ``left`` and every sketch in ``right``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for word in range(SKETCH_WORDS):
        distances += np.bitwise_count(
            (left[:, word, None] ^ right[:, word]).view(np.uint64)
        )
    return distances


def estimate_jaccard_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from sketch Hamming distances, correcting for bit collisions."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    # Shifts and multipliers are from the SplitMix64 finaliser.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
