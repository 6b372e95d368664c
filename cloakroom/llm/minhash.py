"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import xxhash

# Batches of words and permuted shingles are sized to fit in the CPU cache.
_WORDS_PER_BATCH = 2**13
_PRODUCTS_PER_BATCH = 2**16

# The increment of the SplitMix64 generator, and the shifts and multipliers of its finalizer.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures of length ``samples`` from shingles of ``shingle_words`` words.

    The leading values form ``bands`` LSH bands of ``band_rows`` values each. With the defaults, two sets with
    similarity 0.8 have a one in eight million chance of sharing no band. The full signature is compressed into an
    odd sketch of ``sketch_bits`` bits.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self):
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit into the samples, and sketch_bits must be a multiple of 64"
            )

    def shingle_sets(self, texts: Sequence[bytes | None]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle yields a single
        shingle, and blank text yields none.
        """
        return [
            self._shingles(hashes) if len(hashes) else hashes
            for hashes in _word_hashes(texts)
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set. Sets are batched together so small ones add no extra overhead."""
        signatures = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        values = ((np.concatenate([np.empty(0, np.uint64), *sets]) >> 32) | 1).astype(
            np.uint32
        )
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        for start in range(0, len(values), _PRODUCTS_PER_BATCH):
            batch = slice(start, start + _PRODUCTS_PER_BATCH)
            offsets = np.flatnonzero(np.diff(set_ids[batch], prepend=-1))
            rows = set_ids[batch][offsets]
            signatures[rows] = np.minimum(
                signatures[rows], self._minima(values[batch], offsets)
            )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature. Keys from different bands do not collide."""
        width = self.bands * self.band_rows
        terms = (signatures[:, :width] * self._factors[:width]).reshape(
            len(signatures), self.bands, self.band_rows
        )
        return terms.sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return one uint64 sketch row per signature. Each sample flips one bit, so shared samples cancel under XOR."""
        bits = ((signatures * self._factors[: self.samples]) >> 32).view(
            np.int64
        ) % self.sketch_bits
        bits += np.arange(len(signatures))[:, None] * self.sketch_bits
        flip_counts = np.bincount(
            bits.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return (
            np.packbits(flip_counts & 1)
            .view(np.uint64)
            .reshape(len(signatures), self.sketch_bits // 64)
        )

    def estimate_similarity(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from `sketch_distances`. The error decreases as similarity increases."""
        parity_bias = np.maximum(1 - 2 * distances / self.sketch_bits, 1e-9)
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)
        )

    def distance_limit(self, similarity: float, risk: float = 1e-8) -> int:
        """Return the sketch distance that two sets with this similarity exceed with probability below ``risk``.

        Uses the exact distribution: each sample in which the sets differ flips two random bits.
        """
        bit_density = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - bit_density), 1) + np.roll(
                probs * bit_density, -1
            )

        probs = (bit_density == 0).astype(float)
        for _ in range(self.samples):
            probs = similarity * probs + (1 - similarity) * flip_bit(flip_bit(probs))
        return int(np.searchsorted(np.cumsum(probs), 1 - risk))

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        shingles = np.sort(
            np.correlate(
                word_hashes, self._factors[: min(self.shingle_words, len(word_hashes))]
            )
        )
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def _minima(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum under each permutation, with one row per segment. Segments start at ``offsets``."""
        permutations = self._factors[: self.samples, None].astype(np.uint32)
        step = _PRODUCTS_PER_BATCH // len(values)
        permuted = (
            permutations[start : start + step] * values
            for start in range(0, self.samples, step)
        )
        return np.concatenate(
            [np.minimum.reduceat(products, offsets, axis=1) for products in permuted]
        ).T

    @cached_property
    def _factors(self) -> np.ndarray:
        count = max(self.samples, self.shingle_words)
        return np.array(
            [xxhash.xxh3_64_intdigest(b"factor", seed) | 1 for seed in range(count)],
            np.uint64,
        )


def sketch_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between an odd sketch and each of ``others``."""
    return np.bitwise_count(sketch ^ others).sum(axis=1)


def _word_hashes(texts: Sequence[bytes | None]) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text, without allocating a Python object per word."""
    texts = [text or b"" for text in texts]
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    hashes = np.empty(len(starts), np.uint64)
    for start in range(0, len(hashes), _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        hashes[batch] = _span_hashes(joined, starts[batch], ends[batch])
    offsets = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    return [hashes[start:end] for start, end in pairwise(offsets)]


def _span_hashes(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunks, each mixed with its distance from the end of the span.

    Spans must be non-empty, and the last must be followed by at least 7 bytes of padding.
    """
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(starts - 8 * chunk_offsets, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).view(np.uint64)
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[byte_offsets]
    chunks <<= 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )  # Discard bytes past the end of the span.
    chunks += remaining_bytes * _SPLITMIX_INCREMENT
    for shift, multiplier in _SPLITMIX_ROUNDS:
        chunks ^= chunks >> shift
        chunks *= multiplier
    return np.add.reduceat(chunks, chunk_offsets)
