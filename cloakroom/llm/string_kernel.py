"""A word-level SVM using the subsequence kernel of Lodhi et al. (2002) and a Nystroem approximation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_WORDS_PER_BATCH = 1024
_KEY_BITS = 40
_GAP_BITS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEWTON_STEPS = 20


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared, possibly non-contiguous subsequences of ``length`` characters.

    A subsequence may skip up to ``max_gaps`` characters, and each skipped character multiplies its weight by
    ``decay``. Word start and end markers count as characters. The cosine similarity is raised to ``degree``.
    """

    length: int
    max_gaps: int
    decay: float
    degree: int

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and weight (L2-normalized per word) of each word's distinct subsequences."""
        codepoints = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32
        )
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        packed = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_to_word[: -offsets[-1]] == char_to_word[offsets[-1] :]
            )
            keys = codepoints[starts] * _HASH_MULTIPLIER
            for offset in offsets:
                keys = (keys + codepoints[starts + offset]) * _HASH_MULTIPLIER
            gaps = offsets[-1] + 1 - self.length
            packed.append(
                (char_to_word[starts] << _KEY_BITS | keys >> (64 - _KEY_BITS))
                << _GAP_BITS
                | gaps
            )
        occurrences = np.sort(np.concatenate(packed)).view(np.int64)
        entries = occurrences >> _GAP_BITS
        group_starts = np.flatnonzero(np.diff(entries, prepend=-1))
        decays = self.decay ** np.arange(2**_GAP_BITS)
        weights = np.add.reduceat(decays[occurrences % 2**_GAP_BITS], group_starts)
        word_ids, keys = np.divmod(entries[group_starts], 2**_KEY_BITS)
        return (
            word_ids,
            keys,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Reference words that all other words are compared against, with an inverted index on their subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel = kernel
        self.words = list(words)
        word_ids, keys, weights = kernel.features(self.words)
        order = np.argsort(keys, kind="stable")
        self._keys, self._starts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._numbers = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        word_ids, keys, weights = self.kernel.features(words)
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        is_match = self._keys[positions] == keys
        starts = self._starts[positions[is_match]]
        counts = self._counts[positions[is_match]]
        postings = np.arange(counts.sum()) + np.repeat(
            starts - np.cumsum(counts) + counts, counts
        )
        flat_indices = (
            np.repeat(word_ids[is_match] * len(self.words), counts)
            + self._numbers[postings]
        )
        products = np.repeat(weights[is_match], counts) * self._weights[postings]
        cosines = np.bincount(
            flat_indices, products, len(words) * len(self.words)
        ).astype(np.float32)
        kernel_values = cosines
        for _ in range(self.kernel.degree - 1):
            kernel_values = kernel_values * cosines
        return kernel_values.reshape(len(words), -1)

    def project(self, words: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ projection`` in batches to bound memory use."""
        result = np.empty((len(words), *projection.shape[1:]), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            result[batch] = self.similarities(words[batch]) @ projection
        return result

    def whitening(self) -> np.ndarray:
        """Compute the Nystroem map from similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)


@dataclass(frozen=True)
class WordClassifier:
    """A trained SVM. A word's margin is a weighted sum of its similarities to the landmarks, plus a bias."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        words: Sequence[str],
        pos_weights: np.ndarray,
        neg_weights: np.ndarray,
    ) -> WordClassifier:
        """Minimize the squared hinge loss with Newton's method (Chapelle, "Training an SVM in the Primal", 2007).

        ``pos_weights`` and ``neg_weights`` are each word's sample weights for the positive and negative classes.
        """
        whitening = landmarks.whitening()
        features = landmarks.project(words, np.pad(whitening, ((0, 0), (0, 1))))
        features[:, -1] = 1
        params = np.zeros(features.shape[1], np.float32)
        active_weights = None
        for _ in range(_NEWTON_STEPS):
            margins = features @ params
            pos_active = (pos_weights * (margins < 1)).astype(np.float32)
            neg_active = (neg_weights * (margins > -1)).astype(np.float32)
            if np.array_equal(active_weights, pos_active + neg_active):
                break
            active_weights = pos_active + neg_active
            scaled = (
                features[active_weights > 0]
                * np.sqrt(active_weights[active_weights > 0])[:, None]
            )
            hessian = scaled.T @ scaled + np.eye(len(params))
            params = np.linalg.solve(
                hessian, features.T @ (pos_active - neg_active)
            ).astype(np.float32)
        return cls(landmarks, whitening @ params[:-1], float(params[-1]))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self.landmarks.project(words, self.coefficients) + np.float32(self.bias)
