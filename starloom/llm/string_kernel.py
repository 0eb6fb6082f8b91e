"""A gap-weighted subsequence kernel between words and a fixed set of landmark words.

Based on Lodhi et al., "Text Classification using String Kernels" (2002). A word's features are its
three-character subsequences, including start and end markers. Each skipped character multiplies a
subsequence's weight by `DECAY`, so "idxiot" stays close to "idiot". At most `MAX_SKIP` characters
are skipped, which keeps the cost linear in word length.

The cosine similarity of two words is scaled by the squared ratio of their lengths. One inserted
letter has little effect on that ratio, while "block" ends up far from "blockhead".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.frames import slice_by_bytes

DECAY = 0.7
MAX_SKIP = 2

# Exponent applied to word similarity to suppress weak matches.
SHARPNESS = 2

_FEATURE_BITS = 22
_SKIP_BITS = MAX_SKIP.bit_length()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 4_096


def _lengths(words: list[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words)) + 2


def _subsequence_features(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalized feature vectors as (word index, subsequence hash, weight)."""
    text = "".join([f"^{word}$" for word in words])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes *= _HASH_MULTIPLIER
    codes ^= codes >> 29
    word_ids = np.repeat(np.arange(len(words)), _lengths(words))
    keys = []
    for n_skipped in range(MAX_SKIP + 1):
        span = n_skipped + 2
        starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
        endpoint_hashes = (
            codes[starts] * _HASH_MULTIPLIER + codes[starts + span]
        ) * _HASH_MULTIPLIER
        base_keys = word_ids[starts] << _FEATURE_BITS + _SKIP_BITS | n_skipped
        for middle in range(1, span):
            feature = (
                endpoint_hashes + codes[starts + middle]
            ) * _HASH_MULTIPLIER >> 64 - _FEATURE_BITS
            keys.append(feature.view(np.int64) << _SKIP_BITS | base_keys)
    sorted_keys = np.sort(np.concatenate(keys))
    pairs = sorted_keys >> _SKIP_BITS
    group_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    decays = DECAY ** np.arange(MAX_SKIP + 1)
    weights = np.add.reduceat(decays[sorted_keys & (1 << _SKIP_BITS) - 1], group_starts)
    rows = pairs[group_starts] >> _FEATURE_BITS
    features = pairs[group_starts] & (1 << _FEATURE_BITS) - 1
    return rows, features, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class LandmarkKernel:
    """Evaluates the kernel against `landmarks` using an inverted index of their subsequences."""

    def __init__(self, landmarks: list[str]):
        self._count = len(landmarks)
        self._lengths = _lengths(landmarks)
        rows, features, weights = _subsequence_features(landmarks)
        order = np.argsort(features, kind="stable")
        self._landmarks = rows[order]
        self._weights = weights[order]
        unique_features, self._firsts, self._sizes = np.unique(
            features[order], return_index=True, return_counts=True
        )
        self._slots = np.zeros(
            1 << _FEATURE_BITS, np.min_scalar_type(len(unique_features))
        )
        self._slots[unique_features] = np.arange(1, len(unique_features) + 1)

    def blocks(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the word-by-landmark kernel matrix as (row slice, block) pairs."""
        for chunk in slice_by_bytes(words, _CHUNK_BYTES):
            yield chunk, self._matrix(words[chunk].to_pylist())

    def project(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by `weights`."""
        projected = np.zeros((len(words), *weights.shape[1:]), weights.dtype)
        for chunk, block in self.blocks(words):
            projected[chunk] = block @ weights
        return projected

    def _matrix(self, words: list[str]) -> np.ndarray:
        rows, features, weights = _subsequence_features(words)
        slots = self._slots[features]
        matched = np.flatnonzero(slots)
        slots = slots[matched].astype(np.int64) - 1
        sizes = self._sizes[slots]
        postings = np.repeat(self._firsts[slots] - np.cumsum(sizes) + sizes, sizes)
        postings += np.arange(len(postings))
        flat_indices = (
            np.repeat(rows[matched] * self._count, sizes) + self._landmarks[postings]
        )
        products = np.repeat(weights[matched], sizes) * self._weights[postings]
        cosines = np.bincount(flat_indices, products, len(words) * self._count)
        lengths, length_indices = np.unique(_lengths(words), return_inverse=True)
        ratios = np.minimum.outer(lengths, self._lengths) / np.maximum.outer(
            lengths, self._lengths
        )
        return (
            cosines.reshape(len(words), self._count) * (ratios**2)[length_indices]
        ) ** SHARPNESS
