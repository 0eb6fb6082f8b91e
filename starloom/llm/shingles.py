"""Word shingling, Order MinHash sketches and banded edit distance for individual texts."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from starloom.llm.frames import positions_in_runs

PARITY_WORDS = 16

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CELLS_PER_CHUNK = 1 << 20


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def word_hashes(text: str) -> np.ndarray:
    """Return a 32-bit hash of each lowercased, whitespace-delimited word."""
    return np.fromiter(map(crc32, map(str.encode, text.lower().split())), np.uint32)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash per `size`-word shingle. A shorter or empty text is one shingle."""
    hashes = np.zeros(max(1, len(words) - size + 1), np.uint64)
    mixed = _mix_bits(words.astype(np.uint64) + _GOLDEN_RATIO_64)
    for offset in range(min(size, len(words))):
        hashes = hashes * _GOLDEN_RATIO_64 + mixed[offset : offset + len(hashes)]
    return hashes


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that duplicates become distinct."""
    sorted_shingles = np.sort(shingles)
    occurrence_indices = np.zeros(len(shingles), np.uint64)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrence_indices[np.argsort(shingles, kind="stable")] = positions_in_runs(
            sorted_shingles
        )
    return _mix_bits(shingles + occurrence_indices + _GOLDEN_RATIO_64)


def sketch_seeds(count: int) -> np.ndarray:
    """Return one odd multiplier per sketch; each permutes the labelled shingles differently."""
    return _mix_bits(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
    ) | np.uint64(1)


def order_minhash(
    shingles: np.ndarray, seeds: np.ndarray, sample_size: int
) -> np.ndarray:
    """For each seed, hash the `sample_size` lowest-ranked labelled shingles in text order.

    Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Two
    texts have matching sketches only if they share the sampled shingles in the same order.
    """
    items = labelled(shingles)
    sample_indices = np.zeros((len(seeds), min(sample_size, len(items))), np.int64)
    chunk_size = max(1, _CELLS_PER_CHUNK // len(items))
    for start in range(0, len(seeds), chunk_size):
        ranks = seeds[start : start + chunk_size, None] * items
        for slot in range(sample_indices.shape[1]):
            sample_indices[start : start + chunk_size, slot] = min_indices = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_indices] = np.iinfo(np.uint64).max
    sketches = seeds
    for sampled_items in items[np.sort(sample_indices, axis=1)].T:
        sketches = sketches * _GOLDEN_RATIO_64 + sampled_items
    return sketches.view(np.int64)


def parity_bits(items: np.ndarray) -> np.ndarray:
    """Return a parity bitmap in which each item flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their sets.
    """
    counts = np.bincount(
        (items % (64 * PARITY_WORDS)).astype(int), minlength=64 * PARITY_WORDS
    )
    return np.packbits(counts & 1).view(np.int64)


def banded_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds `limit`.

    Based on Ukkonen (1985): for each edit count, track the furthest row reached on each diagonal,
    restricted to the band of diagonals that can still reach the end within `limit`.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit or not len(left) or not len(right):
        return abs(target_diagonal) if abs(target_diagonal) <= limit else None
    diagonals = np.arange(-limit - 1, limit + 2)
    end_rows = np.minimum(len(left), len(right) - diagonals)
    center = limit + 1
    furthest_rows = np.full(len(diagonals), -limit - 2)
    furthest_rows[center] = -1
    for edits in range(limit + 1):
        low = center + max(-edits, target_diagonal - (limit - edits), -len(left))
        high = center + min(edits, target_diagonal + (limit - edits), len(right)) + 1
        next_rows = (
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1
        )
        rows = np.minimum(
            np.maximum(next_rows, furthest_rows[low - 1 : high - 1]), end_rows[low:high]
        )
        _extend_diagonals(left, right, rows, diagonals[low:high], end_rows[low:high])
        furthest_rows[low:high] = rows
        if furthest_rows[center + target_diagonal] == len(left):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    end_rows: np.ndarray,
) -> None:
    """Advance `rows` in place along their diagonals while the sequences match, up to `end_rows`."""
    first_matches = left.take(rows, mode="clip") == right.take(
        rows + diagonals, mode="clip"
    )
    active, window = first_matches.nonzero()[0], 128
    while len(active):
        window = max(1, min(window * 2, _CELLS_PER_CHUNK // len(active)))
        indices = rows[active, None] + np.arange(window)
        matches = left.take(indices, mode="clip") == right.take(
            indices + diagonals[active, None], mode="clip"
        )
        matches &= indices < end_rows[active, None]
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, window, matches.argmin(axis=1))
        active = active[all_match]
