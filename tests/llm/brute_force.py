"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations

import numpy as np


def _extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def _is_luhn_valid(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(_extract_digits(match[0])) <= 19
        and _is_luhn_valid(_extract_digits(match[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
}

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text, patterns):
    """Return sorted (start, end, kind) tuples for all valid pattern matches."""
    return sorted(
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )


def edit_distance(left, right):
    """Compute Levenshtein distance by filling the full dynamic programming table row by row."""
    right, offsets = np.asarray(right), np.arange(len(right) + 1)
    row = offsets
    for item in left:
        next_row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item))
        ]
        row = np.minimum.accumulate(next_row - offsets) + offsets
    return int(row[-1])


def hash_shingles(text):
    """Return the hash of each five-word shingle."""
    words = (text or "").lower().split()
    return [hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))]


def cluster_duplicates(texts):
    """Compare all pairs in {id: text} and map each id to the smallest id in its duplicate cluster."""
    sequences = {doc_id: hash_shingles(text) for doc_id, text in texts.items()}
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if clusters[left] == clusters[right] or shingle_sets[left].isdisjoint(
            shingle_sets[right]
        ):
            continue
        max_length = max(len(sequences[left]), len(sequences[right]))
        if 5 * edit_distance(sequences[left], sequences[right]) <= max_length:
            min_label, max_label = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def top_k(vectors, query_ids, k):
    """Return (query, rank, id, score) for each query's top `k` inner-product neighbors in {id: vector}."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = matrix @ np.array(vectors[query_id])
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(results)
