"""Scores toxicity with a support vector machine on a subsequence string kernel.

The kernel of two sentences is the sum of the string kernel over their pairs of distinct words.
Nyström's method (Williams and Seeger, 2001) approximates it with a few hundred landmark words,
so a task scores each distinct word once and sums the scores. A document's score is the maximum
over its sentences, regardless of document length.
"""

from __future__ import annotations

import json
import random
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    BATCH_BYTES,
    slice_by_bytes,
    limit_arrow_batch_size,
    repartition_small_input,
    iter_with_memory_release,
    materialize,
    select_texts,
    text_or_empty,
)
from starloom.llm.sentences import split_sentences
from starloom.llm.string_kernel import LandmarkKernel

# Sigmoid slope: margins of +1 and -1 map to scores of 0.98 and 0.02.
_SLOPE = 4.0

# Cost of misclassifying a clean sentence relative to a toxic one. A document has many clean
# sentences, and a single false positive rejects the whole document.
_FALSE_POSITIVE_COST = 5.0

_EMBEDDING_BATCH_SIZE = 64 << 10
_ROW_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM for sentence toxicity.

    A sentence's margin is `bias` plus the kernel values between its words and `landmarks`,
    weighted by `weights`. The default model is untrained and flags nothing.
    """

    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -1.0

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse in later runs."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model written by `to_json`."""
        fields = json.loads(text)
        return cls(tuple(fields["landmarks"]), tuple(fields["weights"]), fields["bias"])

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, at least 0.5 if any sentence is classified as toxic."""
        landmarks = list(self.landmarks)
        weights = np.array(self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def compute_max_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kernel = LandmarkKernel(landmarks)
            for texts in iter_with_memory_release(batches):
                max_margins = np.full(len(texts), min(bias, -1.0))
                for chunk in slice_by_bytes(texts, BATCH_BYTES):
                    sentences = split_sentences(texts[chunk]).without_repeats()
                    word_scores = kernel.project(sentences.vocabulary, weights)
                    margins = sentences.reduce(np.add, word_scores) + bias
                    np.maximum.at(max_margins[chunk], sentences.texts, margins)
                yield pa.array(max_margins.round(9))

        return 1 / (
            1 + F.exp(-_SLOPE * compute_max_margin(F.coalesce(text, F.lit(""))))
        )


def _choose_landmarks(toxic: list[str], clean: list[str], count: int) -> list[str]:
    """Select the words that most often have the highest lift in a toxic sentence as landmarks.

    Also include variants of the top words with a space inserted at each position, and the clean
    words most similar to the selected ones.
    """
    sentences = split_sentences(pa.array(toxic + clean)).without_repeats()
    words = sentences.words
    vocab_size = len(sentences.vocabulary)
    is_toxic = np.repeat(sentences.texts < len(toxic), sentences.lengths)
    clean_counts = np.bincount(words[~is_toxic], minlength=vocab_size)
    lift = np.bincount(words[is_toxic], minlength=vocab_size) / (clean_counts + 0.5)
    has_max_lift = lift[words] == np.repeat(
        sentences.reduce(np.maximum, lift), sentences.lengths
    )
    votes = np.bincount(words[is_toxic & has_max_lift], minlength=vocab_size)
    top_toxic_ids = np.argsort(-votes, kind="stable")[
        : min(count // 3, np.count_nonzero(votes))
    ]
    landmarks = sentences.vocabulary.take(top_toxic_ids).to_pylist()
    clean_ids = np.setdiff1d(np.flatnonzero(clean_counts), top_toxic_ids)
    clean_words = sentences.vocabulary.take(clean_ids)
    similarity = LandmarkKernel(landmarks).project(
        clean_words, np.sqrt(votes[top_toxic_ids])
    )
    hard_negatives = np.argsort(
        -similarity * np.log1p(clean_counts[clean_ids]), kind="stable"
    )
    gapped_variants = (
        f"{word[:i]} {word[i:]}" for word in landmarks for i in range(1, len(word))
    )
    landmarks = [*landmarks, *islice(gapped_variants, count // 3)]
    return (
        landmarks
        + clean_words.take(hard_negatives[: count - len(landmarks)]).to_pylist()
    )


def _obfuscate(sentence: str) -> str:
    """Insert a letter into each word of four or more characters to simulate filter evasion."""
    rng = random.Random(sentence)

    def insert_letter(word: str) -> str:
        position = rng.randrange(1, len(word))
        letter = rng.choice([word[position - 1], rng.choice(string.ascii_lowercase)])
        return word[:position] + letter + word[position:]

    return " ".join(
        insert_letter(word) if len(word) >= 4 else word for word in sentence.split()
    )


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize |w|^2 / 2 plus the cost-weighted squared hinge loss, using Newton's method."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights.astype(features.dtype)))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        support = np.flatnonzero(hinge_losses(weights))
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows in np.array_split(support, 1 + len(support) // _ROW_BATCH_SIZE):
            scales = np.sqrt(2 * costs[rows])
            block = features[rows] * scales[:, None]
            hessian += block.T @ block
            rhs += (scales * labels[rows]) @ block
        step = np.linalg.solve(hessian, rhs) - weights
        prev_objective = objective(weights)
        while objective(weights + step) > prev_objective:
            step /= 2
        weights = weights + step
        if objective(weights) > prev_objective * (1 - 1e-5):
            break
    return weights


def _fit(
    toxic: list[str], clean: list[str], n_landmarks: int, cost: float
) -> ToxicityModel:
    landmarks = _choose_landmarks(toxic, clean, n_landmarks)
    kernel = LandmarkKernel(landmarks)
    gram_matrix = kernel.project(
        pa.array(landmarks, pa.string()), np.eye(len(landmarks))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    texts = pa.array([*toxic, *map(_obfuscate, toxic), *clean])
    labels = np.repeat([1, -1], [2 * len(toxic), len(clean)])
    costs = np.where(labels > 0, cost, cost * _FALSE_POSITIVE_COST)
    features = np.zeros((len(texts), whitening.shape[1] + 1), np.float32)
    features[:, -1] = 1
    for chunk in slice_by_bytes(texts, _EMBEDDING_BATCH_SIZE):
        sentences = split_sentences(texts[chunk]).without_repeats()
        word_embeddings = kernel.project(
            sentences.vocabulary, whitening.astype(np.float32)
        )
        np.add.at(
            features[chunk, :-1],
            sentences.texts,
            sentences.reduce(np.add, word_embeddings),
        )
    solution = _solve_svm(features, labels, costs)
    weights = whitening @ solution[:-1]
    return ToxicityModel(tuple(landmarks), tuple(weights.tolist()), float(solution[-1]))


def fit_toxicity(
    sentences: DataFrame,
    per_class: int = 4_000,
    n_landmarks: int = 320,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on `sentences` with a ``text`` and a ``label`` (1 for toxic, 0 for clean).

    The SVM is fitted on a bounded sample: up to `per_class` distinct sentences per label,
    augmented with obfuscated copies of the toxic ones. It then scores all clean sentences and is
    refitted with the `per_class` highest-scoring ones added (hard negative mining). Rows with
    another label or no text are ignored; if either class is empty, the model flags nothing.
    """
    training_df = materialize(
        sentences.select("text", F.col("label").cast("int")).filter("text != ''")
    )

    def collect_sample(label: int, sort_key: Column) -> list[str]:
        texts = training_df.filter(F.col("label") == label).select("text").distinct()
        ranked = (
            texts.withColumn("rank", sort_key).orderBy("rank", "text").limit(per_class)
        )
        return [row["text"] for row in ranked.collect()]

    toxic = collect_sample(1, F.xxhash64("text"))
    clean = collect_sample(0, F.xxhash64("text"))
    if not toxic or not clean:
        return ToxicityModel()
    initial_model = _fit(toxic, clean, n_landmarks, cost)
    hard_negatives = collect_sample(0, -initial_model.score(F.col("text")))
    return _fit(toxic, list(dict.fromkeys(clean + hard_negatives)), n_landmarks, cost)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, in a single scan.

    Texts are never truncated; null, empty and wordless texts get the lowest score. Duplicate rows
    and rows with a null id each produce an output row, other columns are ignored, and empty input
    gives an empty result.
    """
    return select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return limit_arrow_batch_size(repartition_small_input(docs)).filter(
        model.score(text_or_empty()) < threshold
    )
