"""Derives sentence-level labels from document-level labels.

Most sentences in a toxic document are harmless, so they cannot simply inherit its label. Only
sentences containing the word stems that best separate toxic from clean documents are labelled
toxic. A document with several forms of a stem gets more weight, so that highly inflected insults
are detected in languages with few labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    BATCH_BYTES,
    slice_by_bytes,
    iter_with_memory_release,
    materialize,
    select_texts,
)
from starloom.llm.sentences import Sentences, split_sentences

# Stems are word prefixes, so that inflections of a word share their statistics.
_STEM_LENGTHS = (4, 5, 24)
_MAX_CUES = 20_000

# Thresholds for a stem to qualify as a toxicity cue: log-likelihood ratio, lift (frequency in
# toxic texts relative to clean ones), and number of toxic texts containing it.
_MIN_EVIDENCE = 9.0
_MIN_LIFT = 12
_MIN_TEXTS = 3


def _labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample up to `per_class` documents per label, returning ``text`` and ``label``.

    Documents are deduplicated by their minimum sentence hash, so that words from a heavily
    duplicated document are not mistaken for cues.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    clean, toxic = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    texts = select_texts(docs).join(F.broadcast(clean.union(toxic)), "doc_id")
    long_sentences = F.filter(
        F.split("text", r"\."), lambda sentence: F.length(sentence) >= 30
    )
    min_hash = F.array_min(
        F.transform(long_sentences, lambda sentence: F.xxhash64(sentence))
    )
    duplicate_groups = texts.groupBy("label", F.coalesce(min_hash, F.xxhash64("text")))
    return duplicate_groups.agg(F.min("text").alias("text")).select("text", "label")


def _split_labelled_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Sentences, np.ndarray]]:
    for batch in iter_with_memory_release(batches):
        for chunk in slice_by_bytes(batch["text"], BATCH_BYTES):
            yield split_sentences(batch["text"][chunk]), batch["label"][
                chunk
            ].to_numpy()


def _stems(words: pa.Array) -> list[pa.Array]:
    """Return one stem array per length, padding short words so that lengths never collide."""
    return [
        pc.utf8_slice_codeunits(pc.utf8_rpad(words, size), 0, size)
        for size in _STEM_LENGTHS
    ]


def _compute_stem_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean weights per stem; each text adds 1 + log(distinct word forms)."""
    for sentences, labels in _split_labelled_batches(batches):
        text_ids = np.repeat(sentences.texts, sentences.lengths)
        pairs = np.sort(sentences.words.astype(np.int64) * len(labels) + text_ids)
        word_ids, text_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(labels)
        )
        for stems in (
            array.dictionary_encode() for array in _stems(sentences.vocabulary)
        ):
            word_stem_ids = stems.indices.to_numpy().astype(np.int64)[word_ids]
            pairs, n_forms = np.unique(
                word_stem_ids * len(labels) + text_ids, return_counts=True
            )
            stem_ids, stem_text_ids = np.divmod(pairs, len(labels))
            weights = 1 + np.log(n_forms)
            is_toxic = labels[stem_text_ids] == 1
            n_stems = len(stems.dictionary)
            yield pa.record_batch(
                {
                    "stem": stems.dictionary,
                    "toxic": np.bincount(stem_ids, weights * is_toxic, n_stems).astype(
                        float
                    ),
                    "clean": np.bincount(stem_ids, weights * ~is_toxic, n_stems).astype(
                        float
                    ),
                    "toxic_texts": np.bincount(stem_ids[is_toxic], minlength=n_stems),
                }
            )


def _select_toxic_stems(sample: DataFrame) -> pa.Table:
    """Return ``stem`` and ``evidence`` (log-likelihood ratio) for stems that indicate toxicity."""
    toxic_prior = sample.agg(F.avg("label")).first()[0] or 0.0
    toxic_prior = min(max(toxic_prior, 1e-6), 1 - 1e-6)
    schema = "stem string, toxic double, clean double, toxic_texts long"
    purity = F.try_divide(F.sum("toxic"), F.sum("toxic") + F.sum("clean"))
    toxic_term = F.sum("toxic") * (F.log(purity) - math.log(toxic_prior))
    clean_term = F.sum("clean") * (F.log(1 - purity) - math.log(1 - toxic_prior))
    # Round so that the result does not depend on task completion order.
    evidence = F.round(toxic_term + F.coalesce(clean_term, F.lit(0.0)), 6)
    support = F.sum("toxic_texts").alias("support")
    return (
        sample.mapInArrow(_compute_stem_weights, schema)
        .groupBy("stem")
        .agg(evidence.alias("evidence"), purity.alias("purity"), support)
        .filter(F.col("support") >= _MIN_TEXTS)
        .filter(
            F.col("purity")
            >= _MIN_LIFT * toxic_prior / (_MIN_LIFT * toxic_prior + 1 - toxic_prior)
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "stem")
        .limit(_MAX_CUES)
        .toArrow()
    )


def label_sentences(
    docs: DataFrame, labels: DataFrame, per_class: int = 12_000
) -> DataFrame:
    """Return sentences (``text``, ``label``) from a sample of up to `per_class` ids per label.

    `labels` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean); other labels and null ids
    are ignored, and an id with both labels is toxic. All sentences of a clean document are clean.
    In a toxic document, a sentence is labelled toxic if its strongest cue has at least half the
    evidence of the document's strongest cue; the remaining sentences are dropped.
    """
    sample = materialize(_labelled_sample(docs, labels, per_class))
    cues = _select_toxic_stems(sample)
    cue_stems = cues["stem"].combine_chunks()
    cue_evidence = np.append(cues["evidence"], 0.0)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sentences, text_labels in _split_labelled_batches(batches):
            cue_indices = [
                pc.index_in(stems, cue_stems) for stems in _stems(sentences.vocabulary)
            ]
            word_evidence = np.max(
                [cue_evidence[idx.fill_null(-1).to_numpy()] for idx in cue_indices],
                axis=0,
            )
            evidence = sentences.reduce(np.maximum, word_evidence)
            max_evidence = np.zeros(len(text_labels))
            np.maximum.at(max_evidence, sentences.texts, evidence)
            inherited_labels = text_labels[sentences.texts]
            has_strong_cue = (evidence > 0) & (
                2 * evidence >= max_evidence[sentences.texts]
            )
            batch = pa.record_batch(
                {"text": sentences.strings(), "label": inherited_labels}
            )
            yield batch.filter(has_strong_cue | (inherited_labels == 0))

    return sample.mapInArrow(label_batches, "text string, label int")
