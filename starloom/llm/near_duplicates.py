"""Clusters near-duplicate documents by word content and word order.

Two texts match if the edit distance between their word shingle sequences is at most
1 - `threshold` of the longer sequence's length. A cluster (a "class" in the output columns) is a
connected component of the match graph.

1. Deduplicate identical texts.
2. Bucket texts by their Order MinHash sketches.
3. Align each bucket member with the bucket's centre, which resolves most buckets with one
   alignment per text.
4. For buckets that still span several clusters, use lossless filters to find all remaining
   candidate pairs and align those too. Buckets are never capped or expanded into all pairs.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.frames import slice_by_bytes, materialize, select_texts, text_or_empty
from starloom.llm.shingles import (
    PARITY_WORDS,
    banded_distance,
    labelled,
    order_minhash,
    parity_bits,
    shingle_hashes,
    sketch_seeds,
    word_hashes,
)
from starloom.operators.skew import join_summary, skew_join

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    With the defaults, the sketches miss about 2 in 10,000 pairs right at the threshold, and
    fewer than one in ten million pairs whose shingles have a Jaccard similarity of 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 24
    shingles_per_sketch: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def least_shared(self, size: Column) -> Column:
        """Return the minimum in-order overlap needed to match a text of `size` shingles."""
        return F.ceil(size * self.threshold - 1e-9).cast("int")

    def shingles_of(self, hash_bytes: bytes) -> np.ndarray:
        """Compute shingle hashes from a text's serialized word hashes."""
        return shingle_hashes(np.frombuffer(hash_bytes, np.uint32), self.shingle_words)


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key(digest: Column) -> Column:
    """Build a non-null join key from the document id and text digest."""
    return F.struct(F.col("doc_id"), digest.alias("digest")).alias("row_key")


def _iter_word_hashes(texts: pa.Array) -> Iterator[bytes]:
    for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
        for raw in texts[chunk].cast(pa.large_binary()).to_pylist():
            yield word_hashes(raw.decode(errors="replace")).tobytes()


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``digest``, a unique ``node``, ``size`` in shingles and ``buckets``."""
    seeds = sketch_seeds(config.sketches)

    @F.arrow_udf("size int, buckets array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int32)
        buckets = np.zeros((len(texts), len(seeds)), np.int64)
        for row, shingles in enumerate(
            map(config.shingles_of, _iter_word_hashes(texts))
        ):
            sizes[row] = len(shingles)
            buckets[row] = order_minhash(shingles, seeds, config.shingles_per_sketch)
        bucket_lists = pa.array(list(buckets), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), bucket_lists], ["size", "buckets"]
        )

    rows = select_texts(docs).select(
        "doc_id", _text_digest().alias("digest"), sketch("text").alias("made")
    )
    return rows.select(
        "doc_id", "digest", "made.*", F.monotonically_increasing_id().alias("node")
    )


def _assign_bucket_centres(texts: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with the bucket's ``centre``.

    The centre is the member whose shared buckets have the largest total size. Among edited
    copies of one document, this is the original.
    """
    members = texts.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        skew_join(members, shared_buckets, ["bucket"]).withColumn("company", centrality)
    )
    centre = F.struct(
        "company", F.col("node").alias("centre"), F.col("size").alias("centre_size")
    )
    centres = members.groupBy("bucket").agg(F.max(centre).alias("best"))
    centres = centres.select("bucket", "best.centre", "best.centre_size")
    return skew_join(members.drop("count", "company"), centres, ["bucket"])


def _fetch_word_hashes(
    docs: DataFrame, texts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the word hashes for `nodes` without shuffling or storing any other text."""

    @F.arrow_udf("binary")
    def hash_words(batch: pa.Array) -> pa.Array:
        return pa.array(_iter_word_hashes(batch), pa.binary())

    node_keys = texts.join(nodes, "node", "left_semi").select(
        _row_key(F.col("digest")), "node"
    )
    rows = join_summary(
        select_texts(docs).select(_row_key(_text_digest()), "text"),
        node_keys,
        ["row_key"],
    )
    return rows.select("node", hash_words("text").alias("words")).distinct()


def _verify_pairs(
    pairs: DataFrame, hashes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the `pairs` (``node``, ``other``, ``longer`` size) that match by banded alignment."""

    @F.arrow_udf("boolean")
    def is_match(
        left_batch: pa.Array, right_batch: pa.Array, limits: pa.Array
    ) -> pa.Array:
        results = []
        for left_words, right_words, limit in zip(
            left_batch, right_batch, limits.to_pylist(), strict=True
        ):
            left = config.shingles_of(left_words.as_py())
            right = config.shingles_of(right_words.as_py())
            common = np.intersect1d(*map(labelled, (left, right)), assume_unique=True)
            has_min_overlap = max(len(left), len(right)) - len(common) <= limit
            results.append(
                has_min_overlap and banded_distance(left, right, limit) is not None
            )
        return pa.array(results, pa.bool_())

    pairs = materialize(pairs.distinct())
    rows = skew_join(pairs, hashes, ["node"])
    rows = skew_join(
        rows, hashes.toDF("other", "other_words"), ["other"], key_source=pairs
    )
    limit = F.col("longer") - config.least_shared(F.col("longer"))
    return rows.filter(is_match("words", "other_words", limit)).select("node", "other")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(non_centres: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for buckets whose non-centre members span several clusters."""
    members = materialize(_with_roots(non_centres.select("bucket", "node"), roots))
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    unresolved = skew_join(
        members, bucket_flags.filter("mixed"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "root").distinct()


def _rarest_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select each text's rarest shingles for prefix filtering.

    A prefix has one more shingle than a matching text may lack, so the prefixes of two matching
    texts always overlap (Chaudhuri et al., 2006). ``left`` counts the text's remaining shingles,
    including the current one. Shingles that occur in only one cluster cannot merge clusters and
    are dropped.
    """
    shingles = texts.select("node", "root", "size", F.explode("items").alias("item"))
    shingle_stats = shingles.groupBy("item").agg(
        F.count("*").alias("texts"), (F.min("root") != F.max("root")).alias("mixed")
    )
    shared = skew_join(
        shingles, materialize(shingle_stats.filter("mixed").drop("mixed")), ["item"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "item")
    ranked = shared.withColumn("left", F.row_number().over(frequency_window))
    return ranked.filter(F.col("left") >= config.least_shared(F.col("size"))).drop(
        "texts"
    )


def _remaining_candidate_pairs(
    unresolved: DataFrame, hashes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find all cross-cluster pairs of `unresolved` texts that may overlap enough to match."""

    @F.arrow_udf("items array<long>, parity array<long>")
    def extract_features(batch: pa.Array) -> pa.Array:
        shingle_sets = [labelled(config.shingles_of(words.as_py())) for words in batch]
        fields = [s.view(np.int64) for s in shingle_sets], list(
            map(parity_bits, shingle_sets)
        )
        arrays = [pa.array(field, pa.list_(pa.int64())) for field in fields]
        return pa.StructArray.from_arrays(arrays, ["items", "parity"])

    texts = unresolved.join(hashes, "node").select(
        "node", "root", extract_features("words").alias("made")
    )
    texts = materialize(
        texts.select("node", "root", "made.*").withColumn("size", F.size("items"))
    )
    prefixes = materialize(
        _rarest_shingles(texts, config).join(texts.select("node", "parity"), "node")
    )

    # Probe only with texts outside each shingle's largest cluster, to avoid joining a huge
    # cluster with itself.
    cluster_counts = prefixes.groupBy("item", "root").count()
    largest = cluster_counts.groupBy("item").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    probes = skew_join(prefixes, largest, ["item"]).filter("root != largest")
    probes = materialize(
        probes.select("item", F.struct(*prefixes.columns).alias("other"))
    )

    max_size = F.greatest("size", "other.size")
    min_overlap = config.least_shared(max_size)
    hamming_distance = reduce(
        operator.add,
        (
            F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other.parity")[i]))
            for i in range(PARITY_WORDS)
        ),
    )
    is_candidate = (
        (F.col("root") != F.col("other.root"))
        & (F.least("left", "other.left") >= min_overlap)
        & (hamming_distance <= F.col("size") + F.col("other.size") - 2 * min_overlap)
    )
    return skew_join(prefixes, probes, ["item"], where=is_candidate).select(
        F.least("node", "other.node").alias("node"),
        F.greatest("node", "other.node").alias("other"),
        max_size.alias("longer"),
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``class_size`` and its cluster's ``first`` row."""
    sketches = materialize(_compute_sketches(docs, config))
    texts = materialize(
        sketches.groupBy("digest", "size", "buckets").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
        )
    )
    members = materialize(_assign_bucket_centres(texts))
    hashes = materialize(
        _fetch_word_hashes(docs, texts, members.select("node").distinct())
    )

    non_centres = members.filter("node != centre")
    max_size = F.greatest("size", "centre_size")
    candidates = non_centres.filter(
        F.least("size", "centre_size") >= config.least_shared(max_size)
    )
    centre_pairs = candidates.select(
        "node", F.col("centre").alias("other"), max_size.alias("longer")
    )
    roots = connected_components(_verify_pairs(centre_pairs, hashes, config))
    remaining = _remaining_candidate_pairs(
        _find_unresolved_nodes(non_centres, roots), hashes, config
    )
    roots = connected_components(roots.union(_verify_pairs(remaining, hashes, config)))

    texts = materialize(_with_roots(texts.drop("size", "buckets"), roots))
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    clusters = texts.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("rows").alias("class_size")
    )
    duplicates = skew_join(texts, clusters.filter("class_size > 1"), ["root"])
    duplicates = materialize(duplicates.select("digest", "first", "class_size"))
    return skew_join(
        sketches.select("doc_id", "digest"), duplicates, ["digest"], "left"
    ).withColumns(
        {
            "first": F.coalesce("first", sort_key),
            "class_size": F.coalesce("class_size", F.lit(1)),
        }
    )


def _is_representative() -> Column:
    same_id = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return same_id & (F.col("digest") == F.col("first.digest"))


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` for every row.

    ``class_id`` is the smallest id in the cluster, or null if all its ids are null, and that row
    is the representative. Case and whitespace are ignored, and texts are never truncated. Texts
    shorter than a shingle match only equal texts; null, empty and blank texts form one cluster.
    Duplicate rows are each counted and get the same result. Other columns are ignored, and empty
    input gives an empty result.
    """
    return _cluster_documents(docs, config).select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        _is_representative().alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the representative of each `near_duplicate_classes` cluster, with all columns.

    If several rows share the representative's id and text, keep the one whose JSON sorts first.
    """
    duplicates = _cluster_documents(docs, config).filter("class_size > 1")
    key_counts = duplicates.groupBy(
        _row_key(F.col("digest")), _is_representative().alias("stays")
    ).count()
    affected_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    rows = docs.select(F.struct("*").alias("doc"), _row_key(_text_digest()))
    deduped = join_summary(
        rows, affected_keys.select("row_key"), ["row_key"], "left_anti"
    )
    tied_keys = affected_keys.filter("stays").select("row_key")
    if not tied_keys.isEmpty():
        ties = join_summary(rows, tied_keys, ["row_key"], "left_semi").groupBy(
            "row_key"
        )
        deduped = deduped.unionByName(
            ties.agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
        )
    return deduped.select("doc.*")
