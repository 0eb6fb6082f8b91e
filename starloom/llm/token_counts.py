"""Counts tokens per document without encoding whole documents.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. Each
distinct pre-token is therefore encoded once for the whole corpus, and a document's token count is
the sum of subword piece count times frequency over its pre-tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import materialize, select_texts
from starloom.llm.tokenizer import load_tokenizer, read_definition

# The byte-level pre-tokenizer regex, with Unicode-aware whitespace. The first alternative is only
# a fast path for the third.
_PRE_TOKEN = (
    r"(?U) ?[a-zA-Z]++\p{L}*+|'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|\s+(?!\S)|\s+"
)

# The JVM cannot classify characters newer than its Unicode tables. Texts containing one are split
# only at spaces before words, and the tokenizer splits those segments further.
_UNASSIGNED_CODE_POINT = r"[^\x00-\u0377&&\p{Cn}]"
_SPACE_BEFORE_WORD = r"(?U)(?= \S)"

_BROADCAST_ROW_OVERHEAD = 56


def _get_special_tokens(definition: str) -> list[str]:
    """Return the strings that always encode to a single token, longest first."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("counting by pre-token needs a plain byte-level tokenizer")
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _pre_tokenize(text: Column, special_tokens: list[str]) -> Column:
    def split(segment: Column) -> Column:
        matches = F.regexp_extract_all(segment, F.lit(_PRE_TOKEN), 0)
        return F.when(
            segment.rlike(_UNASSIGNED_CODE_POINT), F.split(segment, _SPACE_BEFORE_WORD)
        ).otherwise(matches)

    if not special_tokens:
        return split(text)
    special_pattern = "|".join(rf"\Q{token}\E" for token in special_tokens)
    regular_pre_tokens = F.flatten(F.transform(F.split(text, special_pattern), split))
    all_pre_tokens = F.concat(
        regular_pre_tokens, F.regexp_extract_all(text, F.lit(special_pattern), 0)
    )
    return F.when(text.rlike(special_pattern), all_pre_tokens).otherwise(split(text))


def _count_pieces(occurrences: DataFrame, definition: str) -> DataFrame:
    """Count the ``occurrences`` and subword ``pieces`` of each distinct ``pre_token``."""

    @F.arrow_udf("int")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_tokenizer(definition).encode
        for batch in batches:
            counts = [
                len(encode(pre_token, add_special_tokens=False))
                for pre_token in batch.to_pylist()
            ]
            yield pa.array(counts, pa.int32())

    vocabulary = occurrences.groupBy("pre_token").agg(F.count("*").alias("occurrences"))
    return vocabulary.withColumn("pieces", count_pieces_udf("pre_token"))


def _most_frequent_condition(vocabulary: DataFrame, byte_budget: int) -> Column:
    """Return a predicate selecting the most frequent pre-tokens that fit in `byte_budget`."""
    bucket = F.floor(F.log2("occurrences"))
    size = F.sum(F.octet_length("pre_token") + _BROADCAST_ROW_OVERHEAD)
    for bucket_id, bucket_bytes in sorted(
        vocabulary.groupBy(bucket).agg(size).collect(), reverse=True
    ):
        byte_budget -= bucket_bytes
        if byte_budget < 0:
            return bucket > bucket_id
    return F.lit(True)


def _aggregate_pre_tokens(pre_tokens: Column, common_vocab: pa.Table) -> Column:
    """Per document, sum the piece counts of common pre-tokens and count each rare pre-token."""

    @F.arrow_udf("common long, rare array<struct<pre_token string, frequency long>>")
    def aggregate_batch(documents: pa.Array) -> pa.Array:
        tokens = documents.flatten().dictionary_encode()
        vocab_indices = pc.index_in(
            tokens.dictionary, common_vocab["pre_token"].combine_chunks()
        )
        piece_counts = (
            common_vocab["pieces"].take(vocab_indices).fill_null(-1).to_numpy()
        )
        codes = tokens.indices.to_numpy()
        n_docs = len(documents)
        doc_indices = np.repeat(
            np.arange(n_docs, dtype=np.int32), documents.value_lengths()
        )
        sums = np.zeros(n_docs, np.int32)
        np.add.at(sums, doc_indices, piece_counts.clip(0)[codes])

        is_rare = (piece_counts < 0)[codes]
        pairs = doc_indices[is_rare].astype(np.int64) << 32 | codes[is_rare]
        pairs, frequencies = np.unique(pairs, return_counts=True)
        fields = [tokens.dictionary.take(pairs & 0xFFFFFFFF), pa.array(frequencies)]
        rare_counts = pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(n_docs + 1)).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["pre_token", "frequency"]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(sums, pa.int64()), rare_counts], ["common", "rare"]
        )

    return aggregate_batch(pre_tokens)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Counts match the byte-level BPE tokenizer at `tokenizer_path`, without adding special tokens;
    a special token that appears in the text counts as one token.

    The most frequent pre-tokens, up to `broadcast_bytes`, are joined map-side. Only the
    frequencies of rare pre-tokens are shuffled, so that join has no hot keys.

    Texts are never truncated; null and empty texts have 0 tokens. Duplicate rows and rows with a
    null id each produce an output row, other columns are ignored, and empty input gives an empty
    result.
    """
    definition = read_definition(tokenizer_path)
    texts = select_texts(docs)
    pre_tokens = _pre_tokenize(F.col("text"), _get_special_tokens(definition))
    occurrences = texts.select(F.explode(pre_tokens).alias("pre_token"))
    vocabulary = materialize(_count_pieces(occurrences, definition))
    is_common = _most_frequent_condition(vocabulary, broadcast_bytes)
    common_vocab, rare_vocab = (
        vocabulary.filter(cond).drop("occurrences") for cond in (is_common, ~is_common)
    )

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_counts = texts.select(
        "doc_id",
        n_bytes,
        _aggregate_pre_tokens(pre_tokens, common_vocab.toArrow()).alias("tally"),
    )
    doc_counts = materialize(
        doc_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_pieces = (
        doc_counts.select("row", F.inline("tally.rare"))
        .join(rare_vocab, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_pieces"))
    )
    n_tokens = F.col("tally.common") + F.coalesce("rare_pieces", F.lit(0))
    joined_counts = doc_counts.join(rare_pieces, "row", "left")
    return joined_counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))
