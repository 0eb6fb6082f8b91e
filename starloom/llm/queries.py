"""Runs the operators with their production settings on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import mixing
from starloom.llm.exact_search import exact_top_k
from starloom.llm.frames import repartition_small_input, materialize, text_or_empty
from starloom.llm.graph_search import build_index, search_index
from starloom.llm.near_duplicates import near_duplicate_classes
from starloom.llm.packing import tokenize_into_pieces, pack_pieces
from starloom.llm.pii import RECOGNIZERS, find_pii
from starloom.llm.secret_scan import SECRET_RULES, scan_secrets
from starloom.llm.sentence_labels import label_sentences
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizer import tokenizer_file
from starloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
LONG_DOCUMENT_TOKENS = 1_024
MIX_KEEP_SHARE = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 20% of ids that are held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(
        label_sentences(read_table(spark, data_dir, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each piece of `docs`, with a checksum in place of its token ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def _span_report(
    detections: DataFrame,
    kinds: Sequence[str],
    n_base: int,
    sort_key: Callable[[Column, Column], tuple[Column, Column]],
) -> DataFrame:
    """Report span counts and a digest for the first `n_base` kinds, plus a list of all spans.

    `sort_key` is called with a span's start and the position of its kind in `kinds`.
    """

    def filter_spans(selected_kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def build_entry(span: Column) -> Column:
        key = F.array(
            *sort_key(span["start"], F.array_position(F.lit(list(kinds)), span["kind"]))
        )
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(key.alias("key"), text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(spans, build_entry))["text"], ",")

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds[:n_base]
        ],
        F.sha2(format_spans(filter_spans(kinds[:n_base])), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of assignments, access keys and hex strings."""
    detections = scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in SECRET_RULES]
    return _span_report(detections, kinds, 3, lambda start, kind: (start, kind))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII, with counts of emails, IP addresses, cards and phone numbers."""
    detections = find_pii(read_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in RECOGNIZERS]
    return _span_report(detections, kinds, 4, lambda start, kind: (kind, start))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 by inner product for every 50th vector, quantized in steps of 1/256."""

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for every 20th vector, using graph search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def mix_margins(topic: Column) -> list[mixing.MarginalTarget]:
    """Return targets that downweight large groups: sources most, then languages, then topics."""
    return [
        mixing.MarginalTarget(topic, exponent=0.9),
        mixing.MarginalTarget("lang", exponent=0.7),
        mixing.MarginalTarget("source", exponent=0.5),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, token count, calibrated probability and selection flag."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    topic = mixing.classify_topic(text_or_empty())
    n_tokens = mixing.estimate_token_count()
    profile = materialize(
        docs.select(
            "doc_id", "source", "lang", topic.alias("topic"), n_tokens.alias("n_tokens")
        )
    )
    targets = mix_margins(F.col("topic"))
    strata = mixing.calibrate(profile, targets, MIX_KEEP_SHARE, F.col("n_tokens"))
    return mixing.draw_sample(profile, targets, strata).select(
        "doc.*", "probability", "selected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
