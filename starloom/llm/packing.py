"""Packs documents into training sequences, splitting only those longer than a sequence.

Pieces are hashed into partitions of bounded size. Each partition is packed by best-fit decreasing
and checked against a lower bound on its sequence count. Partitions above their bound are paired
and repacked. Packing uses only lengths; token ids are joined to their placements once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from starloom.llm.frames import (
    slice_by_bytes,
    get_partition_count,
    positions_in_runs,
    iter_with_memory_release,
    materialize,
    select_texts,
)
from starloom.llm.tokenizer import ID_TYPE, Encoder, read_definition
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.skew import join_summary

_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "key long, length long, partition long, sequence long, offset long, "
    "partition_sequences long, partition_bound long"
)
_SEQUENCE_BITS = 32
_TEXT_CHUNK_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it every `capacity` tokens.

    A piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or empty text yields only
    `eos_id`. Duplicate rows and rows with a null id are all tokenized; other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    texts = select_texts(docs)
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition)
        for batch in iter_with_memory_release(batches):
            for chunk in slice_by_bytes(batch["text"], _TEXT_CHUNK_BYTES):
                rows, pieces = [], []
                for row, ids in enumerate(
                    encoded + eos_bytes for encoded in encode(batch["text"][chunk])
                ):
                    for start in range(0, len(ids), capacity * id_size):
                        rows.append(row)
                        pieces.append(ids[start : start + capacity * id_size])
                piece_indices = positions_in_runs(np.array(rows))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(rows),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": [len(piece) // id_size for piece in pieces],
                        "ids": pieces,
                    }
                )

    return texts.mapInArrow(tokenize_batches, schema)


def _build_placements(
    pieces: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build one partition's placement table from the assignment of `pieces` to `bins`."""
    order = np.argsort(bins, kind="stable")
    lengths = pieces["length"].to_numpy()[order]
    used_bins, sequences = np.unique(bins[order], return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "key": pieces["key"].take(order),
            "length": lengths,
            "partition": np.full(len(order), partition),
            "sequence": sequences,
            "offset": starts
            - starts[np.arange(len(order)) - positions_in_runs(sequences)],
            "partition_sequences": np.full(len(order), len(used_bins)),
            "partition_bound": np.full(
                len(order), bin_count_lower_bound(lengths, capacity)
            ),
        }
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' underfilled sequences together and redistribute the result.

    The existing packing is kept unless the new one needs fewer sequences.
    """
    pair = pair.drop_columns("pair").sort_by("key")
    lengths = pair["length"].to_numpy()
    partitions, source_indices = np.unique(
        pair["partition"].to_numpy(), return_inverse=True
    )
    bins = pair["sequence"].to_numpy() * len(partitions) + source_indices
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(repacked)) >= len(np.unique(bins[underfilled])):
        return pair
    bins[underfilled] = bins.max() + 1 + repacked
    target_indices = bins % len(partitions)
    return pa.concat_tables(
        _build_placements(
            pair.filter(target_indices == i),
            partition,
            bins[target_indices == i],
            capacity,
        )
        for i, partition in enumerate(partitions)
    )


def _run_exchange_round(
    placements: DataFrame, capacity: int, attempt: int
) -> DataFrame | None:
    """Pair and repack partitions above their lower bound, or return None if there is no pair."""
    above_bound = (
        placements.filter("partition_sequences > partition_bound")
        .select("partition")
        .distinct()
    )
    hash_order = [F.xxhash64("partition", F.lit(attempt)), "partition"]
    numbered = assign_surrogate_keys(above_bound, "number", hash_order)
    if numbered.count() < 2:
        return None

    def repack_pair(pair: pa.Table) -> pa.Table:
        return _repack_partition_pair(pair, capacity)

    pairs = numbered.select("partition", F.expr("(number - 1) DIV 2").alias("pair"))
    paired = join_summary(placements, pairs, ["partition"]).select(
        *placements.columns, "pair"
    )
    repacked = paired.groupBy("pair").applyInArrow(repack_pair, _PLACEMENT_SCHEMA)
    return materialize(
        placements.filter("partition_sequences = partition_bound").unionByName(repacked)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 32_768, max_rounds: int = 2
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    `pieces` must have ``doc_id``, ``piece`` and a ``length`` from 1 to `capacity`. They are
    spread randomly over partitions of about `partition_size` rows to avoid skew by source or id.
    The output also has an optimality certificate: ``partition``, its ``partition_sequences``, and
    ``partition_bound``, a lower bound on that count. Partitions above their bound are paired and
    repacked up to `max_rounds` times, which never increases the number of sequences.

    Pieces of equal length are initially placed in order of id and piece. Duplicate rows are each
    placed. Other columns are kept unless an added column has the same name, and empty input
    gives an empty result.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    keyed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("key"),
            length.otherwise(F.raise_error(f"a length must be 1 to {capacity}")).alias(
                "length"
            ),
            F.struct("*").alias("row"),
        )
    )
    n_partitions = get_partition_count(keyed.count(), partition_size)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "key")]
        )
        bins = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return _build_placements(rows, rows["partition"][0].as_py(), bins, capacity)

    partition = F.pmod(F.xxhash64("key"), F.lit(n_partitions)).alias("partition")
    partitioned = keyed.select("key", "length", "row.doc_id", "row.piece", partition)
    placements = materialize(
        partitioned.groupBy("partition").applyInArrow(pack, _PLACEMENT_SCHEMA)
    )
    for attempt in range(max_rounds if n_partitions > 1 else 0):
        if (repacked := _run_exchange_round(placements, capacity, attempt)) is None:
            break
        placements = repacked

    sequence_id = F.shiftleft("partition", _SEQUENCE_BITS) + F.col("sequence")
    row = F.col("row").withField("sequence_id", sequence_id)
    for name in ("offset", "partition", "partition_sequences", "partition_bound"):
        row = row.withField(name, F.col(name))
    return keyed.join(placements, "key").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
