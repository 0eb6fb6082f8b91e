"""Build fact rows from Silver: one per transaction, with point-in-time surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, column_as_date
from starloom.functions.hashing import business_key, digest
from starloom.functions.text import quoted
from starloom.operators.asof import join_as_of, can_broadcast
from starloom.operators.dimensions import real_versions
from starloom.operators.merge import latest_by_key
from starloom.operators.sieve import split_duplicate_candidates
from starloom.operators.skew import fits_broadcast, join_summary
from starloom.session import union_all
from starloom.specs import Dimension, Fact, DimensionLink

# Dimension tables keyed by spec name.
Dimensions = Mapping[str, DataFrame]


def source_columns(spec: Fact) -> list[str]:
    """Return the Silver columns required to build the fact table."""
    natural_keys = [link.column for link in spec.links]
    identity_columns = [spec.id_column, spec.date_column, *spec.hash_columns]
    return _distinct(
        [
            *identity_columns,
            *natural_keys,
            *spec.measures,
            *spec.degenerate,
            *spec.arrival_order,
        ]
    )


def fact_columns(spec: Fact) -> list[str]:
    """Return the fact table's columns, excluding load audit columns."""
    surrogate_keys = [link.key_column for link in spec.links]
    leading_columns = ["transaction_hash", spec.id_column, "date_key"]
    return _distinct(
        [
            *leading_columns,
            *surrogate_keys,
            *spec.measures,
            *spec.degenerate,
            "needs_resolution",
        ]
    )


def with_business_key(rows: DataFrame, spec: Fact) -> DataFrame:
    """Add `business_key`, a string shared by all records of the same transaction."""
    key = business_key(spec.hash_columns, spec.strict_hash, spec.escape_hash)
    return rows.withColumn("business_key", key)


def with_transaction_hash(rows: DataFrame, spec: Fact) -> DataFrame:
    """Compute `business_key` and `transaction_hash` from the source columns.

    The hash is incompressible and larger than the rest of the row. Recomputing it after a
    shuffle keeps it out of the shuffled data.
    """
    return with_business_key(rows, spec).withColumn(
        "transaction_hash", digest("business_key")
    )


def filter_transactions_with_match(
    rows: DataFrame, spec: Fact, condition: Column
) -> DataFrame:
    """Return all records of each transaction that has a record matching `condition`."""
    keyed_df = with_business_key(rows, spec)
    matching_keys = keyed_df.filter(condition).select("business_key").distinct()
    return join_summary(keyed_df, matching_keys, ["business_key"], "left_semi").drop(
        "business_key"
    )


def deduplicate_transactions(
    rows: DataFrame,
    spec: Fact,
    keep: Sequence[str] = (),
    per: Sequence[str] = (),
    neighbours: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest record per transaction, with `transaction_hash` and a `deliveries` count.

    `keep` lists extra columns to retain. `per` adds columns to the deduplication key.
    `neighbours` adds window columns that read the transaction's other rows and are null if
    there are none.

    For large inputs, only potential duplicates are sorted and shuffled. The wide hash column
    is computed after the shuffle, and only if it is used.
    """
    projected_df = rows.selectExpr(
        *map(quoted, _distinct([*source_columns(spec), *keep, *per]))
    )
    keyed_df = with_business_key(projected_df, spec)

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped_df = latest_by_key(
            df, ("business_key", *per), spec.arrival_order, "deliveries"
        )
        return deduped_df.withColumns(dict(neighbours)) if neighbours else deduped_df

    if fits_broadcast(keyed_df):
        latest_df = deduplicate(keyed_df)
    else:
        candidates_df, unique_df = split_duplicate_candidates(
            keyed_df, ["business_key"]
        )
        latest_df = union_all(
            [
                deduplicate(candidates_df),
                unique_df.withColumn("deliveries", F.expr("1L")),
            ]
        )
    return latest_df.withColumn("transaction_hash", digest("business_key"))


def temporal_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    spec: Dimension,
    member_column: str,
    date_column: str,
    key_column: str | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of the `member_column` version in effect on `date_column`.

    Unmatched rows get the unknown key. No rows are dropped or duplicated.
    """
    versions = _lookup_versions(dimension, spec)
    lookup_date = column_as_date(rows, date_column)
    version = F.col("_found")
    joined_df = join_as_of(
        rows,
        versions,
        member_column,
        lambda start: start <= lookup_date,
        "_found",
        key_source,
    )
    key = F.when(lookup_date <= version.effective_to, version.key).otherwise(
        spec.unknown_key
    )
    return joined_df.withColumn(key_column or spec.surrogate_key, key).drop("_found")


def can_lookup_without_shuffle(dimension: DataFrame, spec: Dimension) -> bool:
    """Check whether `dimension` is small enough for `temporal_lookup` to avoid shuffling facts."""
    return fits_broadcast(dimension) or can_broadcast(_lookup_versions(dimension, spec))


def _lookup_versions(dimension: DataFrame, spec: Dimension) -> DataFrame:
    return real_versions(dimension, spec).selectExpr(
        f"{quoted(spec.natural_key)} AS member",
        "effective_from AS start",
        f"struct(effective_to, {quoted(spec.surrogate_key)} AS key) AS value",
    )


def is_unresolved(spec: Fact) -> Column:
    """Return a predicate that is true if any surrogate key is its dimension's unknown key."""
    conditions = [
        f"{quoted(link.key_column)} = {link.dimension.unknown_key}"
        for link in spec.links
    ]
    return F.expr(" OR ".join(conditions))


def flag_unresolved(keyed_df: DataFrame, spec: Fact) -> DataFrame:
    """Add `date_key`, `needs_resolution` and `missed` after all surrogate key lookups.

    `missed` has one field per link, holding the natural key as a string if it was unmatched.
    """
    unresolved_keys = [
        _unresolved_natural_key(link).alias(link.name) for link in spec.links
    ]
    return keyed_df.withColumns(
        {
            "date_key": date_key(column_as_date(keyed_df, spec.date_column)),
            "needs_resolution": is_unresolved(spec),
            "missed": F.struct(*unresolved_keys),
        }
    )


def _unresolved_natural_key(link: DimensionLink) -> Column:
    is_unknown = F.col(link.key_column) == link.dimension.unknown_key
    return F.when(is_unknown, F.col(link.column).cast("string"))


def build_facts(
    rows: DataFrame, dimensions: Dimensions, spec: Fact, keep: Sequence[str] = ()
) -> DataFrame:
    """Build facts from Silver `rows`, with the `fact_columns`, source columns and `missed`."""
    facts = deduplicate_transactions(rows, spec, keep)
    # Record unresolved keys after each lookup to keep matched natural keys out of later shuffles.
    links_by_column = {
        f"_missed_{index}": link for index, link in enumerate(spec.links)
    }
    for name, link in links_by_column.items():
        facts = temporal_lookup(
            facts,
            dimensions[link.dimension.name],
            link.dimension,
            link.column,
            spec.date_column,
            link.key_column,
            key_source=rows,
        ).withColumn(name, _unresolved_natural_key(link))
    unresolved_keys = F.struct(
        *[F.col(name).alias(link.name) for name, link in links_by_column.items()]
    )
    flagged_df = flag_unresolved(with_transaction_hash(facts, spec), spec)
    return flagged_df.withColumn("missed", unresolved_keys).drop(*links_by_column)


def project_fact(facts: DataFrame, spec: Fact, load_id: str | Column) -> DataFrame:
    """Select `fact_columns`, arrival order and `missed`, and add `load_id` as `fact_batch_id`."""
    output_columns = _distinct([*fact_columns(spec), *spec.arrival_order, "missed"])
    return facts.select(
        *map(quoted, output_columns), F.lit(load_id).alias("fact_batch_id")
    )


def _distinct(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))
