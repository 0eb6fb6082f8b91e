"""A star schema as DataFrames: a fact table, its dimensions and its late-arrival bridge.

Composes the same operators as the jobs in `starloom.plans` but writes no tables.
Useful for reporting directly from Silver and for dry runs of a load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import bridge as late
from starloom.operators.dimensions import build_dimension, member_spans, merge_dimension
from starloom.operators.facts import Dimensions, build_facts, project_fact
from starloom.operators.merge import anti_join, upsert_by_key
from starloom.operators.sieve import (
    hash_keys,
    filter_possible_matches,
    split_by_key_hashes,
)
from starloom.session import checkpointed, run_concurrently
from starloom.specs import Dimension, Fact, DimensionLink

# Silver DataFrames by dataset name.
Sources = Mapping[str, DataFrame]


def build_dimensions(sources: Sources, links: Sequence[DimensionLink]) -> Dimensions:
    """Build the linked dimensions concurrently from their full sources."""
    return _map_dimensions(
        sources, links, lambda dim: build_dimension(sources[dim.source], dim)
    )


def build_coverage_dimensions(
    sources: Sources, links: Sequence[DimensionLink]
) -> Dimensions:
    """Build lightweight versions of the linked dimensions, only for checking if lookups match."""
    dim_specs = (link.dimension for link in links)
    return {dim.name: member_spans(sources[dim.source], dim) for dim in dim_specs}


def _map_dimensions(
    sources: Sources,
    links: Sequence[DimensionLink],
    load_fn: Callable[[Dimension], DataFrame],
) -> Dimensions:
    dim_specs = {link.dimension.name: link.dimension for link in links}
    spark = next(iter(sources.values())).sparkSession
    tasks = [partial(load_fn, dimension) for dimension in dim_specs.values()]
    return dict(zip(dim_specs, run_concurrently(spark, tasks), strict=True))


@dataclass(frozen=True)
class Star:
    """An immutable snapshot of a star schema. Each operation returns a new snapshot."""

    spec: Fact
    dimensions: Dimensions
    fact: DataFrame
    bridge: DataFrame

    @classmethod
    def first_load(cls, spec: Fact, sources: Sources, load_id: str) -> Star:
        """Build the initial star schema from `sources`."""
        dimensions = build_dimensions(sources, spec.links)
        facts = _load_facts(sources, dimensions, spec, load_id)
        # Only the unresolved facts are reused, so only they are checkpointed.
        unresolved = checkpointed(facts.filter("needs_resolution"))
        fact = _filter_resolved_facts(facts).unionByName(unresolved).drop("missed")
        return cls(spec, dimensions, fact, late.bridge_entries(unresolved, spec))

    def load(self, sources: Sources, load_id: str) -> Star:
        """Merge the dimensions, then upsert the facts and record their failed dimension lookups."""
        spec = self.spec
        dimensions = _map_dimensions(
            sources,
            spec.links,
            lambda dim: merge_dimension(
                self.dimensions[dim.name], sources[dim.source], dim
            ),
        )
        facts = checkpointed(_load_facts(sources, dimensions, spec, load_id))
        prior_pending = self.bridge.filter(late.IS_PENDING)
        on = ["transaction_hash"]
        restated = filter_possible_matches(facts, prior_pending, on)
        candidates, unaffected = split_by_key_hashes(
            prior_pending, on, hash_keys(restated, on)
        )
        updated = late.update_pending(candidates, facts, spec, restated=restated)
        pending = checkpointed(updated.unionByName(unaffected))
        resolved = self.bridge.filter(late.IS_RESOLVED)
        if not spec.date_is_fixed:
            resolved = anti_join(resolved, pending, "resolution_hash")
        fact = _upsert_facts(self.fact, facts.drop("missed"))
        return Star(spec, dimensions, fact, resolved.unionByName(pending))

    def repair(self, load_id: str | None = None) -> Star:
        """Backfill unresolved facts with the surrogate keys of late-arriving dimension members."""
        pending = self.bridge.filter(late.IS_PENDING)
        matched = late.match_pending(pending, self.dimensions, self.spec)
        resolved = checkpointed(late.mark_resolved(matched, load_id=load_id))
        patched = late.backfill_keys(
            self.fact.filter("needs_resolution"), resolved, self.spec
        )
        fact = _filter_resolved_facts(self.fact).unionByName(patched)
        bridge = upsert_by_key(self.bridge, resolved, "resolution_hash")
        return replace(self, fact=fact, bridge=bridge)


def _load_facts(
    sources: Sources, dimensions: Dimensions, spec: Fact, load_id: str
) -> DataFrame:
    return project_fact(
        build_facts(sources[spec.source], dimensions, spec), spec, load_id
    )


def _upsert_facts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `target`. Reading only unresolved rows does not shuffle all updates."""
    key = "transaction_hash"
    unresolved = target.filter("needs_resolution")
    unmatched = anti_join(
        unresolved, filter_possible_matches(updates, unresolved, [key]), key
    )
    return upsert_by_key(_filter_resolved_facts(target), updates, key).unionByName(
        unmatched
    )


def _filter_resolved_facts(facts: DataFrame) -> DataFrame:
    """Return fully resolved facts. The literal flag lets a filter on it prune this branch."""
    return facts.filter("NOT needs_resolution").withColumn(
        "needs_resolution", F.lit(False)
    )
