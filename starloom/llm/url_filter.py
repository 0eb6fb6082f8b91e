"""Classify URLs against allowlists and blocklists of any size using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import BlockedBloomFilter
from starloom.llm.frames import materialize
from starloom.operators.skew import skew_join

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid|ref)(?:=|$)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL, returning an empty string if it is null or has no ``://``.

    Removes the scheme, credentials, ``www.``, default port, trailing slash, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    path = F.regexp_replace(F.regexp_replace(url_path(url), "//+", "/"), "/$", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, path), query)


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, F.lit("#"), path)


def _page_key(url: Column) -> Column:
    return F.concat(F.lit("page "), canonical_url(url))


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Union the rules and blocklisted pages into one deduplicated lookup table, keyed by ``key``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries = rules.filter(
        (host != "") & F.col("verdict").isin("allow", "block")
    ).select(
        _rule_key(host, path).alias("key"),
        "verdict",
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    if blocklist is not None:
        blocked_pages = blocklist.filter(url_host(F.col("url")) != "").select(
            _page_key(F.col("url")).alias("key"), F.lit("block").alias("verdict")
        )
        entries = entries.unionByName(blocked_pages, allowMissingColumns=True)
    return entries.distinct()


def _build_lookup_keys(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each URL into its page key and a candidate rule key for each rule shape.

    A shape is a (host label count, path length) pair, so even a large rule set has few of them.
    """
    rule_shapes = sorted(
        entries.select("labels", "path_length").dropna().distinct().collect()
    )
    rule_keys = F.transform(
        F.lit([list(shape) for shape in rule_shapes]).cast("array<array<int>>"),
        lambda shape: _rule_key(
            F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
    lookup_keys = F.array_append(F.array_distinct(rule_keys), _page_key(F.col("url")))
    return urls.filter(F.col("host") != "").select(
        "url", F.explode(lookup_keys).alias("key")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: int = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match wins; ties go to block, then to the
    lexicographically last rule. If no rule matches, a page is blocked when it is ``listed``,
    meaning its canonical URL equals that of a ``url`` in `blocklist`.

    A Bloom filter built from the lists discards nearly all lookups map-side. The remaining
    candidates go through an exact hash join, which removes the false positives.

    A null URL, or one without ``://``, has an empty host and path and is allowed. List entries
    without a host or a valid verdict are ignored, and a null rule path is treated as empty.
    Duplicate pages and pages with a null id each get an output row. Extra columns are ignored,
    and any input may be empty.
    """
    url = F.col("url")
    urls = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    entries = materialize(_entries(rules, blocklist))
    bloom = BlockedBloomFilter.of(entries, "key", bits_per_key)
    candidates = materialize(
        bloom.possible_hits(_build_lookup_keys(urls, entries), "key")
    )
    matches = skew_join(candidates, entries, ["key"], strategy="shuffle_hash")
    is_rule = F.col("rule").isNotNull()
    matches_by_url = matches.groupBy("url").agg(
        F.max(F.when(is_rule, F.struct(F.length("rule"), "verdict", "rule"))).alias(
            "best"
        ),
        F.bool_or(~is_rule).alias("listed"),
    )
    is_listed = F.coalesce("listed", F.lit(False))
    return skew_join(urls, matches_by_url, ["url"], "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        is_listed.alias("listed"),
    )
