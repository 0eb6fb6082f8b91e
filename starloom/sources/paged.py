"""Fetch numbered pages from paginated JSON APIs and parse the responses into rows."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.parsing import convert
from starloom.session import checkpointed
from starloom.sources.files import get_read_schema
from starloom.specs import FileLayout

# Takes a page number and a page size; returns the HTTP status and the body.
PageFetcher = Callable[[int, int], tuple[int, str]]

_RESPONSE_SCHEMA = "page_no int, attempt int, http_status int, body string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_page_records(
    responses: DataFrame, schema: str, max_pages: int = 100, records_field: str = "data"
) -> DataFrame:
    """Parse the records of every pull with the declared `schema`, deduplicating retried pages.

    `responses` has `pull_id`, `page_no`, `attempt`, `http_status` and `body`. Each page uses
    its latest valid response. A pull runs from page 1 up to `max_pages` and ends at the first
    page that is empty or has no valid response. `record_no` is the 1-based position in the page.
    """
    pages = _select_contiguous_pages(responses, max_pages, records_field)
    declared_schema = StructType.fromDDL(schema)
    read_schema = get_read_schema(declared_schema, FileLayout("json"))
    fields = [
        convert(
            F.col("record")[raw_field.name], raw_field.dataType, target_field.dataType
        ).alias(raw_field.name)
        for raw_field, target_field in zip(read_schema, declared_schema, strict=True)
    ]
    return (
        pages.select(
            "pull_id", "page_no", F.posexplode("records").alias("place", "text")
        )
        .withColumn("record", F.from_json("text", read_schema))
        .select("pull_id", "page_no", (F.col("place") + 1).alias("record_no"), *fields)
    )


def summarize_pull_outcomes(
    responses: DataFrame, max_pages: int = 100, records_field: str = "data"
) -> DataFrame:
    """Summarize each pull's outcome and how many fetched records `parse_page_records` skips.

    `stop_page` is the first page not read. The `outcome` is COMPLETE if that page is empty,
    PAGE_LIMIT if it is beyond `max_pages`, FAILED_PAGE if none of its responses is valid, and
    MISSING_PAGE if it has no responses. Each pull also has the counts `records_landed`,
    `records_left`, `responses` and `unusable_responses`.
    """
    record_count = F.when(
        F.col("http_status") == 200, F.array_size(_extract_json_records(records_field))
    )
    page_stats = (
        responses.withColumn("size", record_count)
        .groupBy("pull_id", "page_no")
        .agg(
            F.expr("max_by(size, IF(size IS NULL, NULL, attempt)) AS size"),
            F.expr("count(*) AS responses"),
            F.expr("count_if(size IS NULL) AS unusable"),
        )
    )
    size_entry_sql = (
        f"IF(page_no BETWEEN 1 AND {max_pages + 1}, struct(page_no, size), NULL)"
    )
    pull_stats = page_stats.groupBy("pull_id").agg(
        F.expr(f"map_from_entries(collect_list({size_entry_sql})) AS sizes"),
        F.expr("coalesce(sum(size) FILTER (WHERE page_no >= 1), 0) AS records"),
        F.expr("sum(responses) AS responses"),
        F.expr("sum(unusable) AS unusable_responses"),
    )
    stop_pages_sql = (
        f"filter(sequence(1, {max_pages}), page -> coalesce(sizes[page], 0) = 0)"
    )
    with_stop_page = pull_stats.withColumn(
        "stop_page", F.expr(f"ifnull(get({stop_pages_sql}, 0), {max_pages + 1})")
    )
    return with_stop_page.selectExpr(
        "pull_id",
        f"""CASE WHEN sizes[stop_page] = 0 THEN 'COMPLETE'
            WHEN stop_page > {max_pages} THEN 'PAGE_LIMIT'
            WHEN map_contains_key(sizes, stop_page) THEN 'FAILED_PAGE'
            ELSE 'MISSING_PAGE' END AS outcome""",
        "stop_page",
        """aggregate(map_entries(sizes), 0L,
            (total, page) -> total + IF(page.key < stop_page, page.value, 0)) AS records_landed""",
        "records - records_landed AS records_left",
        "responses",
        "unusable_responses",
    )


def _select_contiguous_pages(
    responses: DataFrame, max_pages: int, records_field: str
) -> DataFrame:
    """Return the `records` of each valid page whose preceding pages are all valid and non-empty.

    Attempts are deduplicated first, so each window partition holds at most `max_pages` rows.
    """
    prior_pages_window = Window.partitionBy("pull_id").orderBy("page_no")
    prior_pages_window = prior_pages_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        responses.where(
            (F.col("http_status") == 200) & F.col("page_no").between(1, max_pages)
        )
        .select(
            "pull_id",
            "page_no",
            "attempt",
            _extract_json_records(records_field).alias("records"),
        )
        .groupBy("pull_id", "page_no")
        .agg(F.expr("max_by(records, IF(records IS NULL, NULL, attempt)) AS records"))
        .withColumn(
            "filled_before", F.count_if(F.size("records") > 0).over(prior_pages_window)
        )
        .where("records IS NOT NULL AND filled_before = page_no - 1")
    )


def _extract_json_records(records_field: str) -> Column:
    """Extract records as JSON strings, or null unless `body` is one complete object with that array.

    Spark's parser ignores trailing text after an object. To detect it, the body is wrapped in an
    envelope whose last field is only parsed if the body terminates correctly.
    """
    envelope = F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"complete":true}'))
    envelope_schema = f"body struct<`{records_field}`: array<string>>, complete boolean"
    parsed = F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    # Bind the parsed value to a lambda variable to avoid parsing the JSON twice.
    return F.transform(
        F.array(parsed), lambda p: F.when(p.complete, p.body[records_field])
    )[0]


def make_url_fetcher(
    url: str, headers: Mapping[str, str], timeout_seconds: float
) -> PageFetcher:
    """Build a page fetcher for a `url` template with ``{page}`` and ``{size}`` placeholders.

    The `headers` usually contain credentials, so they are not forwarded on redirects.
    """

    def fetch(page: int, size: int) -> tuple[int, str]:
        request = Request(url.replace("{page}", str(page)).replace("{size}", str(size)))
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")

    return fetch


def fetch_pages(
    spark: SparkSession,
    fetch: PageFetcher,
    pull_id: int,
    *,
    max_pages: int = 100,
    page_size: int = 500,
    attempts: int = 4,
    connections: int = 4,
    pause_seconds: float = 1.0,
    records_field: str = "data",
) -> DataFrame:
    """Call `fetch` on the executors and return the responses for `parse_page_records`.

    Each connection fetches a range of pages and stops at the first one that is empty or fails
    on all attempts. The responses are checkpointed so later actions do not repeat the requests.
    """

    def parse_response(status: int | None, body: str | None) -> list | None:
        try:
            records = json.loads(body)[records_field]
        except (ValueError, TypeError, KeyError):
            return None
        return records if status == 200 and isinstance(records, list) else None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page in (int(page_no) for batch in batches for page_no in batch["id"]):
            for attempt in range(1, attempts + 1):
                try:
                    status, body = fetch(page, page_size)
                except (OSError, HTTPException):
                    status, body = None, None
                yield pd.DataFrame([(page, attempt, status, body)])
                time.sleep(pause_seconds)
                if (records := parse_response(status, body)) is not None:
                    break
            if not records:
                return

    page_numbers = spark.range(1, max_pages + 1, numPartitions=connections)
    responses = page_numbers.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    return checkpointed(responses.withColumn("pull_id", F.lit(pull_id).cast("long")))
