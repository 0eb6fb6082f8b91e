"""Warehouse specs for datasets, calendars, dimensions and facts.

Specs are validated on construction, so configuration errors fail a job before it reads or
writes any data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, time
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from starloom.functions.text import TRANSFORMS

UNKNOWN_KEY = -1
SEVERITIES = ("error", "warning")
WRITE_MODES = ("append", "overwrite")
FILE_FORMATS = ("csv", "json", "parquet", "orc")
RULE_SCOPES = ("table", "load")

# Supported checks and their required settings.
CHECK_SETTINGS = {
    "not_null": ("column",),
    "not_negative": ("column",),
    "zero_check": ("column",),
    "allowed_values": ("column", "values"),
    "regex": ("column", "pattern"),
    "referential_integrity": ("column", "ref_table", "ref_column"),
    "duplicate_key": (),
    "row_count": (),
    "row_count_min": (),
}


class ConfigError(ValueError):
    """Raised when a spec is incomplete or inconsistent."""


def require(condition: object, message: str) -> None:
    """Raise `ConfigError` with `message` unless `condition` holds."""
    if not condition:
        raise ConfigError(message)


def require_distinct(names: Iterable[str], label: str) -> None:
    """Raise `ConfigError` on duplicate names. Case-insensitive, like Spark column names."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    require(not duplicates, f"repeated {label}: {', '.join(duplicates)}")


def _require_choice(value: str, choices: Iterable[str], label: str) -> None:
    require(
        value in choices, f"unknown {label} '{value}'; choose from {', '.join(choices)}"
    )


@dataclass(frozen=True)
class Rule:
    """A data quality rule.

    Unsupported checks are accepted here and reported as SKIPPED at run time, so they never
    block the table's other rules.
    """

    check: str
    column: str | None = None
    severity: str = "warning"
    columns: tuple[str, ...] = ()
    values: tuple = ()
    pattern: str | None = None
    min: int = 1
    ref_table: str | None = None
    ref_column: str | None = None
    unknown_key: int | str = UNKNOWN_KEY

    def __post_init__(self) -> None:
        _require_choice(self.severity, SEVERITIES, "severity")
        for setting in CHECK_SETTINGS.get(self.check, ()):
            require(getattr(self, setting), f"check '{self.check}' needs '{setting}'")
        if self.check == "duplicate_key":
            require(
                self.checked_columns,
                "check 'duplicate_key' needs 'column' or 'columns'",
            )

    @property
    def checked_columns(self) -> tuple[str, ...]:
        """The columns the rule checks; empty for table-level rules."""
        return self.columns or ((self.column,) if self.column else ())

    @property
    def name(self) -> str:
        """The rule's name in reports and logs, such as ``not_null.customer_id``."""
        columns = ",".join(self.checked_columns)
        return f"{self.check}.{columns}" if columns else self.check


@dataclass(frozen=True)
class Mask:
    """A masking policy for `column`, applied to users with none of the `exempt_roles`.

    `function` is ``name``, ``email``, ``partial``, ``sha256``, or any single-argument SQL
    function available in the session.
    """

    column: str
    function: str
    exempt_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ColumnSpec:
    """A landing-to-Silver column mapping, applied in order: transforms, cast, rename."""

    name: str
    transforms: tuple[str, ...] = ()
    cast: str | None = None
    rename: str | None = None

    def __post_init__(self) -> None:
        for transform in self.transforms:
            _require_choice(transform, TRANSFORMS, "transform")

    @property
    def output_name(self) -> str:
        """The column's name in Silver."""
        return self.rename or self.name


@dataclass(frozen=True)
class FileLayout:
    """A dataset's file format and naming convention. `options` are passed to Spark's reader.

    With `batch_folders`, files are stored in subfolders named ``batch_id=<id>``. With
    `batch_per_file`, a nightly run loads each landed file as a separate Silver batch.
    """

    format: str = "csv"
    pattern: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    batch_folders: bool = False
    batch_per_file: bool = False

    def __post_init__(self) -> None:
        _require_choice(self.format, FILE_FORMATS, "file format")


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC table extracted incrementally using a high-water mark on `time_column`.

    Reads are range-partitioned on `split_column`. Use a numeric key, since partitioning by
    modification time would put all new rows in the last partition. `table` and `split_column`
    are interpolated into SQL, and `options` are passed to Spark's JDBC reader.
    """

    url: str = field(repr=False)
    table: str
    time_column: str
    split_column: str
    lookback_hours: int | float = 0
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require(self.lookback_hours >= 0, "lookback_hours cannot be negative")
        require(self.connections > 0, "a database needs at least one connection")


@dataclass(frozen=True)
class ServiceSource:
    """A paginated JSON API. `url` is a template with ``{page}`` and ``{size}`` placeholders.

    Each connection waits `pause_seconds` between requests.
    """

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_field: str = "data"
    page_size: int = 500
    max_pages: int = 100
    attempts: int = 4
    connections: int = 4
    pause_seconds: int | float = 1
    timeout_seconds: int | float = 300

    def __post_init__(self) -> None:
        require("{page}" in self.url, "a service's url needs {page}")
        for setting in ("page_size", "max_pages", "attempts", "connections"):
            require(getattr(self, setting) > 0, f"{setting} must be at least 1")


@dataclass(frozen=True)
class Dataset:
    """A source feed and its Bronze and Silver processing settings.

    `schema` is Spark DDL and `added` maps derived column names to SQL expressions over the
    standardized columns. Rules, masks and `required` use the standardized names. A null in
    a `required` column fails the load unless a rule quarantined the row. `keep_rejected` also
    retains quarantined rows in Silver. `source_masks` apply to source columns that are not in
    the schema. At most one of `drop_folder`, `database` and `service` may be set as the
    ingestion source.
    """

    name: str
    schema: str
    columns: tuple[ColumnSpec, ...] = ()
    added: Mapping[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    masks: tuple[Mask, ...] = ()
    source_masks: tuple[Mask, ...] = ()
    required: tuple[str, ...] = ()
    files: FileLayout = field(default_factory=FileLayout)
    bronze_mode: str = "overwrite"
    silver_mode: str = "append"
    error_table: str | None = None
    keep_rejected: bool = False
    drop_folder: str | None = None
    database: DatabaseSource | None = None
    service: ServiceSource | None = None

    def __post_init__(self) -> None:
        require(self.schema.strip(), "a dataset needs a schema")
        require(len(self.sources) < 2, "a dataset can have only one source")
        _require_choice(self.bronze_mode, WRITE_MODES, "bronze_mode")
        _require_choice(self.silver_mode, WRITE_MODES, "silver_mode")
        require_distinct((column.name for column in self.columns), "source columns")
        output_names = [column.output_name for column in self.columns]
        require_distinct([*output_names, *self.added], "output names")

    @property
    def sources(self) -> list[str | DatabaseSource | ServiceSource]:
        """The configured sources (at most one)."""
        return [
            source
            for source in (self.drop_folder, self.database, self.service)
            if source
        ]

    @property
    def error_table_name(self) -> str:
        """The name of the Silver table for quarantined rows."""
        return self.error_table or f"{self.name}_error"

    @property
    def bronze_masks(self) -> tuple[Mask, ...]:
        """The masks mapped to Bronze (pre-rename) column names, excluding derived columns."""
        source_names = {column.output_name: column.name for column in self.columns}
        return tuple(
            replace(mask, column=source_names.get(mask.column, mask.column))
            for mask in self.masks
            if mask.column not in self.added
        )


@dataclass(frozen=True)
class Calendar:
    """A date dimension with one row per day from `start` to `end`, inclusive."""

    name: str
    start: date
    end: date
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        require(self.start <= self.end, "the calendar ends before it starts")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension loaded from the Silver table `source`.

    A row's effective date is the UTC date of `effective_column`, falling back to
    `fallback_column` and then the load date. A change in a `tracked` column creates a new
    version; `carried` columns are stored with each version but never trigger one. With
    `strict_hash`, nulls and empty strings are treated as distinct.
    """

    name: str
    source: str
    natural_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    effective_column: str
    fallback_column: str | None = None
    carried: tuple[str, ...] = ()
    unknown_key: int = UNKNOWN_KEY
    strict_hash: bool = False
    rules: tuple[Rule, ...] = ()
    masks: tuple[Mask, ...] = ()

    def __post_init__(self) -> None:
        require(self.tracked, "a dimension needs at least one tracked column")
        require(
            self.unknown_key < 1, "unknown_key must be below 1, where real keys begin"
        )
        require_distinct(
            [self.surrogate_key, self.natural_key, *self.attributes], "columns"
        )

    @property
    def attributes(self) -> tuple[str, ...]:
        """All attribute columns, both tracked and untracked."""
        return (*self.tracked, *self.carried)


@dataclass(frozen=True)
class OutsideDimension:
    """An externally managed dimension, stored in the catalog table `table`.

    A version is valid from `valid_from` through `valid_to`; a null `valid_to` is open-ended.
    A member's validity ranges may have gaps but must not overlap.
    """

    name: str
    table: str
    natural_key: str
    surrogate_key: str
    valid_from: str
    valid_to: str
    unknown_key: int = UNKNOWN_KEY


@dataclass(frozen=True)
class DimensionLink:
    """A fact-to-dimension reference, joined on the natural key in the source `column`.

    `key` names the surrogate key column in the fact. It is only needed for role-playing
    dimensions, such as ship-to and bill-to customer.
    """

    name: str
    dimension: Dimension | OutsideDimension
    column: str
    key: str | None = None

    @property
    def key_column(self) -> str:
        """The fact column that holds the surrogate key."""
        return self.key or self.dimension.surrogate_key


@dataclass(frozen=True)
class Fact:
    """A fact table loaded from the Silver table `source`, at the grain of `hash_columns`.

    Transactions are deduplicated to the latest row by `arrival_order`. `rule_scope` controls
    whether rules check the whole table after a load, or only the loaded rows. Hash inputs are
    delimited by ``|``; `escape_hash` prevents collisions for IDs containing the delimiter.
    """

    name: str
    source: str
    id_column: str
    date_column: str
    hash_columns: tuple[str, ...]
    links: tuple[DimensionLink, ...]
    measures: tuple[str, ...] = ()
    degenerate: tuple[str, ...] = ()
    arrival_order: tuple[str, ...] = ("batch_id",)
    bridge: str = "late_arriving_dimension_bridge"
    strict_hash: bool = False
    escape_hash: bool = False
    rules: tuple[Rule, ...] = ()
    rule_scope: str = "table"
    repair_rules: tuple[Rule, ...] = ()
    masks: tuple[Mask, ...] = ()

    def __post_init__(self) -> None:
        require(self.hash_columns, "a fact needs at least one hash column")
        require(self.links, "a fact needs at least one dimension link")
        require(self.arrival_order, "a fact needs an arrival order")
        _require_choice(self.rule_scope, RULE_SCOPES, "rule_scope")
        require_distinct((link.name for link in self.links), "link names")
        require_distinct((link.key_column for link in self.links), "key columns")

    @property
    def date_is_fixed(self) -> bool:
        """Whether the transaction date is part of the hash key, and therefore immutable."""
        return self.date_column in self.hash_columns

    @property
    def own_links(self) -> tuple[DimensionLink, ...]:
        """The links to dimensions managed by this warehouse."""
        return tuple(
            link for link in self.links if isinstance(link.dimension, Dimension)
        )


@dataclass(frozen=True)
class Deadline:
    """The daily SLA deadline for runs of `layers` to finish, in an IANA time zone."""

    local_time: time
    zone: str
    layers: tuple[str, ...] = ("gold", "resolution")

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except (ValueError, ZoneInfoNotFoundError):
            raise ConfigError(f"unknown time zone '{self.zone}'") from None


@dataclass(frozen=True)
class Monitoring:
    """Alert thresholds and the recipient recorded in the alert log.

    A row count is anomalous if it deviates from the average of `history` previous runs by more
    than `tolerance` times that average. Late and missing refresh alerts require a `deadline`.
    """

    deadline: Deadline | None = None
    history: int = 7
    tolerance: int | float = 0.5
    notify_email: str | None = None

    def __post_init__(self) -> None:
        require(self.history > 0, "history must be at least 1")
        require(self.tolerance >= 0, "tolerance cannot be negative")


@dataclass(frozen=True)
class Model:
    """All specs for a warehouse, keyed by name."""

    datasets: Mapping[str, Dataset] = field(default_factory=dict)
    calendars: Mapping[str, Calendar] = field(default_factory=dict)
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)
    facts: Mapping[str, Fact] = field(default_factory=dict)
    monitoring: Monitoring = field(default_factory=Monitoring)

    def __post_init__(self) -> None:
        bridges = {fact.bridge for fact in self.facts.values()}
        error_tables = [dataset.error_table_name for dataset in self.datasets.values()]
        require_distinct([*self.datasets, *error_tables], "Silver tables")
        require_distinct(
            [*self.calendars, *self.dimensions, *self.facts, *bridges], "Gold tables"
        )
        for table in (*self.dimensions.values(), *self.facts.values()):
            require(
                table.source in self.datasets,
                f"'{table.name}' reads the undeclared dataset '{table.source}'",
            )
