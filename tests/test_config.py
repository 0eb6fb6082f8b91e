import json
from datetime import date
from functools import reduce
from operator import getitem

import pytest
import yaml

from starloom import Batches, build_model, load_model
from starloom.config import model_warnings
from starloom.models import ORDERS_MODEL, SALES_MODEL
from starloom.specs import ConfigError

ABSENT = object()
SERVICE = {"url": "https://example.com/{page}"}


def make_config():
    return {
        "datasets": {"visits": {"schema": "id string, shop string, day date"}},
        "calendars": {"days": {"start": "2026-01-01", "end": "2026-12-31"}},
        "dimensions": {
            "shops": {
                "source": "visits",
                "natural_key": "shop",
                "surrogate_key": "shop_key",
                "tracked": ["id"],
                "effective_column": "day",
            }
        },
        "facts": {
            "calls": {
                "source": "visits",
                "id_column": "id",
                "date_column": "day",
                "hash_columns": ["id"],
                "links": [{"name": "shop", "dimension": "shops", "column": "shop"}],
            }
        },
    }


def make_config_with(path, value):
    config = make_config()
    *parent_keys, key = path.split(".")
    section = reduce(getitem, parent_keys, config)
    if value is ABSENT:
        del section[key]
    else:
        section[key] = value
    return config


@pytest.mark.parametrize(
    ("suffix", "dump"), [("json", json.dumps), ("yaml", yaml.safe_dump)]
)
def test_loads_model_from_file_with_defaults(tmp_path, suffix, dump):
    path = tmp_path / f"model.{suffix}"
    path.write_text(dump(make_config()))
    model = load_model(path)
    assert model.calendars["days"].start == date(2026, 1, 1)
    assert model.facts["calls"].links[0].dimension is model.dimensions["shops"]
    assert model.datasets["visits"].error_table_name == "visits_error"


def test_substitutes_placeholders_and_rejects_unset_ones(tmp_path):
    path = tmp_path / "model.json"
    path.write_text(
        json.dumps(make_config_with("datasets.visits.drop_folder", "${LAKE}/$visits"))
    )
    assert (
        load_model(path, {"LAKE": r"c:\1"}).datasets["visits"].drop_folder
        == r"c:\1/$visits"
    )
    with pytest.raises(ConfigError, match="placeholders LAKE"):
        load_model(path)


@pytest.mark.parametrize("text", ["", "datasets: [", "datasets: [visits]"])
def test_rejects_malformed_yaml_model(tmp_path, text):
    path = tmp_path / "model.yml"
    path.write_text(text)
    with pytest.raises(ConfigError):
        load_model(path)


@pytest.mark.parametrize(
    ("path", "value", "complaint"),
    [
        ("cubes", {}, "unknown sections: cubes"),
        ("datasets.visits.schema", ABSENT, "datasets.visits: missing settings: schema"),
        ("datasets.visits.colums", [], "unknown settings: colums"),
        ("datasets.visits.bronze_mode", "merge", "unknown bronze_mode"),
        ("datasets.visits.keep_rejected", "yes", "wrong type"),
        ("datasets.visits.files", {"format": "xls"}, "unknown file format"),
        (
            "datasets.visits.columns",
            [{"name": "id", "transforms": ["title"]}],
            "unknown transform",
        ),
        (
            "datasets.visits.columns",
            [{"name": "id"}, {"name": "day", "rename": "ID"}],
            "repeated",
        ),
        (
            "datasets.visits.rules",
            [{"check": "not_null"}],
            r"rules\[0\]: .* needs 'column'",
        ),
        (
            "datasets.visits.rules",
            [{"check": "regex", "column": "id"}],
            "needs 'pattern'",
        ),
        (
            "datasets.visits.rules",
            [{"check": "allowed_values", "column": "id"}],
            "needs 'values'",
        ),
        (
            "datasets.visits.rules",
            [{"check": "duplicate_key"}],
            "needs 'column' or 'columns'",
        ),
        (
            "datasets.visits.rules",
            [{"check": "row_count", "severity": "high"}],
            "unknown severity",
        ),
        ("datasets.visits.masks", [{"column": "id"}], "missing settings: function"),
        ("datasets.visits.error_table", "visits", "repeated Silver tables"),
        (
            "datasets.visits.database",
            {"url": "jdbc:x"},
            "database: missing settings: split_col",
        ),
        ("datasets.visits.service", {"url": "https://example.com"}, "needs {page}"),
        (
            "datasets.two",
            {"schema": "a int", "drop_folder": "a", "service": SERVICE},
            "one source",
        ),
        (
            "monitoring",
            {"deadline": {"local_time": "six", "zone": "UTC"}},
            "not a time",
        ),
        (
            "monitoring",
            {"deadline": {"local_time": "06:00", "zone": "Moon"}},
            "unknown time zone",
        ),
        ("calendars.days.end", "2025-01-01", "ends before it starts"),
        ("calendars.days.end", "soon", "not a date"),
        ("dimensions.shops.tracked", [], "at least one tracked column"),
        ("dimensions.shops.tracked", "id", "expected a list"),
        ("dimensions.shops.unknown_key", 5, "below 1"),
        ("dimensions.shops.source", "nowhere", "undeclared dataset 'nowhere'"),
        ("facts.calls.hash_columns", [], "at least one hash column"),
        (
            "facts.calls.links",
            [{"name": "a", "dimension": "x", "column": "id"}],
            "undeclared",
        ),
        ("facts.calls.bridge", "shops", "repeated Gold tables"),
    ],
)
def test_invalid_config_error_identifies_setting(path, value, complaint):
    with pytest.raises(ConfigError, match=complaint):
        build_model(make_config_with(path, value))


def test_unknown_check_only_warns():
    model = build_model(make_config_with("facts.calls.rules", [{"check": "is_fresh"}]))
    assert model_warnings(model) == ["calls: unknown check 'is_fresh' will be skipped"]


def test_packaged_models_have_no_warnings():
    assert model_warnings(SALES_MODEL) == model_warnings(ORDERS_MODEL) == []


def test_selects_batches_by_range_or_name():
    assert [name for name in "ABCD" if name in Batches(after="A", through="C")] == [
        "B",
        "C",
    ]
    assert [name for name in "ABCD" if name in Batches.named("A", "D")] == ["A", "D"]
    assert "A" not in Batches.named()


def test_link_can_reference_external_dimension():
    columns = {
        "natural_key": "no",
        "surrogate_key": "sk",
        "valid_from": "a",
        "valid_to": "b",
    }
    config = make_config() | {
        "outside_dimensions": {"shops": {"table": "crm.shops", **columns}}
    }
    with pytest.raises(ConfigError, match="dimensions"):
        build_model(config)
    fact = build_model(config | {"dimensions": {}}).facts["calls"]
    assert (fact.links[0].dimension.table, fact.own_links) == ("crm.shops", ())
