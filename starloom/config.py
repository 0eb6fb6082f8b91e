"""Loads a warehouse model from a TOML, JSON or YAML document.

The document has the sections ``datasets``, ``calendars``, ``dimensions`` and ``facts``. Each
maps table names to the fields of the matching class in `starloom.specs`. A fact's links reference
dimensions by name, including the externally maintained ``outside_dimensions``.
The ``monitoring`` section configures alerts.
See `starloom/models/sales.toml` for a complete example.

Strings may contain placeholders such as ``${LAKE}``, so that one model works in every environment
and contains no secrets.
"""

from __future__ import annotations

import json
import re
import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, fields, is_dataclass
from datetime import date, time
from pathlib import Path
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from starloom.specs import (
    CHECK_SETTINGS,
    Calendar,
    ConfigError,
    Dataset,
    Dimension,
    Fact,
    Model,
    Monitoring,
    OutsideDimension,
    require,
    require_distinct,
)

_SECTIONS = {
    "datasets": Dataset,
    "calendars": Calendar,
    "dimensions": Dimension,
    "outside_dimensions": OutsideDimension,
    "facts": Fact,
}
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def load_model(path: str | Path, variables: Mapping[str, str] | None = None) -> Model:
    """Load and validate a model file, substituting `variables` for its placeholders."""
    path = Path(path)
    parsers = {".json": json.loads, ".yaml": _parse_yaml, ".yml": _parse_yaml}
    try:
        document = parsers.get(path.suffix, tomllib.loads)(
            path.read_text(encoding="utf-8")
        )
    except (ImportError, OSError, ValueError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    require(isinstance(document, Mapping), f"{path}: expected a table of sections")
    return build_model(_substitute_variables(document, variables or {}))


def _parse_yaml(text: str) -> Any:
    """Parse YAML text. PyYAML is an optional dependency, so it is imported lazily."""
    import yaml

    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, Mapping):
        return {
            name: _substitute_variables(item, variables) for name, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    missing = [name for name in _PLACEHOLDER.findall(value) if name not in variables]
    require(not missing, f"no value for the placeholders {', '.join(missing)}")
    return _PLACEHOLDER.sub(lambda placeholder: variables[placeholder[1]], value)


def build_model(document: Mapping[str, Any]) -> Model:
    """Build a model from a parsed document. A `ConfigError` reports the invalid setting's path."""
    unknown = sorted(set(document) - {*_SECTIONS, "monitoring"})
    require(not unknown, f"unknown sections: {', '.join(unknown)}")
    specs: dict[str, dict] = {section: {} for section in _SECTIONS}
    for section, spec_class in _SECTIONS.items():
        tables = document.get(section, {})
        require(isinstance(tables, Mapping), f"{section}: expected tables by name")
        for name, settings in tables.items():
            key_path = f"{section}.{name}"
            require(
                isinstance(settings, Mapping),
                f"{key_path}: expected a table of settings",
            )
            named_settings = {**settings, "name": name}
            dimensions = specs["dimensions"] | specs["outside_dimensions"]
            specs[section][name] = _parse_declaration(
                spec_class, named_settings, key_path, dimensions
            )
    require_distinct(
        [*specs["dimensions"], *specs.pop("outside_dimensions")], "dimensions"
    )
    monitoring = _parse_declaration(
        Monitoring, document.get("monitoring", {}), "monitoring", {}
    )
    return Model(**specs, monitoring=monitoring)


def model_warnings(model: Model) -> list[str]:
    """Return warnings for rules that are accepted but will never run, most likely by mistake."""
    gold_tables = {**model.calendars, **model.dimensions, **model.facts}
    warnings = []
    for table in (*model.datasets.values(), *gold_tables.values()):
        for rule in table.rules:
            if rule.check not in CHECK_SETTINGS:
                warnings.append(
                    f"{table.name}: unknown check '{rule.check}' will be skipped"
                )
            elif rule.ref_table and rule.ref_table not in {
                *gold_tables,
                *model.datasets,
            }:
                warnings.append(
                    f"{table.name}: {rule.name} names no table of the model"
                )
    return warnings


def _parse_declaration(
    spec_class: type, settings: Any, key_path: str, dimensions: Mapping[str, Dimension]
) -> Any:
    require(isinstance(settings, Mapping), f"{key_path}: expected a table of settings")
    field_types = get_type_hints(spec_class)
    required = {
        f.name
        for f in fields(spec_class)
        if f.default is MISSING and f.default_factory is MISSING
    }
    unknown = sorted(set(settings) - set(field_types))
    missing = sorted(required - set(settings))
    require(not unknown, f"{key_path}: unknown settings: {', '.join(unknown)}")
    require(not missing, f"{key_path}: missing settings: {', '.join(missing)}")
    values = {
        name: _convert_setting(
            field_types[name], value, f"{key_path}.{name}", dimensions
        )
        for name, value in settings.items()
    }
    try:
        return spec_class(**values)
    except ConfigError as error:
        raise ConfigError(f"{key_path}: {error}") from None


def _convert_setting(
    field_type: Any, value: Any, key_path: str, dimensions: Mapping[str, Dimension]
) -> Any:
    """Convert a setting to its field's declared type."""
    if NoneType in get_args(field_type):
        return (
            None
            if value is None
            else _convert_setting(get_args(field_type)[0], value, key_path, dimensions)
        )
    if Dimension in get_args(field_type):
        require(str(value) in dimensions, f"{key_path}: undeclared dimension '{value}'")
        return dimensions[value]
    if is_dataclass(field_type):
        return _parse_declaration(field_type, value, key_path, dimensions)
    if tuple in (field_type, get_origin(field_type)):
        require(isinstance(value, list | tuple), f"{key_path}: expected a list")
        item_type = next(iter(get_args(field_type)), object)
        return tuple(
            _convert_setting(item_type, item, f"{key_path}[{index}]", dimensions)
            for index, item in enumerate(value)
        )
    if field_type in (date, time) and isinstance(value, str):
        try:
            return field_type.fromisoformat(value)
        except ValueError:
            raise ConfigError(
                f"{key_path}: '{value}' is not a {field_type.__name__}"
            ) from None
    expected_type = Mapping if get_origin(field_type) is Mapping else field_type
    require(
        isinstance(value, expected_type), f"{key_path}: {value!r} has the wrong type"
    )
    return value
