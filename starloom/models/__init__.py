"""Built-in models: a sales warehouse, and a second star schema defined purely in configuration."""

from __future__ import annotations

import tomllib
from importlib.resources import files

from starloom.config import build_model
from starloom.specs import Model


def _load_packaged_model(filename: str) -> Model:
    return build_model(
        tomllib.loads(files(__name__).joinpath(filename).read_text(encoding="utf-8"))
    )


SALES_MODEL = _load_packaged_model("sales.toml")
ORDERS_MODEL = _load_packaged_model("orders.toml")
