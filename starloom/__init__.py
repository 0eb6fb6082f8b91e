"""Starloom: dimensional warehouses on stock Apache Spark and Parquet."""

from starloom.batches import ALL_BATCHES, Batches
from starloom.config import build_model, load_model
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session

__all__ = [
    "ALL_BATCHES",
    "Batches",
    "Warehouse",
    "build_model",
    "build_session",
    "load_model",
]
