"""Append-only log tables, partitioned by date."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import empty_frame, records_frame
from starloom.storage.tables import Table


class LogTable:
    """A table partitioned by `log_date` and `append_id`.

    Each append writes to its own partition, so any number of jobs can log concurrently.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: str):
        self.schema = schema
        self.table = Table(spark, name, path, ("log_date", "append_id"))

    def create(self) -> None:
        """Create the log table if it does not exist."""
        self.table.create(
            StructType.fromDDL(f"{self.schema}, log_date date, append_id string")
        )

    def append(self, rows: DataFrame, log_date: date) -> None:
        """Append `rows` for `log_date`, filling missing columns with null."""
        self.create()
        partition_values = {
            "log_date": F.lit(log_date),
            "append_id": F.lit(uuid.uuid4().hex),
        }
        log_df = rows.to(StructType.fromDDL(self.schema)).withColumns(partition_values)
        self.table.publish(self.table.stage(log_df, rebalance=False))

    def append_records(self, records: Sequence[Mapping], log_date: date) -> None:
        """Append a small batch of in-memory records for `log_date` as a single file."""
        if records:
            self.append(
                records_frame(self.table.spark, records, self.schema).coalesce(1),
                log_date,
            )

    def read(self) -> DataFrame:
        """Return all rows, including `log_date`. Filter on that column for partition pruning."""
        if not self.table.exists():
            return empty_frame(self.table.spark, f"{self.schema}, log_date date")
        return self.table.read().drop("append_id")
