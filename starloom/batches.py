"""Selection of the batches that a job reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Batches:
    """A batch id filter: an explicit list, the range (`after`, `through`], or all batches.

    Batch ids are strings that sort chronologically.
    """

    ids: tuple[str, ...] | None = None
    after: str | None = None
    through: str | None = None

    @classmethod
    def named(cls, *ids: str) -> Batches:
        """Create a filter that matches only the given batch ids."""
        return cls(ids=ids)

    def __contains__(self, batch_id: str) -> bool:
        return (
            (self.ids is None or batch_id in self.ids)
            and (self.after is None or batch_id > self.after)
            and (self.through is None or batch_id <= self.through)
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the selected batches. The filter is pushed down to prune partitions."""
        if self.ids is not None:
            rows = rows.filter(F.col("batch_id").isin(list(self.ids)))
        if self.after is not None:
            rows = rows.filter(F.col("batch_id") > self.after)
        if self.through is not None:
            rows = rows.filter(F.col("batch_id") <= self.through)
        return rows


ALL_BATCHES = Batches()


def batch_sizes(rows: DataFrame) -> dict[str, int]:
    """Return the row count per batch, collecting one count per table partition to the driver."""
    return dict(rows.groupBy("batch_id").count().collect())
