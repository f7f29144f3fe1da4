"""A report table that is updated by key, a few dates at a time.

Updates combine the incoming rows with the stored rows of their dates (upsert
or high-water merge) and put the result in place in one step; every other date
stays as it is.  Both updates are idempotent, so a retried batch leaves the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow import schemas
from probeflow.operators import merge
from probeflow.sinks.snapshots import SnapshotTable


class ReportTable:
    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.schema, self.keys, self.measures = schemas.REPORTS[kind]
        self.table = SnapshotTable(spark, path, self.schema)

    def create(self, rows: DataFrame | None = None) -> "ReportTable":
        """Open the stored table, or start it, empty or holding ``rows``."""
        self.table.create(rows)
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, incoming: DataFrame) -> None:
        """Incoming rows replace stored rows of the same key whole."""
        self.table.update(incoming, lambda stored, new: merge.upsert(stored, new, self.keys, self.measures))

    def high_water_merge(self, incoming: DataFrame) -> None:
        """Each measure keeps the larger of stored and incoming."""
        self.table.update(incoming, lambda stored, new: merge.high_water_merge(stored, new, self.keys, self.measures))

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace the dates in ``rows`` by exactly ``rows``."""
        self.table.replace(rows)
