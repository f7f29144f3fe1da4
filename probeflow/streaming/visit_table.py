"""The stored visit table a stream keeps current.

Rows arriving from the stateful aggregation in update mode carry cumulative
values for their visit, so merging is a replacement by key within the touched
dates and buckets of devices.  A replayed micro-batch brings the same
cumulative rows and leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow import schemas
from probeflow.operators.merge import upsert
from probeflow.sinks.snapshots import SnapshotTable

DAILY_KEY = ["sensor_id", "visit_date", "device_id"]
HOURLY_KEY = ["sensor_id", "visit_date", "visit_hour", "device_id"]
MEASURES = ["probe_count", "first_ts", "last_ts"]


class VisitTable:
    def __init__(self, spark: SparkSession, path: str, hourly: bool = False, buckets: int = 1):
        self.keys = HOURLY_KEY if hourly else DAILY_KEY
        self.table = SnapshotTable(
            spark, path, schemas.HOURLY_VISITS if hourly else schemas.VISITS, bucket_by="device_id", buckets=buckets
        )

    def create(self) -> "VisitTable":
        """Open the stored table, or start an empty one."""
        self.table.create()
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, changed: DataFrame) -> DataFrame:
        """Replace the stored rows of the changed visits; returns the touched dates."""
        self.table.update(changed, lambda stored, new: upsert(stored, new, self.keys, MEASURES))
        return changed.select("visit_date").distinct()
