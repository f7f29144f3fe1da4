"""The device history: a stored base that is only read, and the pairs that jobs have added.

Each input adds its pairs once, however often it is taken in (see
:mod:`probeflow.sinks.growing`).  A history folder may outlive any number of jobs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from probeflow import schemas
from probeflow.sinks.growing import GrowingTable


def safe_tag(tag: str) -> str:
    """``tag`` with characters unsafe in a folder name replaced."""
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in str(tag))


def input_tag(name: str, path: str) -> str:
    """The tag of what is read from ``path``: the same on every run, and another
    one for any other input."""
    return f"{safe_tag(name)}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


class DeviceHistoryStore:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.base = base
        self.added = GrowingTable(spark, root.rstrip("/") + "/added", schemas.DEVICE_HISTORY, ["sensor_id", "device_id"], {"first_seen": "min"})

    def appended(self, without: tuple[str, int] | None = None, only: DataFrame | None = None) -> DataFrame:
        """The pairs added by jobs, each with its earliest time."""
        return self.added.read(without, only)

    def read(self, without: tuple[str, int] | None = None, only: DataFrame | None = None) -> DataFrame:
        """``(sensor_id, device_id, first_seen)`` of base and added rows, on request without
        those of one input, or only of the pairs in ``only``."""
        added = self.appended(without, only)
        if self.base is None:
            return added
        base = self.base.select(added.columns)
        return (base if only is None else base.join(only, only.columns, "left_semi")).unionByName(added)

    def append(self, rows: DataFrame, tag: str, epoch: int = 0) -> DataFrame:
        """Store what the input ``(tag, epoch)`` adds, and give it as stored.  If it is there
        already, nothing changes.  ``rows`` must not be computed from it (see :meth:`read`)."""
        self.added.merge(tag, before=epoch)
        return self.added.add(rows, tag, epoch)
