"""Adapter that reads a generic event log as probes.

Each event becomes one probe: the event type plays the sensor, the user the
device, and the event time (a wall-clock value) is read as UTC and truncated
to the second.  The event id gives the arrival order and the clock hour of the
month (``day * 24 + hour``) the arrival batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow import schemas
from probeflow.functions.time import utc_timestamp_from_local


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EVENTS).parquet(path)


def probes_from_events(events: DataFrame) -> DataFrame:
    """Probes ``(seq, batch_id, sensor_id, ts, device_id, rssi)`` of an event log.

    Events with a null type, user or time are dropped.  ``rssi`` is a
    placeholder derived from the event value; no report reads it.
    """
    ts = utc_timestamp_from_local("ts")
    return events.where(
        F.col("event_type").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select(
        F.col("event_id").alias("seq"),
        (F.dayofmonth("ts") * 24 + F.hour("ts")).cast("long").alias("batch_id"),
        F.col("event_type").alias("sensor_id"),
        ts.alias("ts"),
        F.col("user_id").cast("string").alias("device_id"),
        (-(F.lit(30) + F.floor("value") % 70)).cast("int").alias("rssi"),
    )
