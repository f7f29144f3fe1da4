"""Visits: all probes of one device at one sensor on one UTC date (or hour).

A visit has no inactivity gap; midnight (or the top of the hour) ends it.
The aggregation is partial-plus-final, so a device that probes very often
costs one row per map task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.time import utc_date, utc_hour

VISIT_KEY = ["sensor_id", "visit_date", "device_id"]
HOURLY_VISIT_KEY = ["sensor_id", "visit_date", "visit_hour", "device_id"]
PAIR = ["sensor_id", "device_id"]


def counted_probes(probes: DataFrame) -> DataFrame:
    """Probes that count: a time and non-empty sensor and device ids."""
    return probes.where(
        F.col("ts").isNotNull()
        & (F.length("sensor_id") > 0)
        & (F.length("device_id") > 0)
    )


def with_visit_date(probes: DataFrame) -> DataFrame:
    return probes.withColumn("visit_date", utc_date("ts"))


def with_visit_hour(probes: DataFrame) -> DataFrame:
    return probes.withColumn("visit_date", utc_date("ts")).withColumn("visit_hour", utc_hour("ts"))


def _visit_measures():
    return [
        F.count(F.lit(1)).alias("probe_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def daily_visits(probes: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, device_id, probe_count, first_ts, last_ts)``
    by event time, independent of row order and input split."""
    return (
        with_visit_date(counted_probes(probes))
        .groupBy(*VISIT_KEY)
        .agg(*_visit_measures())
    )


def hourly_visits(probes: DataFrame) -> DataFrame:
    """As :func:`daily_visits` per UTC clock hour."""
    return (
        with_visit_hour(counted_probes(probes))
        .groupBy(*HOURLY_VISIT_KEY)
        .agg(*_visit_measures())
    )


def joined_hours(hourly: DataFrame) -> DataFrame:
    """The daily visits that hourly ones are parts of."""
    return hourly.groupBy(*VISIT_KEY).agg(
        F.sum("probe_count").alias("probe_count"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def first_sightings(probes: DataFrame) -> DataFrame:
    """Per (sensor, device) pair of counted probes, the first probe time and its
    UTC date."""
    return (
        counted_probes(probes)
        .groupBy(*PAIR)
        .agg(F.min("ts").alias("first_ts"))
        .withColumn("first_date", utc_date("first_ts"))
    )
