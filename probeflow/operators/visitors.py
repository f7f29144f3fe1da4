"""Who the visitors are: distinct ones over longer periods, and those who work there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.operators.visits import PAIR, VISIT_KEY, counted_probes, with_visit_date

PERIODS = ("day", "week", "month")


def visitor_reach(probes: DataFrame) -> DataFrame:
    """``(period, period_start, sensor_id, devices, visit_days)``: distinct devices
    and distinct pairs of device and date, per sensor and, with an empty
    ``sensor_id``, for all sensors together.

    Device ids are compared without case.  Repeated probes are reduced to one
    row per sensor, date and device first.  Each device's days are then counted
    before devices are, so that no task holds all devices of a busy sensor.
    """
    seen = with_visit_date(counted_probes(probes)).select("sensor_id", "visit_date", F.lower("device_id").alias("device_id")).distinct()
    scopes = F.explode(F.array("sensor_id", F.lit(""))).alias("sensor_id")
    days = seen.select(scopes, "visit_date", "device_id").distinct()
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("visit_date", p).alias("period_start")) for p in PERIODS[1:]]
    starts.insert(0, F.struct(F.lit("day").alias("period"), F.col("visit_date").alias("period_start")))
    each = days.select(F.inline(F.array(*starts)), "sensor_id", "device_id")
    devices = each.groupBy("period", "period_start", "sensor_id", "device_id").agg(F.count(F.lit(1)).alias("days"))
    return devices.groupBy("period", "period_start", "sensor_id").agg(F.count(F.lit(1)).alias("devices"), F.sum("days").alias("visit_days"))


def staff_devices(hourly_visits: DataFrame, hours: int = 4, days: int = 3) -> DataFrame:
    """``(sensor_id, device_id, long_days, probe_count, last_ts)`` of the devices
    that a sensor heard in at least ``hours`` clock hours on at least ``days`` dates."""
    daily = hourly_visits.groupBy(*VISIT_KEY).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("probe_count").alias("probe_count"), F.max("last_ts").alias("last_ts")
    )
    pairs = daily.groupBy(*PAIR).agg(
        F.count_if(F.col("hours") >= hours).alias("long_days"), F.sum("probe_count").alias("probe_count"), F.max("last_ts").alias("last_ts")
    )
    return pairs.where(F.col("long_days") >= days)
