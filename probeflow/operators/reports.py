"""Rollups of visits into the per-sensor report tables.

Every report is one hash aggregation over the visit table, keyed by sensor and
date (and hour); distinct devices are counted by counting visits, which are
already one row per device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.arith import counted_if, safe_div

DAY_KEY = ["sensor_id", "visit_date"]
HOUR_KEY = ["sensor_id", "visit_date", "visit_hour"]


def _traffic_measures():
    return [
        F.sum("probe_count").cast("long").alias("probe_count"),
        F.count(F.lit(1)).alias("unique_devices"),
    ]


def daily_traffic(visits: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, probe_count, unique_devices)`` from daily visits."""
    return visits.groupBy(*DAY_KEY).agg(*_traffic_measures())


def hourly_traffic(hourly_visits: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, visit_hour, probe_count, unique_devices)``."""
    return hourly_visits.groupBy(*HOUR_KEY).agg(*_traffic_measures())


def _dwell_measures():
    return [
        counted_if(F.col("is_footfall")).alias("footfall"),
        counted_if(F.col("is_in_store")).alias("in_store"),
        F.sum("counted_minutes").cast("long").alias("_minutes"),
    ]


def _finish_dwell(df: DataFrame, keep=()) -> DataFrame:
    return df.select(
        *DAY_KEY,
        *keep,
        "footfall",
        "in_store",
        safe_div(F.col("_minutes"), F.col("footfall")).alias("avg_dwell_minutes"),
    )


def hourly_dwell(classified: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, visit_hour, footfall, in_store)`` from classified hourly visits."""
    return classified.groupBy(*HOUR_KEY).agg(*_dwell_measures()[:2])


def dwell_distribution(classified: DataFrame) -> DataFrame:
    """Visits per sensor and date that stay 0, 1 to 9, 10 to 29, and 30 or more minutes."""
    stay = F.col("dwell_minutes")
    return classified.groupBy(*DAY_KEY).agg(
        counted_if(stay < 1).alias("minutes_0"),
        counted_if(stay.between(1, 9)).alias("minutes_1_9"),
        counted_if(stay.between(10, 29)).alias("minutes_10_29"),
        counted_if(stay >= 30).alias("minutes_30_up"),
    )


def daily_dwell(classified: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, footfall, in_store, avg_dwell_minutes)``.

    The average is the footfall minutes integer-divided by footfall, 0 without
    footfall; a sensor-date of short visits still gets a row of zeros.
    """
    return _finish_dwell(classified.groupBy(*DAY_KEY).agg(*_dwell_measures()))


def new_returning(flagged: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, new_devices, returning_devices)`` from visits
    flagged ``is_new``."""
    return flagged.groupBy(*DAY_KEY).agg(
        counted_if(F.col("is_new")).alias("new_devices"),
        counted_if(~F.col("is_new")).alias("returning_devices"),
    )


def sensor_day_summary(classified_flagged: DataFrame) -> DataFrame:
    """All daily measures in one aggregation over visits that carry both the
    dwell classification and the ``is_new`` flag."""
    agg = classified_flagged.groupBy(*DAY_KEY).agg(
        *_traffic_measures(),
        *_dwell_measures(),
        counted_if(F.col("is_new")).alias("new_devices"),
        counted_if(~F.col("is_new")).alias("returning_devices"),
    )
    return agg.select(
        *DAY_KEY,
        "probe_count",
        "unique_devices",
        "footfall",
        "in_store",
        safe_div(F.col("_minutes"), F.col("footfall")).alias("avg_dwell_minutes"),
        "new_devices",
        "returning_devices",
    )
