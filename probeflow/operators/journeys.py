"""Where visitors are at the same moment, where they go next, and whether they
come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probeflow.functions.arith import int_div
from probeflow.functions.time import epoch_seconds, utc_date
from probeflow.operators.visits import PAIR, counted_probes, with_visit_date

DAY_KEY = ["sensor_id", "visit_date"]


def peak_presence(classified: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, max_present, reached_at)`` of classified visits.

    An in-store visitor is present from the first to the last probe, both
    included.  Arrivals and departures are summed per moment, then followed
    within each minute; a day's minutes, at most 1,440 rows a sensor, carry the
    number present from one to the next.  So a busy sensor is spread over many
    tasks.  Days without in-store visits have 0 and no time.
    """
    change = "struct<at: timestamp, arrived: bigint, left: bigint>"
    stay = F.array(
        F.struct(F.col("first_ts").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("left")).cast(change),
        F.struct(F.col("last_ts").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("left")).cast(change),
    )
    # A short visit only makes sure that its sensor and date have a row.
    nobody = F.array(F.struct(F.lit(None).alias("at"), F.lit(0).alias("arrived"), F.lit(0).alias("left")).cast(change))
    minute = [*DAY_KEY, "minute"]
    moments = (
        classified.select(*DAY_KEY, F.inline(F.when(F.col("is_in_store"), stay).otherwise(nobody)))
        .withColumn("minute", int_div(epoch_seconds("at"), 60))
        .groupBy(*minute, "at")
        .agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
    )
    so_far = Window.partitionBy(*minute).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Who leaves at a moment is still present at it.
    present = F.sum(F.col("arrived") - F.col("left")).over(so_far) + F.col("left")
    minutes = (
        moments.withColumn("present", present)
        .groupBy(*minute)
        .agg(
            F.max("present").alias("most"),
            F.min_by("at", F.struct(-F.col("present"), "at")).alias("at"),
            F.sum(F.col("arrived") - F.col("left")).alias("change"),
        )
    )
    before = Window.partitionBy(*DAY_KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (
        minutes.withColumn("present", F.col("most") + F.coalesce(F.sum("change").over(before), F.lit(0)))
        .groupBy(*DAY_KEY)
        .agg(
            F.max("present").alias("max_present"),
            F.min_by("at", F.struct(-F.col("present"), "at")).alias("reached_at"),
        )
    )


def sensor_flows(probes: DataFrame) -> DataFrame:
    """``(from_sensor_id, to_sensor_id, moves, devices)``: how often devices go
    from one sensor to which next one on the same date.

    Device ids are compared in lower case, since sensors differ in how they
    write them.  A device stops at a sensor once a date, at its first probe
    there; stops at the same time follow the order of sensor ids.
    """
    stops = (
        with_visit_date(counted_probes(probes))
        .groupBy("visit_date", F.lower("device_id").alias("device_id"), "sensor_id")
        .agg(F.min("ts").alias("start"))
    )
    day = Window.partitionBy("visit_date", "device_id").orderBy("start", "sensor_id")
    return (
        stops.withColumn("to_sensor_id", F.lead("sensor_id").over(day))
        .where(F.col("to_sensor_id").isNotNull())
        .groupBy(F.col("sensor_id").alias("from_sensor_id"), "to_sensor_id", "device_id")
        .agg(F.count(F.lit(1)).alias("moves"))
        .groupBy("from_sensor_id", "to_sensor_id")
        .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("devices"))
    )


def visitor_retention(probes: DataFrame, history: DataFrame) -> DataFrame:
    """``(sensor_id, first_week, weeks_later, devices, cohort_size)``: of the
    devices first heard by a sensor in a week, how many it hears in later ones.

    Weeks start on Monday, UTC.  A pair's first time is the earlier of its stored
    and its first probe's; pairs stored without a time are left out.  Known
    devices that never come back count in their cohort's size.
    """
    monday = F.trunc(utc_date("ts"), "week")
    heard = counted_probes(probes).select(*PAIR, "ts", monday.alias("week"), F.lit(False).alias("unknown"))
    stored = history.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull()).select(
        *PAIR, F.col("first_seen").alias("ts"), F.lit(None).cast("date").alias("week"), F.col("first_seen").isNull().alias("unknown")
    )
    pairs = (
        heard.unionByName(stored)
        .groupBy(*PAIR)
        .agg(F.min("ts").alias("first"), F.bool_or("unknown").alias("unknown"), F.collect_set("week").alias("weeks"))
        .where(~F.col("unknown"))
    )
    # The null week stands for the pair itself, so one count gives the cohorts too.
    cohort = Window.partitionBy("sensor_id", "first_week")
    return (
        pairs.select(
            "sensor_id",
            F.trunc(utc_date("first"), "week").alias("first_week"),
            F.explode(F.concat("weeks", F.array(F.lit(None).cast("date")))).alias("week"),
        )
        .groupBy("sensor_id", "first_week", "week")
        .agg(F.count(F.lit(1)).alias("devices"))
        .withColumn("cohort_size", F.max(F.when(F.col("week").isNull(), F.col("devices"))).over(cohort))
        .where(F.col("week").isNotNull())
        .select(
            "sensor_id",
            "first_week",
            int_div(F.date_diff("week", "first_week"), 7).cast("int").alias("weeks_later"),
            "devices",
            "cohort_size",
        )
    )
