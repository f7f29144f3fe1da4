"""How well sensors report: rejected lines and late arrivals by hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.arith import counted_if
from probeflow.functions.time import utc_date, utc_hour

LATE_MINUTES = 60


def sensor_health(parsed: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """``(sensor_id, arrival_date, arrival_hour, accepted_lines, rejected_lines,
    late_share)`` of parsed lines with their ``received_at``.

    The sensor is the text before the first tab, also of rejected lines, and
    empty without a tab.  A probe is late if it arrives more than
    ``late_minutes`` after its own time; the share is null without probes.
    """
    sensor = F.when(F.contains("value", F.lit("\t")), F.substring_index("value", "\t", 1)).otherwise(F.lit(""))
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    late = F.col("accepted") & (delay > late_minutes * 60_000_000)
    return (
        parsed.groupBy(
            sensor.alias("sensor_id"),
            utc_date("received_at").alias("arrival_date"),
            utc_hour("received_at").alias("arrival_hour"),
        )
        .agg(
            counted_if(F.col("accepted")).alias("accepted_lines"),
            counted_if(~F.col("accepted")).alias("rejected_lines"),
            counted_if(late).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.nullif("accepted_lines", F.lit(0)))
        .drop("late")
    )
