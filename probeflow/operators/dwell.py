"""Classify visits by dwell time.

Dwell is the whole minutes from a visit's first to its last probe, truncated
(59 s -> 0, 60 s -> 1, 599 s -> 9).  A visit of at least ``footfall_minutes``
is footfall, of at least ``in_store_minutes`` an in-store visit; both
thresholds are inclusive and every in-store visit is also footfall.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.time import whole_minutes_between

FOOTFALL_MINUTES = 1
IN_STORE_MINUTES = 10


def classify_dwell(
    visits: DataFrame, footfall_minutes: int = FOOTFALL_MINUTES, in_store_minutes: int = IN_STORE_MINUTES
) -> DataFrame:
    """Visits with ``dwell_minutes``, ``is_footfall``, ``is_in_store`` and
    ``counted_minutes`` (the dwell of footfall visits, else 0)."""
    dwell = whole_minutes_between("first_ts", "last_ts")
    return (
        visits.withColumn("dwell_minutes", dwell.cast("long"))
        .withColumn("is_footfall", F.col("dwell_minutes") >= footfall_minutes)
        .withColumn("is_in_store", F.col("dwell_minutes") >= in_store_minutes)
        .withColumn(
            "counted_minutes",
            F.when(F.col("is_footfall"), F.col("dwell_minutes")).otherwise(F.lit(0).cast("long")),
        )
    )
