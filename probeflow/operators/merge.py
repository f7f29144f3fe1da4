"""Combining freshly computed report rows with a stored report table.

* :func:`high_water_merge` -- each measure keeps the larger of stored and
  incoming, independently, as the original report writes did.  Idempotent,
  commutative across batches, never decreases a stored value.
* :func:`upsert` -- incoming rows replace stored rows of the same key whole;
  other stored rows are kept.  Idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_merge(stored: DataFrame, incoming: DataFrame, keys, measures) -> DataFrame:
    cols = [*keys, *measures]
    return (
        stored.select(*cols)
        .unionByName(incoming.select(*cols))
        .groupBy(*keys)
        .agg(*[F.max(m).alias(m) for m in measures])
    )


def upsert(stored: DataFrame, incoming: DataFrame, keys, measures) -> DataFrame:
    cols = [*keys, *measures]
    kept = stored.select(*cols).join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*cols))


def audit(stored: DataFrame, computed: DataFrame, keys, measures, date_col: str = "visit_date") -> DataFrame:
    """Key-by-key comparison of a stored table with a recomputation, restricted
    to the dates the recomputation covers.  ``matches`` is true only when both
    sides exist and every measure agrees."""
    dates = computed.select(date_col).distinct()
    s = stored.join(dates, [date_col], "left_semi").select(
        *keys, *[F.col(m).alias(f"stored_{m}") for m in measures], F.lit(True).alias("_s")
    )
    c = computed.select(*keys, *[F.col(m).alias(f"computed_{m}") for m in measures], F.lit(True).alias("_c"))
    j = s.join(c, list(keys), "full_outer")
    same = F.lit(True)
    for m in measures:
        same = same & (F.col(f"stored_{m}") == F.col(f"computed_{m}"))
    matches = F.coalesce(F.col("_s") & F.col("_c") & same, F.lit(False))
    ordered = [x for m in measures for x in (f"stored_{m}", f"computed_{m}")]
    return j.select(*keys, *ordered, matches.alias("matches"))


def changed_values(stored: DataFrame, corrected: DataFrame, keys: list[str], measures: list[str], report: str) -> DataFrame:
    """``(report, sensor_id, period_start, measure, stored, corrected)`` for each
    value that differs between two versions of a report; a missing row has nulls."""
    both = stored.alias("s").join(corrected.alias("c"), keys, "full_outer")
    hours = F.col("visit_hour") if "visit_hour" in keys else F.lit(0)
    values = [F.struct(F.lit(m).alias("measure"), F.col(f"s.{m}").alias("stored"), F.col(f"c.{m}").alias("corrected")) for m in measures]
    return (
        both.select(
            F.lit(report).alias("report"),
            "sensor_id",
            F.timestamp_seconds(F.unix_date("visit_date").cast("long") * 86400 + hours * 3600).alias("period_start"),
            F.inline(F.array(*values)),
        )
        .where(~F.col("stored").eqNullSafe(F.col("corrected")))
    )
