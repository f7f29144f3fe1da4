"""Device history: which (sensor, device) pairs are known and since when.

Newness is per sensor.  A pair's *first date* is the UTC date of the earlier of
its stored ``first_seen`` and its first probe; a stored pair whose time is
unknown (null ``first_seen``) counts as seen before every probe and is never
new.  A visit is new when its date is the pair's first date, which gives the
same answer however often the job is retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.time import utc_date
from probeflow.operators.visits import PAIR, VISIT_KEY, counted_probes


def known_pairs(history: DataFrame) -> DataFrame:
    """One row per stored pair with both ids present: ``first_seen`` is its
    earliest non-null time (null if none), ``first_seen_unknown`` whether any of
    its rows lacks a time."""
    return (
        history.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.bool_or(F.col("first_seen").isNull()).alias("first_seen_unknown"),
        )
    )


def history_scan(history: DataFrame) -> DataFrame:
    """``(sensor_id, device_id, first_seen)`` per distinct stored pair."""
    return known_pairs(history).select(*PAIR, "first_seen")


def pair_first_dates(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair of the visits: ``in_history``, the first probe time and the
    pair's ``first_date`` over history and probes together (null when the
    stored time is unknown, so the pair is never new)."""
    probe_pairs = visits.groupBy(*PAIR).agg(F.min("first_ts").alias("first_probe_ts"))
    joined = probe_pairs.join(pairs.withColumn("_known", F.lit(True)), PAIR, "left")
    first_ts = F.when(F.coalesce(F.col("first_seen_unknown"), F.lit(False)), F.lit(None)).otherwise(
        F.least(F.col("first_probe_ts"), F.col("first_seen"))
    )
    return joined.select(
        *PAIR,
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_history"),
        "first_probe_ts",
        utc_date(first_ts).alias("first_date"),
    )


def flag_visits(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Visits with ``in_history`` and ``is_new``."""
    info = pair_first_dates(visits, pairs)
    return visits.join(info, PAIR, "inner").withColumn(
        "is_new", F.coalesce(F.col("visit_date") == F.col("first_date"), F.lit(False))
    )


def flag_new_devices(visits: DataFrame, history: DataFrame) -> DataFrame:
    """``(sensor_id, visit_date, device_id, in_history, is_new)`` per visit."""
    return flag_visits(visits, known_pairs(history)).select(*VISIT_KEY, "in_history", "is_new")


def new_device_visits(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Only the visits that are a device's first at a sensor, with ``first_ts``."""
    return (
        flag_visits(visits, known_pairs(history))
        .where(F.col("is_new"))
        .select(*VISIT_KEY, "first_ts")
    )


def pairs_to_append(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs of counted probes absent from the history, with their first probe
    time as ``first_seen``.  A stored pair with an unknown time is known."""
    stored = history.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull()).select(*PAIR)
    return (
        counted_probes(probes)
        .groupBy(*PAIR)
        .agg(F.min("ts").alias("first_seen"))
        .join(stored, PAIR, "left_anti")
    )


def sightings_to_append(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of the visits that are new, or heard earlier than stored:
    ``(sensor_id, device_id, first_seen, stored_first_seen)``."""
    seen = visits.groupBy(*PAIR).agg(F.min("first_ts").alias("first_probe_ts"))
    joined = seen.join(pairs.withColumn("_known", F.lit(True)), PAIR, "left")
    earlier = ~F.col("first_seen_unknown") & (F.col("first_probe_ts") < F.col("first_seen"))
    return joined.where(F.col("_known").isNull() | earlier).select(
        *PAIR, F.col("first_probe_ts").alias("first_seen"), F.col("first_seen").alias("stored_first_seen")
    )


def refreshed_history(probes: DataFrame, history: DataFrame) -> DataFrame:
    """The history after a run: every stored pair kept, new pairs added, first
    sightings moved earlier where probes precede them; unknown times stay
    unknown.  Idempotent: refreshing twice with the same probes changes nothing."""
    stored = known_pairs(history)
    seen = counted_probes(probes).groupBy(*PAIR).agg(F.min("ts").alias("first_probe_ts"))
    merged = stored.join(seen, PAIR, "full_outer")
    first_seen = F.when(F.coalesce(F.col("first_seen_unknown"), F.lit(False)), F.lit(None).cast("timestamp")).otherwise(
        F.least(F.col("first_seen"), F.col("first_probe_ts"))
    )
    return merged.select(*PAIR, first_seen.alias("first_seen"))


def first_seen_corrections(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Stored pairs whose first probe precedes their stored ``first_seen``:
    ``(sensor_id, device_id, stored_first_seen, corrected_first_seen)``."""
    stored = (
        history.where(
            F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull() & F.col("first_seen").isNotNull()
        )
        .groupBy(*PAIR)
        .agg(F.min("first_seen").alias("stored_first_seen"))
    )
    seen = counted_probes(probes).groupBy(*PAIR).agg(F.min("ts").alias("corrected_first_seen"))
    return (
        stored.join(seen, PAIR, "inner")
        .where(F.col("corrected_first_seen") < F.col("stored_first_seen"))
        .select(*PAIR, "stored_first_seen", "corrected_first_seen")
    )
