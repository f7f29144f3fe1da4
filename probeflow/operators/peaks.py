"""Reports as the original streaming jobs actually stored them.

Those jobs kept per-visit state in *arrival* order and emitted one state row
per incoming probe; each 30-second batch summed its own rows, and the report
table kept the largest value any batch wrote.  These operators reproduce that
arithmetic deterministically from explicit ``seq`` (arrival order) and
``batch_id`` columns:

* the running state of a probe: how many probes of its visit arrived up to it,
  the time of the visit's first-arrived probe, its own time, and a new flag
  that sticks once the pair's inserting probe has arrived;
* per-batch values, and per-key maxima of each column taken separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probeflow.functions.arith import counted_if, safe_div
from probeflow.functions.time import utc_date, whole_minutes_between
from probeflow.operators.visits import HOURLY_VISIT_KEY, PAIR, VISIT_KEY, with_visit_date, with_visit_hour

ARRIVAL = ["seq", "ts"]


def _arrival_key():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def inserting_probes(probes: DataFrame, history: DataFrame | None) -> DataFrame:
    """Per pair absent from the history, its first-arrived probe over all dates:
    ``(sensor_id, device_id, _ins)`` with ``_ins = struct(seq, ts)``."""
    first = probes.groupBy(*PAIR).agg(F.min(_arrival_key()).alias("_ins"))
    if history is None:
        return first
    stored = history.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull()).select(*PAIR)
    return first.join(stored, PAIR, "left_anti")


#: A visit's probes are numbered apart in each stretch of so many arrival numbers.
STRETCH = 1 << 16


def _with_stretch(probes: DataFrame) -> DataFrame:
    return probes.withColumn("_stretch", F.coalesce(F.floor(F.col("seq") / STRETCH), F.lit(-1)))


def _stretches(probes: DataFrame, key: list[str]) -> DataFrame:
    """Per visit and stretch: its first-arrived probe and the number of probes in earlier
    stretches.  A visit has few of them, however many probes it has."""
    earlier = Window.partitionBy(*key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counted = probes.groupBy(*key, "_stretch").agg(F.count(F.lit(1)).alias("_n"), F.min(_arrival_key()).alias("_first"))
    return counted.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")


def _running_count(key: list[str]):
    arrived = Window.partitionBy(*key, "_stretch").orderBy(*ARRIVAL)
    return (F.col("_earlier") + F.count(F.lit(1)).over(arrived)).alias("running_count")


def running_visit_state(probes: DataFrame, history: DataFrame | None = None, with_new_flag: bool = True) -> DataFrame:
    """One row per probe: ``seq, batch_id, sensor_id, visit_date, device_id,
    running_count, first_ts, last_ts, is_new``.

    ``running_count`` counts the visit's probes arrived up to this one,
    ``first_ts`` is the time of the visit's first-arrived probe and ``last_ts``
    the probe's own time, which may precede ``first_ts``.  ``is_new`` is true
    from the pair's inserting probe on, for the rest of that visit; without a
    history every pair's first-arrived probe inserts it.

    What a probe needs to know of the others of its visit and pair comes from
    one row per visit and stretch of the feed, so a device that is always
    there is shared out over many tasks.
    """
    p = _with_stretch(with_visit_date(probes))
    stretches = _stretches(p, VISIT_KEY).withColumn("first_ts", F.min("_first").over(Window.partitionBy(*VISIT_KEY))["ts"])
    is_new = F.lit(None).cast("boolean")
    if with_new_flag:
        # The inserting probe is the pair's first, so the whole visit that it belongs to is new.
        stretches = stretches.withColumn("_ins", F.min("_first").over(Window.partitionBy(*PAIR)))
        is_new = F.col("visit_date") == utc_date(F.col("_ins.ts"))
        if history is not None:
            known = history.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull()).select(*PAIR).distinct()
            stretches = stretches.join(known.withColumn("_stored", F.lit(True)), PAIR, "left")
            is_new = F.col("_stored").isNull() & is_new
    told = stretches.select(*VISIT_KEY, "_stretch", "_earlier", "first_ts", is_new.alias("is_new"))
    return p.join(told, [*VISIT_KEY, "_stretch"]).select(
        "seq", "batch_id", *VISIT_KEY, _running_count(VISIT_KEY), "first_ts", F.col("ts").alias("last_ts"), "is_new"
    )


def running_hourly_counts(probes: DataFrame) -> DataFrame:
    """Per probe, the running count of its hourly visit in arrival order."""
    p = _with_stretch(with_visit_hour(probes))
    told = _stretches(p, HOURLY_VISIT_KEY).drop("_first")
    return p.join(told, [*HOURLY_VISIT_KEY, "_stretch"]).select("batch_id", *HOURLY_VISIT_KEY, _running_count(HOURLY_VISIT_KEY))


def _peak(per_batch: DataFrame, keys, measures) -> DataFrame:
    return per_batch.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def batch_traffic_rows(state: DataFrame, keys=("sensor_id", "visit_date")) -> DataFrame:
    """Per key and batch: the sum of running counts and the number of probes."""
    return state.groupBy(*keys, "batch_id").agg(
        F.sum("running_count").cast("long").alias("probe_count"),
        F.count(F.lit(1)).alias("unique_devices"),
    )


def peak_daily_traffic(state: DataFrame) -> DataFrame:
    keys = ["sensor_id", "visit_date"]
    return _peak(batch_traffic_rows(state, keys), keys, ["probe_count", "unique_devices"])


def peak_hourly_traffic(hourly_counts: DataFrame) -> DataFrame:
    keys = ["sensor_id", "visit_date", "visit_hour"]
    return _peak(batch_traffic_rows(hourly_counts, keys), keys, ["probe_count", "unique_devices"])


def batch_dwell_rows(state: DataFrame, footfall_minutes: int = 1, in_store_minutes: int = 10) -> DataFrame:
    """Per sensor-date and batch: probes at least 1 and 10 minutes after their
    visit's first-arrived probe, and the truncated mean of those minutes."""
    elapsed = whole_minutes_between("first_ts", "last_ts")
    rows = state.withColumn("_e", elapsed)
    agg = rows.groupBy("sensor_id", "visit_date", "batch_id").agg(
        counted_if(F.col("_e") >= footfall_minutes).alias("footfall"),
        counted_if(F.col("_e") >= in_store_minutes).alias("in_store"),
        F.sum(F.when(F.col("_e") >= footfall_minutes, F.col("_e"))).cast("long").alias("_t"),
    )
    return agg.select(
        "sensor_id",
        "visit_date",
        "batch_id",
        "footfall",
        "in_store",
        safe_div(F.col("_t"), F.col("footfall")).alias("avg_dwell_minutes"),
    )


def peak_daily_dwell(state: DataFrame) -> DataFrame:
    return _peak(
        batch_dwell_rows(state), ["sensor_id", "visit_date"], ["footfall", "in_store", "avg_dwell_minutes"]
    )


def batch_new_returning_rows(state: DataFrame) -> DataFrame:
    """Per sensor-date and batch: probes of new-flagged visits and the others."""
    return state.groupBy("sensor_id", "visit_date", "batch_id").agg(
        counted_if(F.col("is_new")).alias("new_devices"),
        counted_if(~F.col("is_new")).alias("returning_devices"),
    )


def peak_new_returning(state: DataFrame) -> DataFrame:
    return _peak(
        batch_new_returning_rows(state), ["sensor_id", "visit_date"], ["new_devices", "returning_devices"]
    )


def inserted_pairs(probes: DataFrame, history: DataFrame | None) -> DataFrame:
    """History rows the original job appended: each inserting probe's pair with
    that probe's time."""
    return inserting_probes(probes, history).select(*PAIR, F.col("_ins.ts").alias("first_seen"))
