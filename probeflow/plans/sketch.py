"""Jobs around the Bloom-filter sketch of the device history.

The sketch is sized for 1,000,000 pairs at a 10 % false-positive rate
(4,792,530 bits, 3 hashes).  Its answers are used three ways: measured
against the exact history, as a prefilter that only skips certain misses
(exact results), and trusted as the original job did (approximate results).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.functions.bloom import BloomSpec
from probeflow.operators import bloom, history, reports, visits
from probeflow.operators.visits import PAIR
from probeflow.plans.common import Tables

SPEC = BloomSpec(capacity=1_000_000, error_rate=0.1)


def bloom_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sketch ``(word, bits)`` of every stored pair."""
    return bloom.history_sketch(Tables(spark, tables_dir).device_history(), SPEC)


def _probe_pairs(t: Tables) -> DataFrame:
    return visits.counted_probes(t.probe_archive()).select(*PAIR).distinct()


def _stored_pairs(t: Tables) -> DataFrame:
    h = t.device_history()
    return h.where(F.col("sensor_id").isNotNull() & F.col("device_id").isNotNull()).select(*PAIR).distinct()


def probe_against_sketch(t: Tables) -> DataFrame:
    """Distinct probe pairs with the exact ``in_history`` and the sketch's
    ``maybe_known``."""
    sketch = bloom.history_sketch(t.device_history(), SPEC)
    stored = _stored_pairs(t).withColumn("in_history", F.lit(True))
    exact = _probe_pairs(t).join(stored, PAIR, "left").withColumn(
        "in_history", F.coalesce(F.col("in_history"), F.lit(False))
    )
    return bloom.sketch_contains(exact, sketch, SPEC)


def bloom_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each probe pair tested against the sketch: misses are certain, hits may be false."""
    return probe_against_sketch(Tables(spark, tables_dir)).select(*PAIR, "in_history", "maybe_known")


def bloom_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: history pairs, outsider probe pairs, the sketch's false hits and their rate."""
    t = Tables(spark, tables_dir)
    probed = probe_against_sketch(t)
    members = _stored_pairs(t).select(
        F.lit(1).alias("_member"), F.lit(False).alias("_outsider"), F.lit(False).alias("_false_hit")
    )
    tested = probed.select(
        F.lit(0).alias("_member"),
        (~F.col("in_history")).alias("_outsider"),
        (~F.col("in_history") & F.col("maybe_known")).alias("_false_hit"),
    )
    counts = members.unionByName(tested).agg(
        F.sum("_member").cast("long").alias("history_pairs"),
        F.count_if("_outsider").cast("long").alias("outsider_pairs"),
        F.count_if("_false_hit").cast("long").alias("false_hits"),
    )
    return counts.select(
        F.coalesce(F.col("history_pairs"), F.lit(0).cast("long")).alias("history_pairs"),
        "outsider_pairs",
        "false_hits",
        F.coalesce(F.try_divide(F.col("false_hits"), F.col("outsider_pairs")), F.lit(0.0))
        .cast("double")
        .alias("false_hit_rate"),
    )


def _visits_and_sketch(t: Tables):
    v = t.archive_visits()
    keys = v.select(*PAIR).distinct()
    return v, bloom.sketch_contains(keys, bloom.history_sketch(t.device_history(), SPEC), SPEC)


def new_returning_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact new versus returning; the sketch only spares the history lookup of
    pairs it proves absent, and every hit is confirmed against the history."""
    t = Tables(spark, tables_dir)
    v, probed = _visits_and_sketch(t)
    hits = probed.where(F.col("maybe_known")).select(*PAIR)
    stored = history.known_pairs(t.device_history())
    confirmed = stored.join(hits, PAIR, "left_semi")
    return reports.new_returning(history.flag_visits(v, confirmed))


def new_returning_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New versus returning trusting the sketch: an absent pair the sketch
    reports as known counts as seen before every probe."""
    t = Tables(spark, tables_dir)
    v, probed = _visits_and_sketch(t)
    stored = history.known_pairs(t.device_history())
    trusted = (
        probed.where(F.col("maybe_known"))
        .select(*PAIR)
        .join(stored, PAIR, "left_anti")
        .select(*PAIR, F.lit(None).cast("timestamp").alias("first_seen"), F.lit(True).alias("first_seen_unknown"))
    )
    return reports.new_returning(history.flag_visits(v, stored.unionByName(trusted)))
