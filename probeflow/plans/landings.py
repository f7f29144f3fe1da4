"""An archive that arrives bit by bit, with one device history and one set of reports for all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.functions.time import utc_date
from probeflow.operators.visits import PAIR, counted_probes, daily_visits
from probeflow.plans.common import Tables, history_store, run_dir
from probeflow.streaming.jobs import VisitStream


def land(t: Tables, root: str, probes: DataFrame, name: str) -> VisitStream:
    """Count ``probes`` together with all that has landed under ``root`` before, and add their
    unknown pairs to the history there.  Landing the same ``name`` again changes nothing."""
    job = VisitStream(t.spark, root + "/daily", history=history_store(t, "landings", root + "/device_history"))
    job.take_in(daily_visits(probes), name)
    return job


def weekly_landings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The archive landed week by week, each time by a new job that knows only its own probes
    and what is stored.  One row per week: its probes and visits, the pairs that were new to
    the history, and how many that holds since.  ``root`` keeps history and reports for good."""
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "weekly_landings")
    monday = F.date_sub(utc_date("ts"), F.weekday(utc_date("ts"))).alias("week_start")
    probes = counted_probes(t.probe_archive()).select("*", monday)
    pairs = lambda store: store.read().select(*PAIR).dropna().distinct().count()
    known, landed = pairs(history_store(t, "landings", root + "/device_history")), []
    for (week,) in probes.select("week_start").distinct().orderBy("week_start").collect():
        arrived = probes.where(F.col("week_start") == F.lit(week))
        job = land(t, root, arrived, f"week-{week}")
        counts = daily_visits(arrived).agg(F.sum("probe_count"), F.count("*")).first()
        before, known = known, pairs(job.history)
        landed.append((week, *counts, known - before, known))
    return spark.createDataFrame(landed, "week_start date, probe_count long, visits long, new_pairs long, history_pairs long")
