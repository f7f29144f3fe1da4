"""Jobs that fold freshly computed report rows into the stored report tables.

The stored table is first taken into a date-partitioned working copy under
the shared work folder (the given table is never written).  The fresh rows
are the batch reports over the probes accepted from the raw feed; only the
date partitions they touch are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow.operators import dwell, history, reports, visits
from probeflow.plans.common import Tables, run_dir
from probeflow.sinks.report_table import ReportTable


def incoming_traffic(t: Tables) -> DataFrame:
    return reports.daily_traffic(visits.daily_visits(t.feed_probes()))


def incoming_hourly(t: Tables) -> DataFrame:
    return reports.hourly_traffic(visits.hourly_visits(t.feed_probes()))


def incoming_dwell(t: Tables) -> DataFrame:
    return reports.daily_dwell(dwell.classify_dwell(visits.daily_visits(t.feed_probes())))


def incoming_new_returning(t: Tables) -> DataFrame:
    flagged = history.flag_visits(visits.daily_visits(t.feed_probes()), history.known_pairs(t.device_history()))
    return reports.new_returning(flagged)


INCOMING = {
    "traffic_report": incoming_traffic,
    "hourly_report": incoming_hourly,
    "dwell_report": incoming_dwell,
    "newold_report": incoming_new_returning,
}


def _apply(spark: SparkSession, tables_dir: str, kind: str, how: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = ReportTable(spark, run_dir(spark, kind), kind).create(t.report(kind))
    incoming = INCOMING[kind](t)
    if how == "upsert":
        table.upsert(incoming)
    else:
        table.high_water_merge(incoming)
    return table.read()


def high_water_merge_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic merged into ``traffic_report``; stored measures only grow."""
    return _apply(spark, tables_dir, "traffic_report", "high_water")


def upsert_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic written into ``traffic_report``, replacing rows by key."""
    return _apply(spark, tables_dir, "traffic_report", "upsert")


def high_water_merge_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "hourly_report", "high_water")


def upsert_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "hourly_report", "upsert")


def high_water_merge_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "dwell_report", "high_water")


def upsert_dwell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "dwell_report", "upsert")


def high_water_merge_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "newold_report", "high_water")


def upsert_new_returning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "newold_report", "upsert")
