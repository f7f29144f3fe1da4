"""The reports over a generic event log read as probes (see
:mod:`probeflow.sources.events`): a quick end-to-end check of every report on
any event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow.operators import dwell, history, peaks, reports, visits
from probeflow.plans.common import Tables


def _visits(spark, tables_dir):
    return visits.daily_visits(Tables(spark, tables_dir).event_probes())


def events_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_dwell(dwell.classify_dwell(_visits(spark, tables_dir)))


def events_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_traffic(_visits(spark, tables_dir))


def events_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_traffic(visits.hourly_visits(Tables(spark, tables_dir).event_probes()))


def events_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New versus returning with an empty history: a pair is new on the date of
    its first probe only."""
    v = _visits(spark, tables_dir)
    empty = v.sparkSession.createDataFrame([], "sensor_id string, device_id string, first_seen timestamp")
    return reports.new_returning(history.flag_visits(v, history.known_pairs(empty)))


def events_peak_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = Tables(spark, tables_dir).event_probes()
    return peaks.peak_daily_traffic(peaks.running_visit_state(probes, with_new_flag=False))


def events_peak_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = Tables(spark, tables_dir).event_probes()
    return peaks.peak_hourly_traffic(peaks.running_hourly_counts(probes))


def events_peak_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    probes = Tables(spark, tables_dir).event_probes()
    return peaks.peak_daily_dwell(peaks.running_visit_state(probes, with_new_flag=False))


def events_peak_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks with an empty history: each pair's first-arrived probe inserts it."""
    probes = Tables(spark, tables_dir).event_probes()
    return peaks.peak_new_returning(peaks.running_visit_state(probes, history=None))
