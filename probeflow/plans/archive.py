"""Jobs over the archived typed probes (``probe_archive``) and the stored
device history (``device_history``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow import schemas
from probeflow.operators import dwell, history, journeys, merge, reports, visits
from probeflow.plans.common import Tables, history_store, run_dir, write_report
from probeflow.sinks.snapshots import SnapshotTable

ARCHIVE_TAG = "probe_archive"


def daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: a device's probes at one sensor on one UTC date."""
    return Tables(spark, tables_dir).archive_visits()


def hourly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hourly visit: a device's probes at one sensor in one UTC hour."""
    return visits.hourly_visits(Tables(spark, tables_dir).probe_archive())


def classify_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit: dwell minutes and the footfall and in-store flags."""
    classified = dwell.classify_dwell(Tables(spark, tables_dir).archive_visits())
    return classified.select(
        *visits.VISIT_KEY, "dwell_minutes", "is_footfall", "is_in_store", "counted_minutes"
    )


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes and distinct devices per sensor and UTC date, written as a
    date-partitioned report table."""
    t = Tables(spark, tables_dir)
    report = reports.daily_traffic(t.archive_visits())
    return write_report(report, run_dir(spark, "daily_traffic"), schemas.TRAFFIC_REPORT)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes and distinct devices per sensor, UTC date and hour, written as a
    date-partitioned report table."""
    t = Tables(spark, tables_dir)
    report = reports.hourly_traffic(visits.hourly_visits(t.probe_archive()))
    return write_report(report, run_dir(spark, "hourly_traffic"), schemas.HOURLY_REPORT)


def daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footfall, in-store visits and average dwell per sensor and UTC date,
    written as a date-partitioned report table."""
    t = Tables(spark, tables_dir)
    report = reports.daily_dwell(dwell.classify_dwell(t.archive_visits()))
    return write_report(report, run_dir(spark, "daily_dwell"), schemas.DWELL_REPORT)


def hourly_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footfall and in-store visits per sensor, UTC date and hour, for staffing."""
    t = Tables(spark, tables_dir)
    return reports.hourly_dwell(dwell.classify_dwell(visits.hourly_visits(t.probe_archive())))


def dwell_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per sensor and UTC date by length of stay, to tune the in-store threshold."""
    return reports.dwell_distribution(dwell.classify_dwell(Tables(spark, tables_dir).archive_visits()))


def in_store_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most in-store visitors at the same moment per sensor and UTC date,
    and when they were first reached, to plan capacity."""
    return journeys.peak_presence(dwell.classify_dwell(Tables(spark, tables_dir).archive_visits()))


def sensor_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of devices from one sensor to the next one of the day, to see which
    locations share visitors."""
    return journeys.sensor_flows(Tables(spark, tables_dir).probe_archive())


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that come back to a sensor in the weeks after their first, from
    archive, feed and history together."""
    t = Tables(spark, tables_dir)
    return journeys.visitor_retention(t.every_probe(), t.device_history())


def new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning devices per sensor and UTC date against the stored
    history.  The pairs the history lacks are appended to it, and the report is
    written; rerunning gives the same rows and appends nothing more."""
    t = Tables(spark, tables_dir)
    store = history_store(t, "new_returning")
    probes = t.probe_archive()
    known = store.read()
    flagged = history.flag_visits(visits.daily_visits(probes), history.known_pairs(known))
    out = write_report(reports.new_returning(flagged), run_dir(spark, "new_returning"), schemas.NEWOLD_REPORT)
    store.append(history.pairs_to_append(probes, known), ARCHIVE_TAG)
    return out


def flag_new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit marked as in the history or not, and as new or returning."""
    t = Tables(spark, tables_dir)
    return history.flag_new_devices(t.archive_visits(), t.device_history())


def new_device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the visits that are a device's first at a sensor."""
    t = Tables(spark, tables_dir)
    return history.new_device_visits(t.archive_visits(), t.device_history())


def sensor_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, dwell and new-versus-returning measures per sensor and date,
    from one pass over the visit table."""
    t = Tables(spark, tables_dir)
    v = dwell.classify_dwell(t.archive_visits())
    flagged = history.flag_visits(v, history.known_pairs(t.device_history()))
    return reports.sensor_day_summary(flagged)


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known (sensor, device) pair with its earliest stored first sighting."""
    return history.history_scan(Tables(spark, tables_dir).device_history())


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sensor, device) pair of the probes, the time and date of its first probe."""
    return visits.first_sightings(Tables(spark, tables_dir).probe_archive())


def history_append(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Pairs of the probes missing from the history, with their first probe time, appended
    to it; returns the appended rows.  The history at ``history_path`` lasts from run to run,
    so that a second run over the same probes finds nothing; without it, each run has its own."""
    t = Tables(spark, tables_dir)
    store = history_store(t, "history_append", history_path)
    return store.append(history.pairs_to_append(t.probe_archive(), store.read()), f"run-{uuid.uuid4().hex}")


def history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after a run, put in place as a whole."""
    t = Tables(spark, tables_dir)
    refreshed = history.refreshed_history(t.probe_archive(), t.device_history())
    return SnapshotTable(spark, run_dir(spark, "history_refresh"), schemas.DEVICE_HISTORY, date=None).create(refreshed).read()


def history_first_seen_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known pairs whose probes show an earlier first sighting than stored."""
    t = Tables(spark, tables_dir)
    return history.first_seen_corrections(t.probe_archive(), t.device_history())


def dwell_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dwell table against an exact recomputation, key by key, on
    the dates the archive covers."""
    t = Tables(spark, tables_dir)
    computed = reports.daily_dwell(dwell.classify_dwell(t.archive_visits()))
    return merge.audit(
        t.report("dwell_report"),
        computed,
        ["sensor_id", "visit_date"],
        ["footfall", "in_store", "avg_dwell_minutes"],
    )
