"""Visitors over longer periods, staff, and the log of repaired reports, by hand-made rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_root
from probeflow.operators import merge, visitors, visits
from probeflow.plans.visitors import staff_devices


def probes(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, time string, device_id string").withColumn("ts", F.to_timestamp("time"))


def test_reach_counts_a_visitor_once(spark):
    rows = [
        ("A", "2026-11-01 10:00:00", "d1"),  # a Sunday
        ("A", "2026-11-02 10:00:00", "D1"),
        ("A", "2026-11-02 10:00:00", "D1"),
        ("B", "2026-11-02 11:00:00", "d1"),
        ("B", "2026-11-03 11:00:00", "d2"),
        ("B", None, "d3"),
        ("B", "2026-11-03 11:00:00", ""),
    ]
    found = spark_rows(visitors.visitor_reach(probes(spark, rows)).where("period <> 'day'"))
    week = [("week", "2026-10-26", s, 1, 1) for s in ("A", "")]
    week += [("week", "2026-11-02", "A", 1, 1), ("week", "2026-11-02", "B", 2, 2), ("week", "2026-11-02", "", 2, 2)]
    month = [("month", "2026-11-01", "A", 1, 2), ("month", "2026-11-01", "B", 2, 2), ("month", "2026-11-01", "", 2, 3)]
    assert_same_rows(found, week + month)


def test_staff_stay_long_on_several_days(spark):
    long_day = lambda day, device, hours=(8, 9, 13, 17): [("A", f"2026-11-{day:02} {h:02}:30:00", device) for h in hours]
    rows = long_day(1, "staff") + long_day(3, "staff") + long_day(9, "staff") + long_day(10, "staff", (8, 8))
    rows += long_day(1, "guest") + long_day(2, "guest") + long_day(3, "guest", (8, 9, 10))
    found = visitors.staff_devices(visits.hourly_visits(probes(spark, rows))).collect()
    assert [(r.sensor_id, r.device_id, r.long_days, r.probe_count) for r in found] == [("A", "staff", 3, 14)]
    assert found[0].last_ts == dt.datetime(2026, 11, 10, 8, 30)


def test_dwell_report_without_staff(spark, scratch_dir):
    root = f"{scratch_dir}/staff-{uuid.uuid4().hex}"
    staff = staff_devices(spark, f"{data_root()}/sf0.001", root)
    hourly = spark.read.parquet(root + "/hourly_visits")
    assert staff.count() > 0
    left = visits.joined_hours(hourly).join(staff, visits.PAIR, "left_anti").where("unix_timestamp(last_ts) - unix_timestamp(first_ts) >= 60")
    footfall = spark.read.parquet(root + "/dwell_report").agg(F.sum("footfall")).first()[0]
    assert footfall == left.count() < visits.joined_hours(hourly).count()


def test_log_of_changed_values(spark):
    schema = "sensor_id string, visit_date date, visit_hour int, probe_count long, unique_devices long"
    day = dt.date(2026, 11, 1)
    stored = spark.createDataFrame([("A", day, 8, 5, 2), ("A", day, 9, 1, 1), ("B", day, 8, 3, 3)], schema)
    corrected = spark.createDataFrame([("A", day, 8, 7, 2), ("B", day, 8, 3, 3), ("C", day, 23, 0, 0)], schema)
    changed = merge.changed_values(stored, corrected, ["sensor_id", "visit_date", "visit_hour"], ["probe_count", "unique_devices"], "hourly")
    found = {(r.sensor_id, r.period_start.hour, r.measure): (r.stored, r.corrected) for r in changed.collect()}
    assert found == {
        ("A", 8, "probe_count"): (5, 7),
        ("A", 9, "probe_count"): (1, None),
        ("A", 9, "unique_devices"): (1, None),
        ("C", 23, "probe_count"): (None, 0),
        ("C", 23, "unique_devices"): (None, 0),
    }
