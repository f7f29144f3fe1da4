"""Tables replaced in one step: what readers see when an update fails, and what
a new job finds in the folders of an old one.  The probe lines are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from probeflow import schemas
from probeflow.sinks.snapshots import SnapshotTable
from probeflow.streaming.peaks import ArrivalStateStream
from probeflow.streaming.sketch import SketchStream
from probeflow.streaming.sources import feed_stream
from test_streaming import land, lines_from_probes, run

DAYS = [dt.date(2017, 3, d) for d in (7, 8)]


def traffic(spark, *rows):
    return spark.createDataFrame([(s, DAYS[d], n, n) for s, d, n in rows], schemas.TRAFFIC_REPORT)


def values(table):
    return sorted((r.sensor_id, DAYS.index(r.visit_date), r.probe_count) for r in table.read().collect())


def test_failed_update_leaves_the_old_table(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    table = SnapshotTable(spark, path, schemas.TRAFFIC_REPORT).create(traffic(spark, ("A", 0, 1), ("A", 1, 2), ("B", 1, 3)))
    with monkeypatch.context() as broken:
        broken.setattr(table, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(traffic(spark, ("A", 1, 9)))
    again = SnapshotTable(spark.newSession(), path, schemas.TRAFFIC_REPORT).create()
    assert values(again) == [("A", 0, 1), ("A", 1, 2), ("B", 1, 3)]
    again.replace(traffic(spark, ("A", 1, 9)))
    assert values(table) == [("A", 0, 1), ("A", 1, 9)]


def test_updates_keep_other_dates_and_clean_up(spark):
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    table = SnapshotTable(spark, path, schemas.TRAFFIC_REPORT, bucket_by="sensor_id", buckets=3).create()
    assert values(table) == []
    for n in range(4):
        table.update(traffic(spark, ("A", 0, n), ("B", 1, n)), lambda old, new: old.where("sensor_id = 'C'").unionByName(new))
    assert values(table) == [("A", 0, 3), ("B", 1, 3)]
    assert len(os.listdir(path + "/data")) <= 5


def test_interleaved_writers_keep_all_rows(spark):
    path = tempfile.mkdtemp(prefix="snapshot-") + "/t"
    one, two = (SnapshotTable(spark, path, schemas.TRAFFIC_REPORT).create() for _ in range(2))
    two.replace(traffic(spark, ("Z", 1, 1)))
    late = []

    def combine(stored, new):
        if not late:  # the other job finishes first
            late.append(two.update(traffic(spark, ("B", 0, 2)), DataFrame.unionByName))
        return stored.unionByName(new)

    one.update(traffic(spark, ("A", 0, 1)), combine)
    assert values(one) == values(two) == [("A", 0, 1), ("B", 0, 2), ("Z", 1, 1)]


def test_arrival_state_and_sketch_continue_in_a_new_job(spark):
    root = tempfile.mkdtemp(prefix="snapshot-")
    feed = root + "/feed"
    os.makedirs(feed)
    rows = lines_from_probes()[:16]
    history = spark.createDataFrame([("A", "d9", None)], schemas.DEVICE_HISTORY)
    for arrived in (range(2), range(2, 5)):
        for b in arrived:
            land(feed, f"batch{b}.parquet", [r for r in rows if r[1] == b])
        parted, sketch = ArrivalStateStream(spark, root + "/parted", "dwell_report"), SketchStream(spark, root + "/sketch", history)
        for job in (parted, sketch):
            run(job.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    whole, whole_sketch = ArrivalStateStream(spark, root + "/whole", "dwell_report"), SketchStream(spark, root + "/whole_sketch", history)
    for job in (whole, whole_sketch):
        run(job.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    assert_same_rows(spark_rows(parted.report.read()), spark_rows(whole.report.read()), "report")
    assert_same_rows(spark_rows(sketch.read()), spark_rows(whole_sketch.read()), "sketch")
    assert sketch.read().agg(F.count("*")).first()[0] > 3
