"""Streams over feed files landing one after another: final tables equal the
batch rules, restarts from the checkpoint lose and repeat nothing, and the
watermarked job drops only what arrives too late.  The feed lines are made up
for the tests."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fixtures import VISIT_PROBES, as_dict
from probeflow.operators import dwell, reports, visits
from probeflow.operators.parse import parse_probes
from probeflow.plans import streams
from probeflow.plans.common import Tables
from probeflow.sinks import folders
from probeflow.sinks.history_store import DeviceHistoryStore
from probeflow.streaming import jobs, late
from probeflow.streaming.late import OnTimeFeed, WatermarkedVisits
from probeflow.streaming.sources import feed_stream

SCHEMA = pa.schema(
    [("seq", pa.int64()), ("batch_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())]
)


def land(folder, name, rows):
    """Write one feed file; files land in order, so modification times increase."""
    table = pa.table(
        {
            "seq": [r[0] for r in rows],
            "batch_id": [r[1] for r in rows],
            "received_at": [dt.datetime(2017, 3, 7, tzinfo=dt.timezone.utc)] * len(rows),
            "value": [r[2] for r in rows],
        },
        schema=SCHEMA,
    )
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


def lines_from_probes():
    return [(seq, b, f"{s}\t{ts}\t{d}\t-60") for seq, b, s, ts, d in VISIT_PROBES] + [
        (17, 4, "junk line"),
        (18, 4, "A\t2017-03-07\td1\t-60"),
    ]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dwell_stream_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    rows = lines_from_probes()
    stream = jobs.VisitStream(spark, root + "/job")
    land(feed, "f0.parquet", rows[:5])
    land(feed, "f1.parquet", rows[5:9])
    run(stream.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    for i, chunk in enumerate([rows[9:13], rows[13:]]):
        land(feed, f"f{i + 2}.parquet", chunk)
        stream = jobs.VisitStream(spark, root + "/job")
        run(stream.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    got = as_dict(stream.dwell(), ["sensor_id", "visit_date"], ["footfall", "in_store", "avg_dwell_minutes"])
    assert got == {("A", "2017-03-07"): (3, 2, 12), ("A", "2017-03-08"): (0, 0, 0), ("B", "2017-03-07"): (1, 0, 9)}
    lines = spark.read.parquet(feed)
    batch = visits.daily_visits(parse_probes(lines))
    assert_same_rows(spark_rows(stream.visits.read()), spark_rows(batch), "visit table")
    assert sorted(r.value for r in stream.rejects().collect()) == ["A\t2017-03-07\td1\t-60", "junk line"]
    # A replayed micro-batch changes nothing.
    stream.process_batch(spark.read.parquet(feed + "/f3.parquet"), 3)
    assert as_dict(stream.dwell(), ["sensor_id", "visit_date"], ["footfall", "in_store", "avg_dwell_minutes"]) == got
    assert_same_rows(spark_rows(stream.visits.read()), spark_rows(batch), "after replay")


def test_traffic_and_new_returning_streams(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    rows = lines_from_probes()
    for i in range(0, len(rows), 4):
        land(feed, f"f{i:03d}.parquet", rows[i : i + 4])
    history = spark.createDataFrame(
        [("A", "d2", dt.datetime(2017, 3, 1, 8, tzinfo=dt.timezone.utc)), ("B", "d3", dt.datetime(2017, 3, 2, 9, tzinfo=dt.timezone.utc))],
        "sensor_id string, device_id string, first_seen timestamp",
    )
    store = DeviceHistoryStore(spark, root + "/history", history)
    stream = jobs.VisitStream(spark, root + "/job", history=store)
    run(stream.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    assert as_dict(stream.traffic(), ["sensor_id", "visit_date"], ["probe_count", "unique_devices"]) == {
        ("A", "2017-03-07"): (12, 5),
        ("A", "2017-03-08"): (2, 2),
        ("B", "2017-03-07"): (2, 1),
    }
    assert as_dict(stream.new_returning(), ["sensor_id", "visit_date"], ["new_devices", "returning_devices"]) == {
        ("A", "2017-03-07"): (4, 1),
        ("A", "2017-03-08"): (1, 1),
        ("B", "2017-03-07"): (1, 0),
    }
    refreshed = store.read().groupBy("sensor_id", "device_id").agg(F.min("first_seen").alias("first_seen"))
    final = {(r.sensor_id, r.device_id): r.first_seen for r in refreshed.collect()}
    assert len(final) == 8
    assert str(final[("A", "d4")])[:19].endswith("11:03:00")


LATE = ["2017-03-07 10:00:00", "2017-03-08 10:00:00", "2017-03-07 10:20:00", "2017-03-10 10:00:00", "2017-03-10 10:05:00", "2017-03-07 10:40:00"]


@pytest.mark.parametrize("files", [[1, 1, 1, 1, 1, 1], [3, 3], [6], [2, 4]])
def test_watermark_drops_late_probes(spark, files):
    # However arrival batches are dealt into micro-batches, and whenever the job restarts.
    root = tempfile.mkdtemp(prefix="stream-")
    feed = root + "/feed"
    os.makedirs(feed)
    rows = [(i + 1, i, f"A\t{ts}\td1\t-60") for i, ts in enumerate(LATE)]
    for n in files:
        land(feed, f"f{rows[0][0]}.parquet", rows[:n])
        rows = rows[n:]
        job = WatermarkedVisits(spark, root + "/late")
        queries = job.run_available(feed_stream(spark, feed, max_files_per_trigger=1))
    keep = {str(r.visit_date): (r.probe_count, r.last_ts - r.first_ts) for r in job.visits.read().collect()}
    assert {day: n for day, (n, _) in keep.items()} == {"2017-03-07": 2, "2017-03-08": 1, "2017-03-10": 2}
    assert keep["2017-03-07"][1] == dt.timedelta(minutes=20)
    # Only the last date is still in the state store.
    assert queries[1].lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_watermark_within_an_arrival_batch(spark):
    # A batch does not count towards its own watermark, even if a restart splits it.
    root = tempfile.mkdtemp(prefix="stream-")
    feed = root + "/feed"
    os.makedirs(feed)
    rows = [(1, 0, "08:00"), (2, 1, "12:00"), (3, 1, "07:30"), (4, 1, "06:59"), (5, 2, "10:59"), (6, 2, "11:01")]
    for part in (rows[:2], rows[2:]):
        land(feed, f"f{part[0][0]}.parquet", [(seq, b, f"A\t2017-03-07 {clock}:00\td{seq}\t-60") for seq, b, clock in part])
        on_time = OnTimeFeed(spark, root + "/late", "60 minutes")
        run(on_time.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    kept = spark.read.parquet(root + "/late/probes")
    assert {r.seq for r in kept.collect()} == {1, 2, 3, 6}
    # A micro-batch that is done again changes nothing.
    on_time.process_batch(spark.read.parquet(feed).where("seq > 2"), 1)
    assert sorted(r.seq for r in spark.read.parquet(root + "/late/probes").collect()) == [1, 2, 3, 6]
    assert max(on_time.marks.read().collect()).newest == int(dt.datetime(2017, 3, 7, 12, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_watermark_is_searched_by_stretches_of_arrival_batches(spark, monkeypatch):
    # No task gets all arrival batches, and the newest earlier time is still that of all before.
    monkeypatch.setattr(late, "STRETCH", 3)
    minutes = [5, 3, 9, 1, 2, 20, 4, 4, 30, 6, 7, 8]
    probes = spark.createDataFrame([(b, dt.datetime(2017, 3, 7, 10, m, tzinfo=dt.timezone.utc)) for b, m in enumerate(minutes)], "batch_id long, ts timestamp")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        marks = OnTimeFeed(spark, tempfile.mkdtemp(prefix="stream-"), "60 minutes")._batch_marks(probes, None)
        rows = marks.select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ten = int(dt.datetime(2017, 3, 7, 10, tzinfo=dt.timezone.utc).timestamp())
    before = {r.batch_id: r.newest_before and (r.newest_before // 10**6 - ten) // 60 for r in rows}
    assert before == {b: max(minutes[:b], default=None) for b in range(len(minutes))}
    assert len({r.task for r in rows}) > 1


def test_on_time_probes_are_found_where_they_lie(spark, monkeypatch):
    # The newest times of a few arrival batches go to the probes, instead of all probes to other tasks.
    root = tempfile.mkdtemp(prefix="stream-")
    land(root, "feed.parquet", [(i, i // 100, f"A\t2017-03-07 10:{i // 100:02}:00\td{i}\t-60") for i in range(6000)])
    plans = []

    def publish(rows, parent, name):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return folders.publish(rows, parent, name)

    monkeypatch.setattr(late, "publish", publish)
    # The 60 arrival batches are small enough to be sent to all tasks, the 6,000 probes are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    try:
        OnTimeFeed(spark, root + "/late", "20 minutes").process_batch(spark.read.parquet(root + "/feed.parquet"), 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plans[0].splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]
    assert spark.read.parquet(root + "/late/probes").count() == 6000


@pytest.mark.parametrize("by, batches", [("seq", 2), ("batch_id", 1)])
def test_halves_of_a_feed_land_in_files_of_bounded_size(spark, monkeypatch, by, batches):
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(root + "/probe_lines.parquet")
    # All lines of the first half are of one arrival batch.
    land(root + "/probe_lines.parquet", "all.parquet", [(i, max(0, i - 40), f"A\t2017-03-07 10:00:00\td{i}\t-60") for i in range(80)])
    monkeypatch.setattr(streams, "FILE_LINES", 10, raising=False)
    landed = 0
    for feed in streams._feed_in_halves(Tables(spark, root), root + "/feed", batches=batches, by=by):
        stream = jobs.VisitStream(spark, root + "/job")
        query = stream.start(feed, available_now=True)
        run(query)
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == batches
        sizes = [pq.read_metadata(os.path.join(root, "feed", f)).num_rows for f in os.listdir(root + "/feed") if f.endswith(".parquet")]
        assert max(sizes) <= 15 and sum(sizes) > landed
        landed = sum(sizes)
    assert landed == 80 and stream.visits.read().count() == 80


def test_feed_parser_writes_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    rows = lines_from_probes()
    land(feed, "a.parquet", rows[:10])
    run(jobs.start_feed_parser(feed_stream(spark, feed), root + "/out", root + "/cp", available_now=True))
    land(feed, "b.parquet", rows[10:])
    run(jobs.start_feed_parser(feed_stream(spark, feed), root + "/out", root + "/cp", available_now=True))
    probes, rejects = jobs.read_parsed_output(spark, root + "/out")
    assert probes.count() == 16 and rejects.count() == 2
    assert probes.select("seq").distinct().count() == 16


def test_arrival_state_stream_continues_across_micro_batches(spark):
    from probeflow.streaming.peaks import ArrivalStateStream

    root = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    rows = lines_from_probes()[:16]
    for b in range(5):
        land(feed, f"batch{b}.parquet", [r for r in rows if r[1] == b])
    history = spark.createDataFrame(
        [("A", "d2", dt.datetime(2017, 3, 1, 8, tzinfo=dt.timezone.utc)), ("B", "d3", dt.datetime(2017, 3, 2, 9, tzinfo=dt.timezone.utc))],
        "sensor_id string, device_id string, first_seen timestamp",
    )
    dwell_job = ArrivalStateStream(spark, root + "/dwell", "dwell_report")
    run(dwell_job.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    assert as_dict(dwell_job.report.read(), ["sensor_id", "visit_date"], ["footfall", "in_store", "avg_dwell_minutes"]) == {
        ("A", "2017-03-07"): (2, 2, 10),
        ("A", "2017-03-08"): (0, 0, 0),
        ("B", "2017-03-07"): (1, 0, 9),
    }
    store = DeviceHistoryStore(spark, root + "/history", history)
    nr_job = ArrivalStateStream(spark, root + "/nr", "newold_report", history=store)
    run(nr_job.start(feed_stream(spark, feed, max_files_per_trigger=1), available_now=True))
    assert as_dict(nr_job.report.read(), ["sensor_id", "visit_date"], ["new_devices", "returning_devices"]) == {
        ("A", "2017-03-07"): (3, 1),
        ("A", "2017-03-08"): (1, 1),
        ("B", "2017-03-07"): (1, 0),
    }
    assert store.appended().count() == 6
