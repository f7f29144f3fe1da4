"""Streaming jobs over the raw feed, run to completion on what has landed.

Each job reads ``probe_lines`` as a file stream, processes all available
input (``availableNow``) with its checkpoint in a fresh run folder, and
returns the table it keeps.  In production the same jobs run with a 30-second
processing-time trigger (``available_now=False``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow import session, sources
from probeflow.operators import reports, visits
from probeflow.plans.common import Tables, history_store, run_dir
from probeflow.sinks.history_store import DeviceHistoryStore, input_tag
from probeflow.streaming import jobs
from probeflow.streaming.late import WatermarkedVisits
from probeflow.streaming.sources import feed_stream

def _feed(t: Tables) -> DataFrame:
    return feed_stream(t.spark, t.path("probe_lines"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_parse_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed probes written continuously from the feed, with the quarantine
    beside them; returns the probes committed."""
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "stream_parse_probes")
    _run(jobs.start_feed_parser(_feed(t), root + "/parsed", root + "/checkpoint", available_now=True))
    probes, _ = jobs.read_parsed_output(spark, root + "/parsed")
    return probes


def _visit_stream(t: Tables, name: str, **kwargs) -> jobs.VisitStream:
    """The visit job of a fresh folder, after all of the feed."""
    stream = jobs.VisitStream(t.spark, run_dir(t.spark, name), **kwargs)
    _run(stream.start(_feed(t), available_now=True))
    return stream


def stream_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit table kept live from the feed."""
    return _visit_stream(Tables(spark, tables_dir), "stream_daily_visits").visits.read()


def stream_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic kept current from the feed."""
    return _visit_stream(Tables(spark, tables_dir), "stream_daily_traffic").traffic()


def stream_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic kept current from the feed."""
    return _visit_stream(Tables(spark, tables_dir), "stream_hourly_traffic", hourly=True).traffic()


def stream_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footfall, in-store visitors and average dwell kept current from the feed."""
    return _visit_stream(Tables(spark, tables_dir), "stream_daily_dwell").dwell()


#: A file of a feed that lands in halves holds about so many lines, however long the feed is.
FILE_LINES = 250_000


def _feed_in_halves(t: Tables, path: str, batches: int = 1, by: str = "seq") -> Iterator[DataFrame]:
    """The feed as a stream that ends half-way through, then the same stream once
    the other half has arrived; each half takes so many micro-batches, of as many
    files as its lines fill."""
    lines = sources.read_probe_lines(t.spark, t.path("probe_lines"))
    half, count = lines.agg(F.percentile_approx(by, 0.5), F.count("*")).first()
    files = max(1, math.ceil(count / (2 * batches * FILE_LINES)))
    for arrived in (F.col(by) <= half, F.col(by) > half):
        # Lines of one arrival batch may fill several files.
        lines.where(arrived).repartitionByRange(batches * files, by, "seq").write.mode("append").parquet(path)
        yield feed_stream(t.spark, path, max_files_per_trigger=files)


def stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell job stopped between micro-batches, with half of the feed still
    to come, and taken up by a new job over the same folders."""
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "stream_restart")
    for feed in _feed_in_halves(t, root + "/feed", batches=2):
        stream = jobs.VisitStream(spark, root)
        _run(stream.start(feed, available_now=True))
    return stream.dwell()


def report_streams(t: Tables, root: str) -> tuple[jobs.VisitStream, jobs.VisitStream]:
    """The daily and the hourly job that keep all reports under ``root``; opened as
    stored if they are there already."""
    store = DeviceHistoryStore(t.spark, root + "/device_history", t.device_history())
    return jobs.VisitStream(t.spark, root + "/daily", history=store), jobs.VisitStream(t.spark, root + "/hourly", hourly=True, keep_rejects=False)


def daily_measures(stream: jobs.VisitStream) -> DataFrame:
    """The daily measures of all reports side by side."""
    key = ["sensor_id", "visit_date"]
    return stream.traffic().join(stream.dwell(), key).join(stream.new_returning(), key)


def live_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports filled from the archive, then kept current from the live feed,
    with one device history growing through both.  Each run opens what the one
    before has stored; the feed is stopped half-way and taken up again.
    Returns the daily measures of all reports side by side."""
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "live_after_backfill")
    tag = input_tag("probe_archive", t.path("probe_archive"))
    daily, hourly = report_streams(t, root)
    daily.take_in(t.archive_visits(), tag)
    hourly.take_in(visits.hourly_visits(t.probe_archive()), tag)
    for feed in _feed_in_halves(t, root + "/feed"):
        daily, hourly = report_streams(t, root)
        for stream in (daily, hourly):
            _run(stream.start(feed, available_now=True))
    return daily_measures(daily)


def stream_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning devices kept current from the feed, growing the device
    history as new pairs appear."""
    t = Tables(spark, tables_dir)
    return _visit_stream(t, "stream_new_returning", history=history_store(t, "stream_new_returning")).new_returning()


def _late_visits(t: Tables, name: str, hourly: bool) -> DataFrame:
    """Visits under a watermark; the jobs are stopped half-way through the feed and taken up by new ones."""
    root = run_dir(t.spark, name)
    for feed in _feed_in_halves(t, root + "/feed", by="batch_id"):
        job = WatermarkedVisits(t.spark, root, hourly=hourly)
        for query in job.run_available(feed):
            _run(query)
    return job.visits.read()


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits without the probes that arrive over 24 hours behind the newest
    probe time; the state of dates that are over is evicted."""
    return _late_visits(Tables(spark, tables_dir), "stream_late_data", hourly=False)


def stream_late_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic without the probes that arrive over 60 minutes behind the newest
    probe time; the state of hours that are over is evicted."""
    return reports.hourly_traffic(_late_visits(Tables(spark, tables_dir), "stream_late_hourly", hourly=True))


def stream_peak_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell job as originally written, live: arrival-order state per
    visit, per-batch values folded into the report by the high-water rule."""
    from probeflow.streaming.peaks import ArrivalStateStream

    t = Tables(spark, tables_dir)
    job = ArrivalStateStream(spark, run_dir(spark, "stream_peak_daily_dwell"), "dwell_report")
    _run(job.start(_feed(t), available_now=True))
    return job.report.read()


def stream_peak_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new-versus-returning entry point as originally written, live; each
    pair's inserting probe is appended to the device history once."""
    from probeflow.streaming.peaks import ArrivalStateStream

    t = Tables(spark, tables_dir)
    root = run_dir(spark, "stream_peak_new_returning")
    store = DeviceHistoryStore(spark, root + "/device_history", t.device_history())
    job = ArrivalStateStream(spark, root, "newold_report", history=store)
    _run(job.start(_feed(t), available_now=True))
    return job.report.read()


def stream_bloom_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history sketch kept current during the feed stream: built from the
    stored history at start, each micro-batch's pairs ORed in.  Returns the
    final sketch ``(word, bits)``."""
    from probeflow.streaming.sketch import SketchStream

    t = Tables(spark, tables_dir)
    job = SketchStream(spark, run_dir(spark, "stream_bloom_update"), t.device_history())
    _run(job.start(_feed(t), available_now=True))
    return job.read()
