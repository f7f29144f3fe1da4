"""Jobs over the raw feed (``probe_lines``): parsing with quarantine, the
arrival-order state of the original jobs, and the reports as they stored them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow import schemas
from probeflow.operators import feed_health, merge, parse, peaks, visits
from probeflow.plans.common import Tables, history_store, run_dir
from probeflow.sinks.folders import located
from probeflow.sinks.snapshots import SnapshotTable
from probeflow.sinks.tables import create_table, read_table

FEED_TAG = "probe_lines"


def write_parsed_feed(parsed: DataFrame, path: str) -> None:
    """Write probes and quarantine in one pass, as the two partitions
    ``line_status=accepted`` and ``line_status=rejected`` of one table.
    Accepted rows drop the raw text; rejected rows keep only it."""
    status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    typed = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("sensor_id", "ts", "device_id", "rssi")]
    (
        parsed.select(
            "seq",
            "batch_id",
            *typed,
            F.when(~F.col("accepted"), F.col("value")).alias("value"),
            status.alias("line_status"),
        )
        .write.mode("errorifexists")
        .partitionBy("line_status")
        .parquet(path)
    )


def read_parsed_probes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PROBES).parquet(f"{path}/line_status=accepted").select(*parse.PROBE_COLUMNS)


def parse_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed probes of the feed's well-formed lines.  The job writes probes and
    quarantine together and returns the probes as stored."""
    t = Tables(spark, tables_dir)
    path = run_dir(spark, "parse_feed")
    write_parsed_feed(parse.parse_lines(t.probe_lines()), path)
    return read_parsed_probes(spark, path)


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that cannot become probes, verbatim."""
    return parse.parse_rejects(Tables(spark, tables_dir).probe_lines())


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, rejected and late lines per sensor and hour of arrival, to spot
    failing gateways."""
    return feed_health.sensor_health(parse.parse_lines(Tables(spark, tables_dir).probe_lines()))


def archive_feed(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """The feed's probes landed in the archive.  Feed lines are parsed once, with
    rejected ones in quarantine.  Returns the probes that it adds.

    The archive at ``archive_path`` lasts from run to run; without it, each run
    has its own.  It starts as a copy of the stored one, ordered by UTC date.
    From then on a landing reads only the dates between its first and last probe
    and adds files to those that it has new probes of.  One that fails half-way
    is repeated: it then adds what is still missing.
    """
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "archive_feed")
    archive = archive_path or root + "/probe_archive"
    files, complete = located(spark, archive + "/_SUCCESS")
    if not files.exists(complete):
        create_table(visits.with_visit_date(t.probe_archive()), archive)
    write_parsed_feed(parse.parse_lines(t.probe_lines()), root + "/feed")
    probes = read_parsed_probes(spark, root + "/feed")
    first, last = visits.with_visit_date(probes).agg(F.min("visit_date"), F.max("visit_date")).first()
    stored = read_table(spark, archive, schemas.DATED_ARCHIVE).where(F.col("visit_date").between(F.lit(first), F.lit(last)))
    create_table(visits.with_visit_date(parse.unarchived_probes(probes, stored)), root + "/added")
    added = read_table(spark, root + "/added", schemas.ARCHIVED_PROBES).select(*schemas.ARCHIVED_PROBES.fieldNames())
    landed = visits.with_visit_date(added.drop("seq")).hint("rebalance", "visit_date")
    landed.write.mode("append").partitionBy("visit_date").parquet(archive)
    return added


def running_visit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted line, the visit state the original jobs tracked in arrival order."""
    t = Tables(spark, tables_dir)
    return peaks.running_visit_state(t.feed_probes(), t.device_history())


def peak_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peaks.peak_daily_traffic(peaks.running_visit_state(t.feed_probes(), with_new_flag=False))


def peak_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peaks.peak_hourly_traffic(peaks.running_hourly_counts(t.feed_probes()))


def peak_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peaks.peak_daily_dwell(peaks.running_visit_state(t.feed_probes(), with_new_flag=False))


def batch_dwell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell values each batch wrote before the table kept their maximum."""
    t = Tables(spark, tables_dir)
    return peaks.batch_dwell_rows(peaks.running_visit_state(t.feed_probes(), with_new_flag=False))


def peak_new_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return peaks.peak_new_returning(peaks.running_visit_state(t.feed_probes(), t.device_history()))


def as_written_dwell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dwell table after the original job processed the feed: stored
    rows high-water-merged with the per-batch peaks, published as a new
    version of ``dwell_report``."""
    t = Tables(spark, tables_dir)
    incoming = peaks.peak_daily_dwell(peaks.running_visit_state(t.feed_probes(), with_new_flag=False))
    _, keys, measures = schemas.REPORTS["dwell_report"]
    merged = merge.high_water_merge(t.report("dwell_report"), incoming, keys, measures)
    return SnapshotTable(spark, run_dir(spark, "dwell_report"), schemas.DWELL_REPORT).create(merged).read()


def as_written_new_returning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored new-versus-returning table after the original entry point
    processed the feed, published as a new version of ``newold_report``; each
    inserting probe's pair is appended to the history."""
    t = Tables(spark, tables_dir)
    store = history_store(t, "as_written_new_returning")
    known = store.read()
    probes = t.feed_probes()
    incoming = peaks.peak_new_returning(peaks.running_visit_state(probes, known))
    _, keys, measures = schemas.REPORTS["newold_report"]
    merged = merge.high_water_merge(t.report("newold_report"), incoming, keys, measures)
    table = SnapshotTable(spark, run_dir(spark, "newold_report"), schemas.NEWOLD_REPORT).create(merged)
    store.append(peaks.inserted_pairs(probes, known), FEED_TAG)
    return table.read()
