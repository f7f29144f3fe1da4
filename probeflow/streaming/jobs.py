"""The streaming report jobs.

* :func:`start_feed_parser` -- typed probes and the quarantine of bad lines,
  written continuously by one exactly-once file sink (two partitions).
* :class:`VisitStream` -- the visits of the feed and the reports on them, both
  kept up to date by what each micro-batch changes.

There is no watermark: a probe of any age counts for its own date, as in the
original jobs.  For bounded state see :mod:`probeflow.streaming.late`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from probeflow import schemas
from probeflow.functions.arith import safe_div
from probeflow.functions.time import utc_date
from probeflow.operators import dwell, history, reports
from probeflow.operators.parse import parse_lines
from probeflow.operators.visits import HOURLY_VISIT_KEY, PAIR, VISIT_KEY, daily_visits, hourly_visits
from probeflow.sinks.growing import GrowingTable
from probeflow.sinks.history_store import DeviceHistoryStore, input_tag

REFRESH_INTERVAL = "30 seconds"


def _triggered(writer, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=REFRESH_INTERVAL)


def parsed_feed_rows(feed: DataFrame) -> DataFrame:
    """Each line once: typed columns if accepted, the raw text if rejected."""
    parsed = parse_lines(feed)
    typed = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("sensor_id", "ts", "device_id", "rssi")]
    status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    return parsed.select(
        "seq", "batch_id", *typed, F.when(~F.col("accepted"), F.col("value")).alias("value"), status.alias("line_status")
    )


def start_feed_parser(feed: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write probes (``line_status=accepted``) and quarantine
    (``line_status=rejected``) under ``out_path``; each line exactly once,
    across restarts from ``checkpoint``."""
    writer = (
        parsed_feed_rows(feed)
        .writeStream.format("parquet")
        .partitionBy("line_status")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _triggered(writer, available_now).start()


def read_parsed_output(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    """``(probes, rejects)`` committed so far by :func:`start_feed_parser`."""
    schema = StructType(list(schemas.PROBES.fields)).add("value", "string").add("line_status", "string")
    rows = spark.read.schema(schema).parquet(out_path)
    probes = rows.where(F.col("line_status") == "accepted").select(*schemas.PROBES.fieldNames())
    rejects = rows.where(F.col("line_status") == "rejected").select(*schemas.REJECTS.fieldNames())
    return probes, rejects


#: What the reports count, for each sensor and date (or hour).
TOTALS = ["probe_count", "unique_devices", "footfall", "in_store", "minutes", "new_devices"]


class VisitStream:
    """Visits of the feed, and reports that follow every change of a visit.

    A micro-batch stores what it adds to each visit, looks up how those visits stood before,
    and adds the difference to the stored totals of their sensor and date.  No other visit is
    counted again.  A probe of any age counts for its own date.

    With a ``history`` the job also counts new devices.  It looks up the pairs that it hears,
    adds those that are unknown or were heard earlier than stored, and corrects the date that
    a pair was new on before.

    Lines that cannot become probes are kept in a quarantine, once each; of several jobs over
    one feed, only one needs to ``keep_rejects``.  All tables are under ``root``.  A job built
    over the folder of a stopped one, in any process, takes up its tables and its place in the
    feed, and a micro-batch that is done again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, hourly: bool = False, history: DeviceHistoryStore | None = None, keep_rejects: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = self.root + "/checkpoint"
        self.history = history
        self.keep_rejects = keep_rejects
        self.key = HOURLY_VISIT_KEY if hourly else VISIT_KEY
        self.report_key = reports.HOUR_KEY if hourly else reports.DAY_KEY
        self.tag = input_tag("feed", self.root)
        schema = schemas.HOURLY_VISITS if hourly else schemas.VISITS
        self.visits = GrowingTable(spark, self.root + "/visits", schema, self.key, {"probe_count": "sum", "first_ts": "min", "last_ts": "max"})
        totals = StructType([schema[c] for c in self.report_key] + [StructField(c, LongType()) for c in TOTALS])
        self.totals = GrowingTable(spark, self.root + "/totals", totals, self.report_key, dict.fromkeys(TOTALS, "sum"))
        self.quarantine = GrowingTable(spark, self.root + "/rejects", schemas.REJECTS, [], {})

    def start(self, feed: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = feed.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self.process_batch)
        return _triggered(writer, available_now).start()

    def process_batch(self, lines: DataFrame, epoch: int) -> None:
        # A gateway may land a few large files, which would keep a few cores busy; tasks get
        # parts of a bounded size, however much has landed.
        parsed = parsed_feed_rows(lines.hint("rebalance")).persist()
        try:
            if self.keep_rejects:
                self.quarantine.merge(self.tag, before=epoch)
                self.quarantine.add(parsed.where("line_status = 'rejected'"), self.tag, epoch)
            probes = parsed.where("line_status = 'accepted'")
            self.take_in(daily_visits(probes) if self.key == VISIT_KEY else hourly_visits(probes), self.tag, epoch)
        finally:
            parsed.unpersist()

    def take_in(self, visits: DataFrame, source: str, epoch: int = 0) -> None:
        """Count visits together with those that are stored.  Each input, such as an archive
        from before the feed, has a ``source`` of its own and counts once."""
        for table in (self.visits, self.totals):
            table.merge(source, before=epoch)
        added = self.visits.add(visits, source, epoch)
        changed = added.select(self.key)
        if self.history is None:
            self.totals.add(self._changes(added, changed, None, source, epoch), source, epoch)
            return
        pairs = self._first_dates(added, source, epoch).persist()
        try:
            moved = pairs.where("first_date < first_date_before").select("sensor_id", F.col("first_date_before").alias("visit_date"), "device_id")
            self.totals.add(self._changes(added, changed.unionByName(moved).distinct(), pairs, source, epoch), source, epoch)
        finally:
            pairs.unpersist()

    def _first_dates(self, added: DataFrame, source: str, epoch: int) -> DataFrame:
        """The first date of each pair in ``added``, now and before; adds what is new to the history.
        Both are null for pairs known since an unknown time, the former one for unknown pairs."""
        seen = added.groupBy(*PAIR).agg(F.min("first_ts").alias("first_ts"))
        known = history.known_pairs(self.history.read(without=(source, epoch), only=seen.select(PAIR)))
        self.history.append(history.sightings_to_append(seen, known), source, epoch)
        dated = F.coalesce(~F.col("first_seen_unknown"), F.lit(True))
        return seen.join(known, PAIR, "left").select(
            *PAIR,
            F.when(dated, utc_date(F.least("first_ts", "first_seen"))).alias("first_date"),
            F.when(dated, utc_date("first_seen")).alias("first_date_before"),
        )

    def _changes(self, added: DataFrame, changed: DataFrame, pairs: DataFrame | None, source: str, epoch: int) -> DataFrame:
        """What the totals gain by the changed visits as they are now, less those as they were."""
        before = self.visits.read(without=(source, epoch), only=changed)
        now = self.visits.combined(before.unionByName(added.select(before.columns)))
        counted = []
        for visits, sign, first_date in ((now, 1, "first_date"), (before, -1, "first_date_before")):
            new = F.lit(False)
            if pairs is not None:
                visits = visits.join(pairs.select(*PAIR, F.col(first_date).alias("first_date")), PAIR)
                new = F.coalesce(F.col("visit_date") == F.col("first_date"), F.lit(False))
            stays = dwell.classify_dwell(visits)
            values = [F.col("probe_count"), F.lit(1), F.col("is_footfall"), F.col("is_in_store"), F.col("counted_minutes"), new]
            counted.append(stays.select(*self.report_key, *[(sign * v.cast("long")).alias(c) for c, v in zip(TOTALS, values)]))
        return self.totals.combined(counted[0].unionByName(counted[1]))

    def traffic(self) -> DataFrame:
        """Probes and distinct devices for each sensor and date (or hour)."""
        return self.totals.read().select(*self.report_key, "probe_count", "unique_devices")

    def dwell(self) -> DataFrame:
        """Footfall, in-store visits and average dwell."""
        average = safe_div(F.col("minutes"), F.col("footfall")).alias("avg_dwell_minutes")
        return self.totals.read().select(*self.report_key, "footfall", "in_store", average)

    def new_returning(self) -> DataFrame:
        """New and returning devices, for a job with a history."""
        return self.totals.read().select(*self.report_key, "new_devices", (F.col("unique_devices") - F.col("new_devices")).alias("returning_devices"))

    def rejects(self) -> DataFrame:
        """The quarantined lines so far."""
        return self.quarantine.read()
