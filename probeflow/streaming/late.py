"""Visits with bounded state: what arrives too late is dropped, and what is over is forgotten.

The watermark trails the newest probe time by a delay: 24 hours for daily visits and 60
minutes for hourly ones, the idle timeouts of the original jobs.  Two streams work in a row:

* :class:`OnTimeFeed` compares each probe with the newest time among all earlier arrival
  batches and passes on those that are on time.  It carries that time in a small stored
  table, so a micro-batch may hold any number of arrival batches, or part of one.
* :class:`WatermarkedVisits` counts them in Spark's state store under the same watermark,
  which evicts the visits of dates (or hours) that it has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from probeflow import schemas
from probeflow.functions.time import utc_date, utc_hour
from probeflow.operators.parse import accepted_probes, parse_lines
from probeflow.sinks.folders import located, publish
from probeflow.sinks.snapshots import SnapshotTable
from probeflow.streaming.visit_table import VisitTable

DAILY_DELAY = "24 hours"
HOURLY_DELAY = "60 minutes"

#: After each micro-batch: its last arrival batch, and the newest probe time (microseconds)
#: before that arrival batch and with it.
MARKS = StructType([StructField(c, LongType()) for c in ("epoch", "batch_id", "newest_before", "newest")])


#: Arrival batches are searched for the newest earlier time apart in each stretch of so many numbers.
STRETCH = 1 << 12


class OnTimeFeed:
    """The probes of a feed that arrive before their watermark, as a folder of micro-batches.

    A probe is late if its time is at or before the newest one of all earlier arrival batches
    less ``delay``; the first arrival batch has no late ones.  Arrival batches must come in order.
    """

    def __init__(self, spark: SparkSession, root: str, delay: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay = delay
        self.marks = SnapshotTable(spark, self.root + "/marks", MARKS, date=None).create()

    def start(self, feed: DataFrame, available_now: bool = False) -> StreamingQuery:
        files, probes = located(self.spark, self.root + "/probes")
        files.mkdirs(probes)
        writer = feed.writeStream.option("checkpointLocation", self.root + "/checkpoint").foreachBatch(self.process_batch)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

    def process_batch(self, lines: DataFrame, epoch: int) -> None:
        probes = accepted_probes(parse_lines(lines)).persist()
        try:
            # What an earlier attempt at this micro-batch has left is not looked at.
            last = self.marks.read().where(F.col("epoch") < epoch).orderBy(F.desc("epoch")).first()
            marks = self._batch_marks(probes, last).persist()
            new = marks.orderBy(F.desc("batch_id")).select("batch_id", "newest_before", F.greatest("newest_before", "newest")).first()
            # The marks are stored by now and their size is known: while they are few, the probes are joined where they lie.
            publish(self._on_time(probes, marks), self.root + "/probes", f"epoch={epoch}")
            rows = [tuple(last)] if last else []
            self.marks.replace(self.spark.createDataFrame([*rows, (epoch, *new)] if new else rows, MARKS))
            marks.unpersist()
        finally:
            probes.unpersist()

    def _batch_marks(self, probes: DataFrame, last) -> DataFrame:
        """``(batch_id, newest, newest_before)``, one row for each arrival batch."""
        newest = probes.groupBy("batch_id").agg(F.max(F.unix_micros("ts")).alias("newest")).withColumn("stretch", F.floor(F.col("batch_id") / STRETCH))
        before = lambda window: F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
        stretches = newest.groupBy("stretch").agg(F.max("newest").alias("newest")).select("stretch", before(Window.orderBy("stretch")).alias("newest_in_earlier"))
        newest = newest.withColumn("newest_in_stretch", before(Window.partitionBy("stretch").orderBy("batch_id"))).join(stretches, "stretch")
        earlier = F.greatest("newest_in_stretch", "newest_in_earlier")
        if last is None:
            return newest.select("batch_id", "newest", earlier.alias("newest_before"))
        # The last micro-batch may have ended within this arrival batch.
        goes_on = F.col("batch_id") == last.batch_id
        stored = F.when(goes_on, F.lit(last.newest_before)).otherwise(F.lit(last.newest)).cast("long")
        return newest.select("batch_id", F.when(goes_on, F.greatest("newest", F.lit(last.newest))).otherwise(F.col("newest")).alias("newest"), F.greatest(stored, earlier).alias("newest_before"))

    def _on_time(self, probes: DataFrame, marks: DataFrame) -> DataFrame:
        watermark = F.timestamp_micros("newest_before") - F.expr(f"interval {self.delay}")
        return probes.join(marks.drop("newest"), "batch_id").where(F.col("newest_before").isNull() | (F.col("ts") > watermark)).select(*schemas.PROBES.fieldNames())

    def read_stream(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.PROBES).parquet(self.root + "/probes")


class WatermarkedVisits:
    """Daily or hourly visits of the probes that are on time, kept under ``root``.

    A job built over the folder of a stopped one, in any process, goes on where that ended.
    """

    def __init__(self, spark: SparkSession, root: str, hourly: bool = False, delay: str | None = None):
        self.root = root.rstrip("/")
        self.hourly = hourly
        self.delay = delay or (HOURLY_DELAY if hourly else DAILY_DELAY)
        self.on_time = OnTimeFeed(spark, self.root + "/on_time", self.delay)
        self.visits = VisitTable(spark, self.root + "/visits", hourly=hourly).create()

    def updates(self) -> DataFrame:
        """Changed visits with their values so far."""
        day = F.col("period.start")
        hour = [utc_hour(day).alias("visit_hour")] if self.hourly else []
        counted = (
            self.on_time.read_stream()
            .withWatermark("ts", self.delay)
            .groupBy(F.window("ts", "1 hour" if self.hourly else "1 day").alias("period"), "sensor_id", "device_id")
            .agg(F.count("*").alias("probe_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )
        return counted.select("sensor_id", utc_date(day).alias("visit_date"), *hour, "device_id", "probe_count", "first_ts", "last_ts")

    def start(self, available_now: bool = False) -> StreamingQuery:
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.root + "/checkpoint")
            .foreachBatch(lambda changed, epoch: self.visits.merge(changed))
        )
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()

    def run_available(self, feed: DataFrame) -> list[StreamingQuery]:
        """Take in all of ``feed`` that has landed, and return the ended queries."""
        queries = []
        for start in (lambda: self.on_time.start(feed, available_now=True), lambda: self.start(available_now=True)):
            queries.append(start())
            queries[-1].awaitTermination()
        return queries
