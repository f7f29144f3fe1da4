"""The original jobs' arrival-order arithmetic, live.

Each micro-batch continues every visit's arrival-order state from a stored
state table: the running count, the first-arrived time and the sticky new
flag.  The per-batch report values of the micro-batch are folded into the
report table by the high-water rule, and pairs first seen are appended to the
device history.  Micro-batches follow arrival order and must not split an
arrival batch (``batch_id``), as when the feed lands one file per batch.

Replays are harmless: each state row keeps the values before its last update
and the micro-batch that made it, so a replayed micro-batch starts from the
same prior state; the history append is keyed by micro-batch and the
high-water merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from probeflow import schemas
from probeflow.functions.time import utc_date
from probeflow.operators import peaks
from probeflow.operators.parse import accepted_probes, parse_lines
from probeflow.operators.visits import PAIR, VISIT_KEY, with_visit_date
from probeflow.sinks.history_store import DeviceHistoryStore, input_tag
from probeflow.sinks.report_table import ReportTable
from probeflow.sinks.snapshots import SnapshotTable

STATE = StructType(
    list(schemas.VISITS.fields[:3])
    + [
        StructField("probe_count", LongType()),
        StructField("first_ts", TimestampType()),
        StructField("is_new", BooleanType()),
        StructField("epoch", LongType()),
        StructField("prior_count", LongType()),
        StructField("prior_first_ts", TimestampType()),
        StructField("prior_is_new", BooleanType()),
    ]
)


class ArrivalStateStream:
    """Peak dwell (``kind="dwell_report"``) or peak new versus returning
    (``kind="newold_report"``, needs ``history``) from a feed stream."""

    def __init__(
        self, spark: SparkSession, root: str, kind: str, history: DeviceHistoryStore | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind
        self.history = history
        self.checkpoint = self.root + "/checkpoint"
        # Micro-batches are numbered anew by each job, while a history may outlive many.
        self.tag = input_tag("arrivals", self.root)
        self.state = SnapshotTable(spark, self.root + "/arrival_state", STATE, bucket_by="device_id").create()
        self.report = ReportTable(spark, self.root + "/" + kind, kind).create()

    def start(self, feed: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = (
            accepted_probes(parse_lines(feed))
            .writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.process_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        probes = with_visit_date(batch).persist()
        try:
            self._process(probes, epoch_id)
        finally:
            probes.unpersist()

    def _process(self, probes: DataFrame, epoch_id: int) -> None:
        arrival = F.struct("seq", "ts")
        keys = probes.select(*VISIT_KEY).distinct()
        stored = self.state.read().join(keys, VISIT_KEY, "left_semi")
        replay = F.col("epoch") == F.lit(epoch_id)
        prior = stored.select(
            *VISIT_KEY,
            F.when(replay, F.col("prior_count")).otherwise(F.col("probe_count")).alias("p_count"),
            F.when(replay, F.col("prior_first_ts")).otherwise(F.col("first_ts")).alias("p_first"),
            F.when(replay, F.col("prior_is_new")).otherwise(F.col("is_new")).alias("p_new"),
        )
        rows = probes.join(prior, VISIT_KEY, "left")
        if self.history is not None:
            first = probes.groupBy(*PAIR).agg(F.min(arrival).alias("_ins"))
            known = self.history.read(without=(self.tag, epoch_id), only=first.select(PAIR))
            ins = first.join(known.select(*PAIR).distinct(), PAIR, "left_anti").persist()
            self.history.append(ins.select(*PAIR, F.col("_ins.ts").alias("first_seen")), self.tag, epoch_id)
            rows = rows.join(ins, PAIR, "left")
            inserts = (
                F.col("_ins").isNotNull() & (F.col("visit_date") == utc_date(F.col("_ins.ts"))) & (arrival >= F.col("_ins"))
            )
        else:
            inserts = F.lit(False)
        visit = Window.partitionBy(*VISIT_KEY)
        arrived = visit.orderBy("seq", "ts")
        state = rows.select(
            "seq",
            "batch_id",
            *VISIT_KEY,
            (F.coalesce(F.col("p_count"), F.lit(0)) + F.count(F.lit(1)).over(arrived)).alias("running_count"),
            F.coalesce(F.col("p_first"), F.min(arrival).over(visit)["ts"]).alias("first_ts"),
            F.col("ts").alias("last_ts"),
            (F.coalesce(F.col("p_new"), F.lit(False)) | F.coalesce(F.bool_or(inserts).over(arrived), F.lit(False))).alias(
                "is_new"
            ),
            F.col("p_count"),
            F.col("p_first"),
            F.col("p_new"),
        ).persist()
        try:
            if self.kind == "dwell_report":
                incoming = peaks.peak_daily_dwell(state)
            else:
                incoming = peaks.peak_new_returning(state)
            self.report.high_water_merge(incoming)
            self._save_state(state, epoch_id)
        finally:
            state.unpersist()
            if self.history is not None:
                ins.unpersist()

    def _save_state(self, state: DataFrame, epoch_id: int) -> None:
        updated = state.groupBy(*VISIT_KEY).agg(
            F.max("running_count").alias("probe_count"),
            F.first("first_ts").alias("first_ts"),
            F.bool_or("is_new").alias("is_new"),
            F.first("p_count").alias("prior_count"),
            F.first("p_first").alias("prior_first_ts"),
            F.first("p_new").alias("prior_is_new"),
        ).withColumn("epoch", F.lit(epoch_id).cast("long"))
        self.state.update(updated, lambda old, new: old.join(new.select(*VISIT_KEY), VISIT_KEY, "left_anti").unionByName(new))
