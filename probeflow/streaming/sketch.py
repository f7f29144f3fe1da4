"""Keeping the history sketch current during a stream.

A new sketch starts as the Bloom filter of the stored history; a stored one is
taken up as it is.  Each
micro-batch ORs in the bits of the (sensor, device) pairs it accepted, so a
pair is found by every later lookup instead of only after a restart.  OR is
idempotent, so a replayed micro-batch leaves the same sketch; the sketch has
at most ``ceil(m / 64)`` rows, so rewriting it is cheap and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from probeflow.functions.bloom import BloomSpec
from probeflow.operators import bloom
from probeflow.operators.parse import accepted_probes, parse_lines
from probeflow.operators.visits import PAIR
from probeflow.sinks.snapshots import SnapshotTable

SKETCH = StructType([StructField("word", LongType()), StructField("bits", LongType())])


class SketchStream:
    def __init__(self, spark: SparkSession, root: str, history: DataFrame, spec: BloomSpec = bloom.DEFAULT_SPEC):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.checkpoint = self.root + "/checkpoint"
        self.table = SnapshotTable(spark, self.root + "/sketch", SKETCH, date=None)
        if not self.table.exists():
            self.table.create(bloom.history_sketch(history, spec))

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, feed: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = (
            accepted_probes(parse_lines(feed))
            .writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.process_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        fresh = bloom.build_sketch(batch.select(*PAIR).distinct(), self.spec)
        self.table.replace(bloom.merge_sketches(self.read(), fresh))
