"""Streaming readers of the raw feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow import schemas


def _as_stream_path(path: str) -> str:
    # The file source watches folders or glob patterns; a single file is
    # watched through a pattern that matches only its own name.
    if path.endswith(".parquet") and not os.path.isdir(path.replace("file:", "")):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``(seq, batch_id, received_at, value)`` as a stream of Parquet
    files landing in ``path`` (a folder, a glob, or one file), oldest first."""
    reader = spark.readStream.schema(schemas.PROBE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(path))


def socket_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Probe lines received from a sensor gateway over a TCP text socket, one
    line per probe, with their arrival time.  The socket source is not
    replayable, so a restart cannot re-read lines; use it for live dashboards
    and land the lines in files for exactly-once reports."""
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select(
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("batch_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value"),
    )
