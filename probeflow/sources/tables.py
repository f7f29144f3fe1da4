"""Batch readers for the stored tables, always with an explicit schema so no
job depends on inference or on the writer's column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_probe_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines ``(seq, batch_id, received_at, value)``."""
    return _read(spark, path, schemas.PROBE_LINES)


def read_probe_archive(spark: SparkSession, path: str) -> DataFrame:
    """Typed probes ``(sensor_id, ts, device_id, rssi)`` landed by batch upload."""
    return _read(spark, path, schemas.PROBE_ARCHIVE)


def read_device_history(spark: SparkSession, path: str) -> DataFrame:
    """Known pairs ``(sensor_id, device_id, first_seen)`` stored as Parquet."""
    return _read(spark, path, schemas.DEVICE_HISTORY)


def read_device_history_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, num_partitions: int | None = None,
    first_seen_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Known pairs from a database table, columns named as in the Parquet form.

    ``customSchema`` pins the Spark types.  A large history is fetched by
    ``num_partitions`` tasks, each with its part of ``first_seen_range``; pairs
    outside the range or without a time are read too.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", "sensor_id STRING, device_id STRING, first_seen TIMESTAMP")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions and first_seen_range:
        low, high = first_seen_range
        reader = reader.options(
            partitionColumn="first_seen", lowerBound=low, upperBound=high, numPartitions=num_partitions
        )
    return reader.load().select("sensor_id", "device_id", "first_seen")


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored report table (``traffic_report``, ``hourly_report``,
    ``dwell_report`` or ``newold_report``)."""
    schema, _, _ = schemas.REPORTS[name]
    return _read(spark, path, schema)
