"""Shared plumbing of the batch jobs: table access and result publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow import session, sources
from probeflow.operators.parse import parse_lines, accepted_probes
from probeflow.operators.visits import counted_probes, daily_visits
from probeflow.sinks.history_store import DeviceHistoryStore
from probeflow.sinks.tables import create_table, read_table


class Tables:
    """The stored tables of one folder, read with explicit schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = session.prepare(spark)
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return sources.table_path(self.dir, name)

    def probe_lines(self) -> DataFrame:
        """The raw feed.  One that has landed in fewer files than there are cores is dealt out
        to all of them, as parsing takes longer than moving the lines."""
        lines, cores = sources.read_probe_lines(self.spark, self.path("probe_lines")), self.spark.sparkContext.defaultParallelism
        return lines.repartition(cores) if len(lines.inputFiles()) < cores else lines

    def probe_archive(self) -> DataFrame:
        return sources.read_probe_archive(self.spark, self.path("probe_archive"))

    def device_history(self) -> DataFrame:
        return sources.read_device_history(self.spark, self.path("device_history"))

    def report(self, name: str) -> DataFrame:
        return sources.read_report(self.spark, self.path(name), name)

    def events(self) -> DataFrame:
        return sources.read_events(self.spark, self.path("events"))

    def feed_probes(self) -> DataFrame:
        """Probes accepted from the raw feed, with ``seq`` and ``batch_id``."""
        return accepted_probes(parse_lines(self.probe_lines()))

    def every_probe(self) -> DataFrame:
        """``(sensor_id, ts, device_id)`` of the counted probes of archive and feed together."""
        columns = ["sensor_id", "ts", "device_id"]
        return counted_probes(self.probe_archive()).select(*columns).unionByName(self.feed_probes().select(*columns))

    def archive_visits(self) -> DataFrame:
        return daily_visits(self.probe_archive())

    def event_probes(self) -> DataFrame:
        return sources.probes_from_events(self.events())


def run_dir(spark: SparkSession, job: str) -> str:
    return session.new_run_dir(spark, job)


def write_report(df: DataFrame, path: str, schema, partition_cols=("visit_date",)) -> DataFrame:
    """Write a report table partitioned by date and return it as stored."""
    create_table(df, path, partition_cols)
    return read_table(df.sparkSession, path, schema).select(*schema.fieldNames())


def history_store(tables: Tables, job: str, path: str | None = None) -> DeviceHistoryStore:
    """A history that starts from the stored ``device_history`` and can grow: the lasting one
    at ``path``, or one for this run only."""
    return DeviceHistoryStore(tables.spark, path or run_dir(tables.spark, job) + "/device_history", tables.device_history())
