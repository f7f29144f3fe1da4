"""Plain date-partitioned tables that are written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(df: DataFrame, path: str, partition_cols=("visit_date",)) -> None:
    """Write a new partitioned table; fails if ``path`` already exists.  Large
    partitions are written by several tasks."""
    df.hint("rebalance", *partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
