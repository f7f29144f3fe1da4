"""Folders of Parquet files that appear whole: readers see all files of a write or none."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder, without hidden files; nothing if there is no such folder."""
    files, folder = located(spark, path)
    found = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(name for name in found if not name.startswith((".", "_")))


def publish(rows: DataFrame, parent: str, name: str) -> bool:
    """Write ``rows`` as the folder ``name`` in ``parent``, unless it is there: then an earlier
    attempt at the same work has finished it.  True if this call made it."""
    spark = rows.sparkSession
    files, final = located(spark, f"{parent}/{name}")
    if files.exists(final):
        return False
    _, draft = located(spark, f"{parent}/.{name}-{uuid.uuid4().hex}")
    rows.write.parquet(draft.toString())
    return files.rename(draft, final)
