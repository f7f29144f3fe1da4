"""Session settings and the shared folder jobs write into.

Jobs write their tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only where that is unset,
as in a local test session, do they fall back to a folder beside the SQL
warehouse and register it as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "probeflow"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC, runtime re-planning and the code-generation limit the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Visits are kept for good; their state must not have to fit the heap.
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    # The line parser compiles to large generated methods; above HotSpot's
    # 8000-byte limit they would run interpreted, so fall back to per-operator
    # code generation for such subtrees instead.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by the jobs of this package."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + WORK_SUBDIR


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"
