"""Parse raw feed lines into typed probes and a quarantine of rejects.

Accepted: at least three tab-separated fields, non-empty sensor (field 1) and
device (field 3), and a time field (field 2) that starts with a valid
``yyyy-MM-dd``, one space or ``T``, and a valid ``HH:mm:ss``.  Field 4 is the
signal strength, null when missing or not an integer; later fields are
ignored.  Every other line goes to the quarantine unchanged.  Each line lands
on exactly one side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.lines import signal_strength, split_fields, stamp_timestamp

PROBE_COLUMNS = ["seq", "batch_id", "sensor_id", "ts", "device_id", "rssi"]
REJECT_COLUMNS = ["seq", "batch_id", "value"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and an ``accepted`` flag.

    Works on batch and streaming DataFrames alike; columns other than
    ``value`` (``seq``, ``batch_id``) pass through.
    """
    # Generators keep the optimizer from repeating the work for each column and filter that uses it.
    split = lines.select("*", F.explode(F.array(split_fields("value"))).alias("_fields"))
    field = lambda i: F.get("_fields", F.lit(i))
    typed = split.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    field(0).alias("sensor_id"),
                    stamp_timestamp(field(1)).alias("ts"),
                    field(2).alias("device_id"),
                    signal_strength(field(3)).alias("rssi"),
                )
            )
        ),
    )
    accepted = (F.length("sensor_id") > 0) & F.col("ts").isNotNull() & (F.length("device_id") > 0)
    return typed.select(
        *[F.col(f"`{c}`") for c in lines.columns], F.coalesce(accepted, F.lit(False)).alias("accepted"), "sensor_id", "ts", "device_id", "rssi"
    )


def accepted_probes(parsed: DataFrame) -> DataFrame:
    """Typed probes of the accepted lines."""
    return parsed.where(F.col("accepted")).select(*PROBE_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines kept verbatim."""
    return parsed.where(~F.col("accepted")).select(*REJECT_COLUMNS)


def parse_probes(lines: DataFrame) -> DataFrame:
    return accepted_probes(parse_lines(lines))


def parse_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(parse_lines(lines))


def unarchived_probes(probes: DataFrame, archive: DataFrame) -> DataFrame:
    """``(seq, sensor_id, ts, device_id, rssi)``: each distinct probe that the
    archive lacks, with the first line that reports it.  Probes are the same if
    all four values are; a missing signal strength equals only a missing one."""
    same = ["sensor_id", "ts", "device_id", "rssi"]
    new = probes.groupBy(*same).agg(F.min("seq").alias("seq")).alias("new")
    stored = archive.alias("stored")
    match = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in same]
    return new.join(stored, match, "left_anti").select("seq", *same)
