"""Explicit schemas of every table the jobs read or write.

Sensor and device ids are opaque text compared exactly; times are instants
(``TIMESTAMP``), interpreted in UTC by the jobs.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feed: one text line per probe, in arrival order.
PROBE_LINES = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("received_at", TimestampType()),
    ("value", StringType()),
)

# Typed probes, as landed by batch upload or produced by the line parser.
PROBE_ARCHIVE = _schema(
    ("sensor_id", StringType()),
    ("ts", TimestampType()),
    ("device_id", StringType()),
    ("rssi", IntegerType()),
)

# The archive in folders by UTC date.
DATED_ARCHIVE = StructType([*PROBE_ARCHIVE.fields, StructField("visit_date", DateType(), True)])

PROBES = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("sensor_id", StringType()),
    ("ts", TimestampType()),
    ("device_id", StringType()),
    ("rssi", IntegerType()),
)

# Probes added to the archive, with the feed line that first reported them.
ARCHIVED_PROBES = _schema(
    ("seq", LongType()),
    ("sensor_id", StringType()),
    ("ts", TimestampType()),
    ("device_id", StringType()),
    ("rssi", IntegerType()),
)

REJECTS = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("value", StringType()),
)

DEVICE_HISTORY = _schema(
    ("sensor_id", StringType()),
    ("device_id", StringType()),
    ("first_seen", TimestampType()),
)

VISITS = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("device_id", StringType()),
    ("probe_count", LongType()),
    ("first_ts", TimestampType()),
    ("last_ts", TimestampType()),
)

HOURLY_VISITS = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("visit_hour", IntegerType()),
    ("device_id", StringType()),
    ("probe_count", LongType()),
    ("first_ts", TimestampType()),
    ("last_ts", TimestampType()),
)

TRAFFIC_REPORT = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("probe_count", LongType()),
    ("unique_devices", LongType()),
)

HOURLY_REPORT = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("visit_hour", IntegerType()),
    ("probe_count", LongType()),
    ("unique_devices", LongType()),
)

DWELL_REPORT = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("footfall", LongType()),
    ("in_store", LongType()),
    ("avg_dwell_minutes", LongType()),
)

NEWOLD_REPORT = _schema(
    ("sensor_id", StringType()),
    ("visit_date", DateType()),
    ("new_devices", LongType()),
    ("returning_devices", LongType()),
)

# Generic event log that can stand in for probes (see sources.events).
EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

# Key columns and measures of each stored report table.
REPORTS = {
    "traffic_report": (TRAFFIC_REPORT, ["sensor_id", "visit_date"], ["probe_count", "unique_devices"]),
    "hourly_report": (
        HOURLY_REPORT,
        ["sensor_id", "visit_date", "visit_hour"],
        ["probe_count", "unique_devices"],
    ),
    "dwell_report": (
        DWELL_REPORT,
        ["sensor_id", "visit_date"],
        ["footfall", "in_store", "avg_dwell_minutes"],
    ),
    "newold_report": (NEWOLD_REPORT, ["sensor_id", "visit_date"], ["new_devices", "returning_devices"]),
}
