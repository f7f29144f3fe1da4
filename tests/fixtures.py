"""Small hand-made inputs with known answers.  Ids are short stand-ins for
MAC addresses; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# (seq, batch_id, sensor, time, device); signal is -60 throughout.
VISIT_PROBES = [
    (1, 0, "A", "2017-03-07 10:00:00", "d1"),
    (2, 0, "A", "2017-03-07 10:00:00", "d2"),
    (3, 0, "A", "2017-03-07 10:00:10", "d3"),
    (4, 0, "A", "2017-03-07 10:00:20", "d1"),
    (5, 0, "B", "2017-03-07 10:00:20", "d1"),
    (6, 1, "A", "2017-03-07 10:00:59", "d2"),
    (7, 1, "A", "2017-03-07 10:01:10", "d3"),
    (8, 1, "A", "2017-03-07 10:09:59", "d1"),
    (9, 2, "A", "2017-03-07 10:10:00", "d1"),
    (10, 2, "A", "2017-03-07 10:10:00", "d1"),
    (11, 2, "B", "2017-03-07 10:10:19", "d1"),
    (12, 3, "A", "2017-03-07 11:30:00", "d4"),
    (13, 3, "A", "2017-03-07 11:03:00", "d4"),
    (14, 3, "A", "2017-03-07 23:59:50", "d5"),
    (15, 4, "A", "2017-03-08 00:00:10", "d5"),
    (16, 4, "A", "2017-03-08 09:00:00", "d6"),
]

STORED_HISTORY = [
    ("A", "d2", "2017-03-01 08:00:00"),
    ("B", "d3", "2017-03-02 09:00:00"),
]


def probes_df(spark: SparkSession):
    rows = [(seq, b, s, t(ts), d, -60) for seq, b, s, ts, d in VISIT_PROBES]
    return spark.createDataFrame(
        rows, "seq long, batch_id long, sensor_id string, ts timestamp, device_id string, rssi int"
    )


def history_df(spark: SparkSession, rows=STORED_HISTORY):
    return spark.createDataFrame(
        [(s, d, t(f) if f else None) for s, d, f in rows], "sensor_id string, device_id string, first_seen timestamp"
    )


def lines_df(spark: SparkSession, values):
    rows = [(i + 1, 0, t("2017-03-07 10:00:00"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, batch_id long, received_at timestamp, value string")


def as_dict(df, keys, values):
    out = {}
    for r in df.collect():
        k = tuple(str(r[c]) for c in keys)
        out[k] = tuple(r[c] for c in values)
    return out
