"""Line parsing: which lines become probes and which go to quarantine.
The lines are made up for the test."""

import datetime as dt

from fixtures import lines_df
from probeflow.operators import parse

LINES = [
    "e4:95:6e:4e:e9:01\t2017-03-07 14:52:54\t0c:1d:af:43:fd:cc\t-84",
    "A\t2017-03-07 10:00:00\td1",
    "A\t2017-03-07 10:00:00\td1\tweak\textra",
    "A\t2017-03-07T10:00:00.123\td1\t-60",
    "A\t2017-03-07 10:00:00\td1\t -71\r",
    "A\t2017-03-07 10:00:00\td1\t99999999999",
    "A\t2017-03-07\td1\t-60",
    "A\t2017-02-30 10:00:00\td1\t-60",
    "A\t2017-03-07 24:00:00\td1\t-60",
    "A\t2017-03-07 10:00:60\td1\t-60",
    "A\t2017-03-07  10:00:00\td1\t-60",
    "A\t2017-03-07 10:00\td1\t-60",
    "A\t2017-03-07 10:00:00\t\t-60",
    "\t2017-03-07 10:00:00\td1\t-60",
    "A\t2017-03-07 10:00:00",
    "",
    "sensor restarted ✓",
]


def test_accept_and_reject(spark):
    parsed = parse.parse_lines(lines_df(spark, LINES))
    probes = {r.seq: r for r in parse.accepted_probes(parsed).collect()}
    rejects = {r.seq: r.value for r in parse.rejected_lines(parsed).collect()}
    assert sorted(probes) == [1, 2, 3, 4, 5, 6]
    assert set(rejects) == set(range(7, 18))
    assert set(probes).isdisjoint(rejects)
    assert probes[1].rssi == -84 and probes[1].device_id == "0c:1d:af:43:fd:cc"
    assert probes[2].rssi is None and probes[3].rssi is None
    assert probes[5].rssi == -71 and probes[6].rssi is None
    stamp = probes[4].ts.replace(tzinfo=None) if probes[4].ts.tzinfo else probes[4].ts
    assert (stamp.minute, stamp.second, stamp.microsecond) == (0, 0, 0)
    assert rejects[16] == "" and rejects[17] == LINES[16]


def test_time_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = parse.parse_probes(lines_df(spark, [LINES[0]]))
        secs = df.selectExpr("unix_seconds(ts) AS s").collect()[0].s
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = dt.datetime(2017, 3, 7, 14, 52, 54, tzinfo=dt.timezone.utc).timestamp()
    assert secs == int(expected)
