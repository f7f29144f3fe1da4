"""Visitors at the same moment, moves between sensors and returns in later weeks,
on made-up probes with known answers."""

from fixtures import as_dict, history_df, t
from probeflow.operators import dwell, journeys, visits


def probes(spark, rows):
    return spark.createDataFrame([(s, t(ts), d) for s, ts, d in rows], "sensor_id string, ts timestamp, device_id string")


def test_who_leaves_is_still_present_at_that_moment(spark):
    stays = [("d1", "10:00:00", "10:20:00"), ("d2", "10:20:00", "10:40:00"), ("d3", "10:30:00", "10:50:00"), ("d4", "10:20:00", "10:21:00")]
    rows = [("A", f"2017-03-07 {at}", d) for d, *times in stays for at in times] + [("B", "2017-03-07 10:00:00", "d1")]
    got = as_dict(
        journeys.peak_presence(dwell.classify_dwell(visits.daily_visits(probes(spark, rows)))),
        ["sensor_id"],
        ["max_present", "reached_at"],
    )
    assert got[("A",)][0] == 2 and str(got[("A",)][1]) == "2017-03-07 10:20:00"
    assert got[("B",)] == (0, None)


def test_moves_follow_the_first_probe_at_each_sensor(spark):
    rows = [
        ("A", "2017-03-07 10:00:00", "AA"),
        ("B", "2017-03-07 10:05:00", "aa"),
        ("A", "2017-03-07 10:10:00", "aa"),
        ("A", "2017-03-08 10:00:00", "aa"),
        ("B", "2017-03-08 10:00:00", "AA"),
        ("C", "2017-03-09 10:00:00", "aa"),
    ]
    got = as_dict(journeys.sensor_flows(probes(spark, rows)), ["from_sensor_id", "to_sensor_id"], ["moves", "devices"])
    assert got == {("A", "B"): (2, 1)}


def test_cohorts_count_devices_that_never_return(spark):
    rows = [("A", "2017-03-05 23:59:59", "d1"), ("A", "2017-03-06 00:00:00", "d1"), ("A", "2017-03-14 09:00:00", "d3")]
    stored = history_df(spark, [("A", "d2", "2017-03-01 08:00:00"), ("A", "d3", None)])
    got = as_dict(
        journeys.visitor_retention(probes(spark, rows), stored), ["first_week", "weeks_later"], ["devices", "cohort_size"]
    )
    assert got == {("2017-02-27", "0"): (1, 2), ("2017-02-27", "1"): (1, 2)}
