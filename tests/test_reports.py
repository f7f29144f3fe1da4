"""Reports on a hand-made day of probes, in both readings: the stated metric
(exact) and the per-batch values the original jobs stored (peaks)."""

from fixtures import as_dict, history_df, probes_df
from probeflow.operators import dwell, history, peaks, reports, visits

DAY = ["sensor_id", "visit_date"]
HOUR = ["sensor_id", "visit_date", "visit_hour"]


def test_daily_traffic(spark):
    got = as_dict(reports.daily_traffic(visits.daily_visits(probes_df(spark))), DAY, ["probe_count", "unique_devices"])
    assert got == {("A", "2017-03-07"): (12, 5), ("A", "2017-03-08"): (2, 2), ("B", "2017-03-07"): (2, 1)}


def test_hourly_traffic(spark):
    got = as_dict(reports.hourly_traffic(visits.hourly_visits(probes_df(spark))), HOUR, ["probe_count", "unique_devices"])
    assert got == {
        ("A", "2017-03-07", "10"): (9, 3),
        ("A", "2017-03-07", "11"): (2, 1),
        ("A", "2017-03-07", "23"): (1, 1),
        ("A", "2017-03-08", "0"): (1, 1),
        ("A", "2017-03-08", "9"): (1, 1),
        ("B", "2017-03-07", "10"): (2, 1),
    }


def test_daily_dwell_truncates_twice(spark):
    got = as_dict(
        reports.daily_dwell(dwell.classify_dwell(visits.daily_visits(probes_df(spark)))),
        DAY,
        ["footfall", "in_store", "avg_dwell_minutes"],
    )
    # (10 + 1 + 27) div 3 = 12; rounding would give 13.
    assert got == {("A", "2017-03-07"): (3, 2, 12), ("A", "2017-03-08"): (0, 0, 0), ("B", "2017-03-07"): (1, 0, 9)}


def test_dwell_thresholds(spark):
    c = dwell.classify_dwell(visits.daily_visits(probes_df(spark)))
    got = as_dict(c, ["sensor_id", "visit_date", "device_id"], ["dwell_minutes", "is_footfall", "is_in_store"])
    assert got[("A", "2017-03-07", "d2")] == (0, False, False)  # 59 s
    assert got[("A", "2017-03-07", "d3")] == (1, True, False)  # 60 s
    assert got[("A", "2017-03-07", "d1")] == (10, True, True)  # 600 s
    assert got[("B", "2017-03-07", "d1")] == (9, True, False)  # 599 s
    assert got[("A", "2017-03-07", "d4")] == (27, True, True)  # out of order


def test_new_returning(spark):
    flagged = history.flag_visits(visits.daily_visits(probes_df(spark)), history.known_pairs(history_df(spark)))
    got = as_dict(reports.new_returning(flagged), DAY, ["new_devices", "returning_devices"])
    assert got == {("A", "2017-03-07"): (4, 1), ("A", "2017-03-08"): (1, 1), ("B", "2017-03-07"): (1, 0)}


def test_history_append_then_rerun_appends_nothing(spark):
    probes = probes_df(spark)
    stored = history_df(spark)
    added = history.pairs_to_append(probes, stored)
    got = as_dict(added, ["sensor_id", "device_id"], ["first_seen"])
    assert {k: str(v[0])[:19] for k, v in got.items()} == {
        ("A", "d1"): "2017-03-07 10:00:00",
        ("A", "d3"): "2017-03-07 10:00:10",
        ("B", "d1"): "2017-03-07 10:00:20",
        ("A", "d4"): "2017-03-07 11:03:00",
        ("A", "d5"): "2017-03-07 23:59:50",
        ("A", "d6"): "2017-03-08 09:00:00",
    }
    assert history.pairs_to_append(probes, stored.unionByName(added)).count() == 0
    again = history.flag_visits(visits.daily_visits(probes), history.known_pairs(stored.unionByName(added)))
    assert as_dict(reports.new_returning(again), DAY, ["new_devices", "returning_devices"])[("A", "2017-03-07")] == (4, 1)


def test_unknown_first_seen_is_never_new(spark):
    stored = history_df(spark, [("A", "d1", None)])
    flagged = history.flag_new_devices(visits.daily_visits(probes_df(spark)), stored)
    rows = {(r.sensor_id, r.device_id): r for r in flagged.collect()}
    assert rows[("A", "d1")].in_history and not rows[("A", "d1")].is_new


def test_peaks_as_written(spark):
    state = peaks.running_visit_state(probes_df(spark), history_df(spark))
    assert as_dict(peaks.peak_daily_traffic(state), DAY, ["probe_count", "unique_devices"]) == {
        ("A", "2017-03-07"): (9, 4),
        ("A", "2017-03-08"): (2, 2),
        ("B", "2017-03-07"): (2, 1),
    }
    assert as_dict(peaks.peak_daily_dwell(state), DAY, ["footfall", "in_store", "avg_dwell_minutes"]) == {
        ("A", "2017-03-07"): (2, 2, 10),
        ("A", "2017-03-08"): (0, 0, 0),
        ("B", "2017-03-07"): (1, 0, 9),
    }
    assert as_dict(peaks.peak_new_returning(state), DAY, ["new_devices", "returning_devices"]) == {
        ("A", "2017-03-07"): (3, 1),
        ("A", "2017-03-08"): (1, 1),
        ("B", "2017-03-07"): (1, 0),
    }
    hourly = as_dict(peaks.peak_hourly_traffic(peaks.running_hourly_counts(probes_df(spark))), HOUR, ["probe_count", "unique_devices"])
    assert hourly[("A", "2017-03-07", "10")] == (9, 4)
    assert hourly[("A", "2017-03-07", "11")] == (3, 2)


def test_peak_per_batch_rows_reproduce_the_maximum(spark):
    state = peaks.running_visit_state(probes_df(spark), with_new_flag=False)
    rows = peaks.batch_dwell_rows(state)
    rebuilt = rows.groupBy(*DAY).agg({"footfall": "max", "in_store": "max", "avg_dwell_minutes": "max"})
    direct = as_dict(peaks.peak_daily_dwell(state), DAY, ["footfall", "in_store", "avg_dwell_minutes"])
    got = as_dict(rebuilt, DAY, ["max(footfall)", "max(in_store)", "max(avg_dwell_minutes)"])
    assert got == direct


def test_exact_reports_ignore_row_order_and_split(spark):
    probes = probes_df(spark)
    a = as_dict(reports.daily_traffic(visits.daily_visits(probes)), DAY, ["probe_count", "unique_devices"])
    b = as_dict(
        reports.daily_traffic(visits.daily_visits(probes.orderBy("device_id").repartition(5))),
        DAY,
        ["probe_count", "unique_devices"],
    )
    assert a == b
