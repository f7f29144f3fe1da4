"""Report merges and the Bloom-filter sketch."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fixtures import as_dict
from probeflow.functions.bloom import BloomSpec
from probeflow.operators import bloom, merge
from probeflow.sinks.report_table import ReportTable

KEYS = ["sensor_id", "visit_date"]
MEASURES = ["footfall", "in_store", "avg_dwell_minutes"]
D7, D8 = dt.date(2017, 3, 7), dt.date(2017, 3, 8)


def _dwell(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, visit_date date, footfall long, in_store long, avg_dwell_minutes long")


def test_high_water_merge_keeps_each_larger_measure(spark):
    stored = _dwell(spark, [("A", D7, 5, 1, 20), ("B", D7, 1, 0, 9)])
    incoming = _dwell(spark, [("A", D7, 3, 2, 12), ("A", D8, 0, 0, 0)])
    once = merge.high_water_merge(stored, incoming, KEYS, MEASURES)
    twice = merge.high_water_merge(once, incoming, KEYS, MEASURES)
    want = {("A", "2017-03-07"): (5, 2, 20), ("A", "2017-03-08"): (0, 0, 0), ("B", "2017-03-07"): (1, 0, 9)}
    assert as_dict(once, KEYS, MEASURES) == want
    assert as_dict(twice, KEYS, MEASURES) == want


def test_upsert_replaces_whole_rows(spark):
    stored = _dwell(spark, [("A", D7, 5, 1, 20), ("B", D7, 1, 0, 9)])
    incoming = _dwell(spark, [("A", D7, 3, 2, 12), ("A", D8, 0, 0, 0)])
    got = as_dict(merge.upsert(stored, incoming, KEYS, MEASURES), KEYS, MEASURES)
    assert got == {("A", "2017-03-07"): (3, 2, 12), ("A", "2017-03-08"): (0, 0, 0), ("B", "2017-03-07"): (1, 0, 9)}


def test_report_table_rewrites_only_touched_dates(spark):
    root = tempfile.mkdtemp(prefix="report-")
    table = ReportTable(spark, root + "/dwell_report", "dwell_report").create(
        _dwell(spark, [("A", D7, 5, 1, 20), ("B", D7, 1, 0, 9), ("C", dt.date(2017, 3, 1), 7, 7, 7)])
    )
    incoming = _dwell(spark, [("A", D7, 3, 2, 12), ("A", D8, 0, 0, 0)])
    table.upsert(incoming)
    table.upsert(incoming)
    got = as_dict(table.read(), KEYS, MEASURES)
    assert got == {
        ("A", "2017-03-07"): (3, 2, 12),
        ("A", "2017-03-08"): (0, 0, 0),
        ("B", "2017-03-07"): (1, 0, 9),
        ("C", "2017-03-01"): (7, 7, 7),
    }
    table.high_water_merge(_dwell(spark, [("A", D7, 9, 0, 0)]))
    assert as_dict(table.read(), KEYS, MEASURES)[("A", "2017-03-07")] == (9, 2, 12)


def test_audit_flags_differences(spark):
    stored = _dwell(spark, [("A", D7, 5, 1, 20), ("B", D7, 1, 0, 9), ("Z", dt.date(2017, 1, 1), 1, 1, 1)])
    computed = _dwell(spark, [("A", D7, 5, 1, 20), ("B", D7, 2, 0, 9), ("C", D7, 1, 1, 1)])
    rows = {r.sensor_id: r.matches for r in merge.audit(stored, computed, KEYS, MEASURES).collect()}
    assert rows == {"A": True, "B": False, "C": False}


def test_sizing_matches_the_textbook_formula():
    spec = BloomSpec(1_000_000, 0.1)
    assert spec.num_bits == 4_792_530 and spec.num_hashes == 3


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_small_filters_find_their_members(spark):
    spec = BloomSpec(1000, 0.1)
    members = _one_col(spark, ["Just", "a", "test."])
    sketch = bloom.build_sketch(members, spec, key_cols=["k"])
    hits = bloom.sketch_contains(members, sketch, spec, key_cols=["k"])
    assert all(r.maybe_known for r in hits.collect())
    spec2 = BloomSpec(1000, 0.01)
    members2 = _one_col(spark, [f"test{i}" for i in range(1, 101)])
    sketch2 = bloom.build_sketch(members2, spec2, key_cols=["k"])
    assert bloom.sketch_contains(_one_col(spark, ["test2"]), sketch2, spec2, key_cols=["k"]).first().maybe_known


def test_no_false_negatives_and_bounded_false_hits(spark):
    spec = BloomSpec(1_000_000, 0.1)
    n = 200_000
    members = spark.range(n).select(F.lit("A").alias("sensor_id"), F.col("id").cast("string").alias("device_id"))
    sketch = bloom.build_sketch(members, spec)
    assert sketch.count() <= spec.num_words
    found = bloom.sketch_contains(members, sketch, spec)
    assert found.where(~F.col("maybe_known")).count() == 0
    outsiders = spark.range(n, n + 50_000).select(
        F.lit("A").alias("sensor_id"), F.col("id").cast("string").alias("device_id")
    )
    rate = bloom.sketch_contains(outsiders, sketch, spec).where("maybe_known").count() / 50_000
    assert rate <= spec.expected_false_hit_rate(n) + 0.02


def test_sketch_merge_is_a_union(spark):
    spec = BloomSpec(1000, 0.1)
    a = bloom.build_sketch(_one_col(spark, ["x", "y"]), spec, key_cols=["k"])
    b = bloom.build_sketch(_one_col(spark, ["z"]), spec, key_cols=["k"])
    both = bloom.merge_sketches(a, b)
    hits = bloom.sketch_contains(_one_col(spark, ["x", "y", "z"]), both, spec, key_cols=["k"])
    assert all(r.maybe_known for r in hits.collect())
