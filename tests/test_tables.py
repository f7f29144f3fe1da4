"""Jobs over the stored tables checked by their laws rather than by a statement
of their rows: sketch bounds, approximate counts, history growth."""

import os
import uuid

from pyspark.sql import functions as F

from conftest import data_root
from fixtures import probes_df
from probeflow.operators.history import pairs_to_append
from probeflow.plans import archive, sketch
from probeflow.sinks.history_store import DeviceHistoryStore, input_tag

FOLDERS = ["sf0.001", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def test_bloom_probe_bounds(spark):
    for folder in FOLDERS:
        rows = sketch.bloom_probe(spark, _dir(folder))
        assert rows.where(F.col("in_history") & ~F.col("maybe_known")).count() == 0
        outsiders = rows.where(~F.col("in_history"))
        n = outsiders.count()
        if n:
            assert outsiders.where("maybe_known").count() / n <= 0.12


def test_bloom_accuracy_counts(spark):
    for folder in FOLDERS:
        r = sketch.bloom_accuracy(spark, _dir(folder)).collect()
        assert len(r) == 1
        probe = sketch.bloom_probe(spark, _dir(folder))
        assert r[0].outsider_pairs == probe.where(~F.col("in_history")).count()
        assert 0.0 <= r[0].false_hit_rate <= 0.12


def test_approximate_new_returning_bounds(spark):
    for folder in FOLDERS:
        exact = {(x.sensor_id, x.visit_date): x for x in archive.new_returning(spark, _dir(folder)).collect()}
        approx = {(x.sensor_id, x.visit_date): x for x in sketch.new_returning_approximate(spark, _dir(folder)).collect()}
        assert exact.keys() == approx.keys()
        for k, e in exact.items():
            a = approx[k]
            assert a.new_devices + a.returning_devices == e.new_devices + e.returning_devices
            assert a.new_devices <= e.new_devices


def test_history_append_is_idempotent(spark):
    rows = archive.history_append(spark, _dir("sf0.001"))
    assert rows.count() == rows.select("sensor_id", "device_id").distinct().count()


def test_second_append_finds_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/history-{uuid.uuid4().hex}"
    first, second = (archive.history_append(spark, _dir("sf0.001"), path) for _ in range(2))
    assert first.count() > 0 and second.count() == 0


def test_sensor_day_summary_laws(spark):
    rows = archive.sensor_day_summary(spark, _dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.in_store <= r.footfall <= r.unique_devices <= r.probe_count
        assert r.new_devices + r.returning_devices == r.unique_devices


def test_stream_bloom_update_finds_every_seen_pair(spark):
    from probeflow.operators import bloom
    from probeflow.plans import streams
    from probeflow.plans.common import Tables

    tables = Tables(spark, _dir("sf0.001"))
    sketch = streams.stream_bloom_update(spark, _dir("sf0.001"))
    assert sketch.count() <= bloom.DEFAULT_SPEC.num_words
    seen = tables.feed_probes().select("sensor_id", "device_id").distinct()
    stored = tables.device_history().where("sensor_id IS NOT NULL AND device_id IS NOT NULL").select("sensor_id", "device_id")
    both = seen.unionByName(stored).distinct()
    assert bloom.sketch_contains(both, sketch).where("NOT maybe_known").count() == 0


def test_history_keeps_the_pairs_of_every_input(spark, scratch_dir):
    root = f"{scratch_dir}/history-{uuid.uuid4().hex}"
    probes = probes_df(spark)
    months = {"/landing/march": probes.where("sensor_id = 'A'"), "/landing/april": probes}
    for path in [*months, *months]:
        store = DeviceHistoryStore(spark, root)
        tag = input_tag("probes", path)
        store.append(pairs_to_append(months[path], store.read()), tag)
    pairs = [(r.sensor_id, r.device_id) for r in DeviceHistoryStore(spark, root).read().collect()]
    assert len(pairs) == len(set(pairs)) == probes.select("sensor_id", "device_id").distinct().count()
