"""Tables that grow by many inputs, and an archive that lands in parts."""

import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_root
from fixtures import history_df, probes_df
from probeflow import schemas
from probeflow.operators.visits import VISIT_KEY, daily_visits
from probeflow.plans import archive, landings
from probeflow.plans.streams import daily_measures
from probeflow.sinks.folders import names
from probeflow.sinks.growing import FAN, GrowingTable
from probeflow.sinks.history_store import DeviceHistoryStore
from probeflow.streaming.jobs import VisitStream


def test_many_small_inputs_are_read_from_few_folders(spark, scratch_dir):
    path, how = f"{scratch_dir}/grow-{uuid.uuid4().hex}", {"probe_count": "sum", "first_ts": "min", "last_ts": "max"}
    visits = daily_visits(probes_df(spark)).coalesce(1).persist()
    inputs = 2 * FAN + 3
    for epoch in range(inputs):
        table = GrowingTable(spark, path, schemas.VISITS, VISIT_KEY, how)
        table.merge("feed", before=epoch)
        for _ in range(1 + (epoch == FAN)):  # one input is done twice
            table.add(visits, "feed", epoch)
    assert len(table._parts("feed")) == 2 + 3
    assert_same_rows(spark_rows(table.read()), spark_rows(visits.withColumn("probe_count", F.col("probe_count") * inputs)))
    assert_same_rows(spark_rows(table.read(without=("feed", inputs - 1))), spark_rows(visits.withColumn("probe_count", F.col("probe_count") * (inputs - 1))))
    assert len(names(spark, path)) == 1


def test_totals_follow_a_first_date_that_moves(spark, scratch_dir):
    # d5 is heard on the 8th first; its late probe of the 7th makes it new on that day instead.
    root = f"{scratch_dir}/moved-{uuid.uuid4().hex}"
    probes, counts = probes_df(spark), []
    for name, rows in (("late", probes.where("seq >= 15")), ("early", probes.where("seq < 15")), ("late", probes.where("seq >= 15"))):
        job = VisitStream(spark, root, history=DeviceHistoryStore(spark, root + "/history", history_df(spark)))
        job.take_in(daily_visits(rows), name)
        counts.append({(r.sensor_id, r.visit_date.day): (r.new_devices, r.returning_devices) for r in job.new_returning().collect()})
    assert counts[0] == {("A", 8): (2, 0)}
    assert counts[1] == counts[2] == {("A", 7): (4, 1), ("A", 8): (1, 1), ("B", 7): (1, 0)}
    assert job.history.appended().count() == 6


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_landed_weeks_give_the_reports_of_one_run(spark, scratch_dir, folder):
    tables, root = f"{data_root()}/{folder}", f"{scratch_dir}/weeks-{uuid.uuid4().hex}"
    first = landings.weekly_landings(spark, tables, root).collect()
    again = landings.weekly_landings(spark, tables, root).collect()
    assert sum(r.new_pairs for r in first) == archive.history_append(spark, tables).count()
    assert all(r.new_pairs == 0 and r.history_pairs == first[-1].history_pairs for r in again)
    t = landings.Tables(spark, tables)
    job = VisitStream(spark, root + "/daily", history=landings.history_store(t, "landings", root + "/device_history"))
    summary = archive.sensor_day_summary(spark, tables)
    assert_same_rows(spark_rows(daily_measures(job).select(summary.columns)), spark_rows(summary))
