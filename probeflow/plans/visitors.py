"""Jobs about visitors over the archive and the feed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probeflow import schemas
from probeflow.operators import dwell, reports, visitors, visits
from probeflow.plans.common import Tables, run_dir, write_report
from probeflow.sinks.tables import create_table, read_table


def visitor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per day, week and month, for each sensor and for all together."""
    return visitors.visitor_reach(Tables(spark, tables_dir).every_probe())


def staff_devices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Devices that stay at a sensor for hours on several days.  Writes their list
    to ``staff`` and the dwell report without their visits to ``dwell_report``,
    both below ``root`` or in a folder of this run."""
    t = Tables(spark, tables_dir)
    root = root or run_dir(spark, "staff_devices")
    create_table(visits.hourly_visits(t.every_probe()), root + "/hourly_visits")
    hourly = read_table(spark, root + "/hourly_visits", schemas.HOURLY_VISITS)
    found = visitors.staff_devices(hourly)
    found.write.mode("errorifexists").parquet(root + "/staff")
    staff = read_table(spark, root + "/staff", found.schema)
    customers = visits.joined_hours(hourly).join(staff, visits.PAIR, "left_anti")
    write_report(reports.daily_dwell(dwell.classify_dwell(customers)), root + "/dwell_report", schemas.DWELL_REPORT)
    return staff
