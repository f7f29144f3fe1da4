"""Every job that has a DuckDB statement of its result must return exactly the
same rows, on the smallest tables and on the copy with nulls and repeats."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows, spark_rows
from conftest import data_root
from probeflow.plans.catalog import JOBS
from probeflow.plans.oracle import oracle_queries

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if n in JOBS)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    got = spark_rows(JOBS[name](spark, tables))
    want = duckdb_rows(tables, SQL[name])
    assert_same_rows(got, want, f"{name} on {folder}")


def test_every_statement_names_a_job():
    assert set(SQL) <= set(JOBS)
