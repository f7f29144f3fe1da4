"""A lasting archive that the feed lands in."""

import glob
import uuid

from conftest import data_root
from probeflow.plans.feed import archive_feed


def test_a_second_landing_adds_nothing(spark, scratch_dir):
    tables, path = f"{data_root()}/sf0.001", f"{scratch_dir}/archive-{uuid.uuid4().hex}"
    before = spark.read.parquet(f"{tables}/probe_archive.parquet").count()
    added = archive_feed(spark, tables, path).count()
    assert added > 0 and spark.read.parquet(path).count() == before + added
    october = set(glob.glob(f"{path}/visit_date=2026-10-*/*.parquet"))
    assert archive_feed(spark, tables, path).count() == 0
    assert spark.read.parquet(path).count() == before + added
    assert set(glob.glob(f"{path}/visit_date=2026-10-*/*.parquet")) == october
