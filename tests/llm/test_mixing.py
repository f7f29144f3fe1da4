"""Source mixes: targets by hand, exact budgets, and odd rows."""

from pyspark.sql import functions as F

from probeflow.llm.mixing import mix, mixed_documents
from texts import none, odd


def test_targets_and_budgets(spark):
    rows = [(i, s, size) for s, n, size in (("a", 50, 10), ("b", 3000, 7), ("c", 20, 31), (None, 9, 100)) for i in range(n)]
    rows += [(1, "d", 0), (2, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix(docs)
    by = {r.source: r for r in found.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = 1.5 * (500 + 21000 + 620 + 900)
    assert (by["a"].target, by["c"].target, by[None].target, by["d"].target) == (1000, 1240, 1800, 0)
    assert abs(by["b"].target - (total - 4040)) < 1e-6
    assert all(int(r.target) == (r.taken or 0) for r in by.values())
    assert found.where("taken > 2 * size").count() == 0
    assert sorted(found.collect(), key=str) == sorted(mix(docs.repartition(5)).collect(), key=str)


def test_odd_rows(spark):
    made = mixed_documents(odd(spark))
    words = made.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)))).alias("n")).first().n
    targets = made.select("source", "target").distinct().collect()
    assert words == sum(int(r.target) for r in targets)
    assert made.where("doc_id in (1, 2, 3)").count() == 0
    assert mixed_documents(none(spark)).count() == 0
