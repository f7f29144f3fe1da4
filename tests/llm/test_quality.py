"""Quality scores: accuracy on texts held out, and odd rows."""

import random

import pyarrow as pa

from probeflow.llm.quality import held_out, learn_quality, statistics, with_score, with_statistics
from probeflow.llm.text import accepted
from texts import none, odd


def made_up(spark, number=600):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(number):
        words = [word() for _ in range(draw.randint(8, 200))]
        good = i % 3 > 0
        text = " ".join(words).capitalize() + "." if good else " ".join(w + "$$$" for w in words) if i % 2 else " ".join(words[:3] * 30)
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_accuracy(spark):
    docs = made_up(spark)
    model, known = learn_quality(docs, docs)
    scored = with_score(known, model).join(docs, "doc_id").where(held_out("doc_id")).collect()
    assert len(scored) > 150
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) / len(scored) > 0.97


def test_odd_rows(spark):
    docs = made_up(spark, 60)
    labels = docs.unionByName(docs).selectExpr("doc_id", "quality").union(spark.sql("select 1L, null union all select 999999L, 1"))
    model, _ = learn_quality(docs, labels)
    rows = with_score(with_statistics(odd(spark)), model).collect()
    assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.row in (1, 2)}) == 1
    model, known = learn_quality(none(spark), labels.limit(0))
    assert with_score(known, model).count() == 0
    assert all(0 <= r.score <= 1 for r in with_score(with_statistics(odd(spark)), model).collect())


def test_statistics_do_not_depend_on_neighbours():
    texts = ["x a x", "b a", "x a x", "", None, "a a a", "x a x", "a\nx a x a"]
    together = statistics(pa.array(texts, pa.string()))
    for text, found in zip(texts, together):
        assert (statistics(pa.array([text], pa.string()))[0] == found).all()


def test_own_columns_pass_through(spark):
    docs = made_up(spark, 60).selectExpr("doc_id", "text", "quality", "doc_id as features", "'own' as score", "1 as `a.b`")
    model, _ = learn_quality(docs, docs)
    kept = accepted(docs, "text", lambda texts: with_score(with_statistics(texts), model), "score >= 0.5")
    assert kept.columns == docs.columns
    assert 0 < kept.count() < 60 and kept.where("features <> doc_id or score <> 'own'").count() == 0
