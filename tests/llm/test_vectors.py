"""Nearest vectors against all inner products, with ties and unusable vectors."""

import math

import numpy as np

from probeflow.llm.vectors import nearest


def by_hand(rows, queries, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own in queries:
        query = dict(usable)[own]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != own and len(v) == len(query))
        out += [(own, rank, i, min(-s, 2**63 - 1)) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_nearest(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.standard_normal(6).tolist()) for i in range(900)]
    rows += [(i, rows[20][1]) for i in range(900, 1400)]  # a third are copies
    rows += [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [math.inf] * 6), (None, [1.0] * 6), (2004, [1.0, 2.0]), (2005, [1e15] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for block in (4096, 7):
        found = nearest(vectors, vectors.where("vec_id % 50 = 0"), block=block)
        queries = [i for i, v in rows if i is not None and i % 50 == 0 and v]
        assert sorted(map(tuple, found.collect())) == by_hand(rows, queries, 5)
    assert nearest(vectors, vectors.where("vec_id = 2004")).count() == 0
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_only_the_own_row_is_left_out(spark):
    rows = [(1, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    found = sorted(map(tuple, nearest(vectors, vectors.where("vec_id = 1"), k=3, scale=1).collect()))
    one = [(1, 1, 2, 3), (1, 2, 1, 2), (1, 3, 1, 1)]
    two = [(1, 1, 2, 6), (1, 2, 1, 2), (1, 3, 1, 2)]
    assert found == sorted(one + one + two)
