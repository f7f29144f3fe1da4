"""Near duplicates: fingerprints and links against brute force, and odd rows."""

import os

import numpy as np
import pytest
import xxhash

from probeflow.llm.components import connected_components
from probeflow.llm.simhash import fingerprint, gray_rank, linked, merge, near_duplicates, without_near_duplicates
from texts import SCHEMA, none, odd


def test_fingerprint():
    text = "The cat  sat\non THE mat again " * 60
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), seed=42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 4) == expected
    assert fingerprint(b" \n", 4) == 0
    assert fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest(b"two words", seed=42)


@pytest.mark.parametrize("flips", range(5))
def test_index_keeps_every_link(flips):
    random = np.random.default_rng(flips)
    prints = np.repeat(random.integers(0, 2**63, 5, dtype=np.uint64), [700, 90, 40, 20, 5])
    for _ in range(flips):
        prints = prints ^ (np.uint64(1) << random.integers(0, 64, len(prints)).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, random.integers(0, 2**63, 300, dtype=np.uint64)]))
    prints = prints[np.argsort(gray_rank(prints))]
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert (linked(np.zeros(len(prints), np.int64), prints, 4) == merge(np.arange(len(prints)), *near)).all()


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 60: 50}


def test_odd_rows(spark):
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(odd(spark)).collect())
    assert found == [(0, 4), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5), (6, 4)]
    assert near_duplicates(none(spark)).count() == 0
    kept = without_near_duplicates(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_small_buckets_are_searched_too():
    random = np.random.default_rng(8)
    bucket = np.repeat(np.arange(900), random.integers(1, 12, 900))
    prints = random.integers(0, 2**63, 900, dtype=np.uint64)[bucket]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << random.integers(0, 64, len(prints)).astype(np.uint64))
    order = np.lexsort((gray_rank(prints), bucket))
    prints = prints[order]
    near = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4) & (bucket[:, None] == bucket[None, :])
    assert (linked(bucket, prints, 4) == merge(np.arange(len(prints)), *np.nonzero(near))).all()


def test_groups_of_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = near_duplicates(docs).orderBy("doc_id").collect()
    prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    label = merge(np.arange(len(rows)), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4))
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in label]
    assert len(set(label.tolist())) < len(rows)


def test_different_texts_with_one_id_stay(spark):
    words = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    one, other, third = " ".join(words), " ".join(words[::-1]), " ".join(w * 2 for w in words)
    rows = [(1, one), (1, other), (1, one), (2, other), (None, one), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "a", None, n) for n, (i, t) in enumerate(rows)], SCHEMA)
    kept = without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (1, other), (0, third)])
