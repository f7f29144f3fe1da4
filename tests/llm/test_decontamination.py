"""Benchmark passages: the index against a plain search, and odd rows."""

import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from probeflow.llm.decontamination import find_benchmark_passages, match, phrases
from texts import LONG, none, odd


def by_hand(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    hit, found = set(), set()
    for name, item in items:
        parts = item.split()
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if parts else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == parts[start : start + size]:
                    hit |= set(range(at, at + size))
                    found.add(name)
    return hit, found


@pytest.mark.parametrize("seed", range(20))
def test_index_finds_what_a_plain_search_finds(seed):
    draw = random.Random(seed)
    text = lambda n: " ".join(draw.choice("abcdé") for _ in range(n))
    items = [(str(i), text(draw.randint(0, 9))) for i in range(6)]
    docs = [text(draw.randint(0, 80)) for _ in range(8)]
    _, _, words, hit, pairs = match(pa.array(docs), phrases(items, 4))
    found = defaultdict(set)
    for row, item in pairs.tolist():
        found[row].add(items[item][0])
    for row, doc in enumerate(docs):
        own = hit[words.row == row]
        assert (set(own.nonzero()[0].tolist()), found[row]) == by_hand(doc, items, 4)


def test_odd_rows(spark):
    items = spark.createDataFrame([(7, "ONE two three größe"), (8, None), (None, "sit amet lorem"), (9, "")], "item_id long, text string")
    rows = {r.row: r for r in find_benchmark_passages(odd(spark), items, window=3).collect()}
    assert find_benchmark_passages(odd(spark), items, window=3).count() == 8
    assert [rows[i].n_hit for i in (1, 2, 3, 4, 7)] == [0, 0, 0, 4, 4]
    assert rows[4].items == ["7"] and rows[6].items == []
    assert rows[6].n_words == 150_000 and rows[6].n_hit == 3 * 29_999
    text = "One two, three! Größe ñandú."
    assert text[rows[4].spans[0].start : rows[4].spans[0].end] == "One two, three! Größe"
    assert LONG[rows[6].spans[0].start :].startswith("sit amet")


def test_blocks_and_empty_tables(spark):
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one two three", "two three größe", "x y z"])], "item_id long, text string")
    whole = find_benchmark_passages(odd(spark), items, window=3).select("row", "n_hit", "items", "spans")
    blocks = find_benchmark_passages(odd(spark), items, window=3, block_bytes=5).select("row", "n_hit", "items", "spans")
    assert sorted(whole.collect()) == sorted(blocks.collect())
    assert find_benchmark_passages(none(spark), items).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(odd(spark), items.limit(0)).collect()} == {0}


def test_repeated_words_need_little_memory():
    tracemalloc.start()
    _, _, _, hit, pairs = match(pa.array(["la " * 100_000]), phrases([("1", "la " * 10_000), ("2", "la " * 10)], 10))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hit.all() and pairs.tolist() == [[0, 0], [0, 1]]
    assert peak < 200e6
