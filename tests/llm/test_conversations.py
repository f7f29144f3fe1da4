"""The conversation trie against one built turn by turn.  The chats are made up for the tests."""

import hashlib
import random

import pytest

from probeflow.llm.conversations import prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(rows, silent=()):
    talks = {c: [] for c in silent}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode().split()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(report):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in report.select(names).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", range(3))
def test_same_as_turn_by_turn(spark, seed):
    draw = random.Random(seed)
    talks = [[(draw.choice(["user", "assistant"]), draw.choice(["a b", "c\td\ve é", ""])) for _ in range(draw.choice([1, 2, 3, 9, 20]))] for _ in range(12)]
    for _ in range(40):  # forks, copies and longer versions of earlier chats
        old = draw.choice(talks)
        talks.append(old[: draw.choice([draw.randint(1, 20), 8, 16, 99])] + [("user", draw.choice(["x", "y z"]))] * draw.choice([0, 0, 1, 8]))
    numbers = draw.sample(range(1000), len(talks))
    rows = [(c, t, *turn) for c, turns in zip(numbers, talks) for t, turn in enumerate(turns)]
    turns = spark.createDataFrame([(*r, "own") for r in draw.sample(rows, len(rows))], SCHEMA).repartition(3)
    silent = [1001, numbers[0], 1002, -5]
    none = spark.createDataFrame([(c,) for c in [*silent, 1001, None]], "conv_id long")
    assert found(trie_report(turns, none)) == by_hand(rows, [1001, 1002, -5])


def test_chain_of_forks(spark):
    # Every chat leaves the one before a turn later, so that chains hang on chains.
    rows = [(c, t, "user", "same words" if t < c else f"own {c}") for c in range(30) for t in range(c + 1)]
    assert found(trie_report(spark.createDataFrame([(*r, None) for r in rows], SCHEMA))) == by_hand(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 3, None, "b"), (2, None, "user", ""), (2, 3, "", "b"), (2, 3, "", "b"), (None, 1, "user", "lost"), (3, 0, "user", "long " * 200_000)]
    assert found(trie_report(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA))) == by_hand(rows)
    nothing = spark.createDataFrame([], SCHEMA)
    assert all(table.count() == 0 for table in prefix_trie(nothing))
    assert found(trie_report(nothing, spark.createDataFrame([(7,)], "conv_id long"))) == by_hand([], [7])
