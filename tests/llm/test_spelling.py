"""Spelling variants against a comparison of every two words."""

import random

import pytest

from probeflow.llm.spelling import group_variants, spelling_variants
from texts import none, odd


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts):
    out, form = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        out[word] = [n, len(near)]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (word, form[word], root, *out[word], counts.get(form[word]))
    return set(out.values())


@pytest.mark.parametrize("seed", range(3))
def test_same_as_every_pair(spark, seed):
    draw = random.Random(seed)
    words = {"".join(draw.choices("aabé", k=draw.choice([1, 2, 5, 6, 7]))) for _ in range(250)}
    for size in (46, 47, 48, 49, 50, 300):  # where comparison by hashes takes over
        long = "".join(draw.choices("ab", k=size))
        words |= {long, long[:-1], long[1:], "b" + long, "a" * size, long[: size // 2] + "é" + long[size // 2 + 1 :]}
    counts = {w: draw.choice([1, 2, 11, 25, 300, 4000]) for w in sorted(words)}
    found = [tuple(r) for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]
    assert len(found) == len(counts) and set(found) == by_hand(counts)


def test_odd_rows(spark):
    text = "Größere GRößere größere, größeres; naïve-naïve ×÷×÷×÷× " + "x" * 5000 + " " + "x" * 5001 + " "
    docs = spark.createDataFrame([(1, text * 12), (2, None), (3, ""), (4, "größerer größerer")], "n long, text string")
    counts = {"größere": 36, "größeres": 12, "größerer": 2, "×÷×÷×÷×": 12, "x" * 5000: 12, "x" * 5001: 12}
    assert {tuple(r) for r in spelling_variants(docs).collect()} == by_hand(counts)
    assert spelling_variants(none(spark)).count() == 0 == group_variants(spark.createDataFrame([], "word string, n long")).count()
    assert spelling_variants(odd(spark)).count() == 0
