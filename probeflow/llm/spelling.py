"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

The words are laid out as a trie in a table of edges, shared out over the cluster.  A
frontier of node pairs whose ways from the root differ by one edit walks down this table, a
letter further with each join, until one side of a pair leads to a single word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.llm.text import saved

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words with more letters are compared by hashes, not in the trie.
LONG = 48
#: Different words that a task counts before it hands them on.
HELD = 1 << 18
#: Marks the end of a word in the trie.
END = "."


def lowered(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7) -> DataFrame:
    """``(word, n)``: runs of Latin letters, A to Z in lower case, of so many letters at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def made() -> pa.RecordBatch:
            long = {w: n for w, n in counts.items() if len(w) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(LETTERS.findall(lowered(value.as_py() or "")))
                if len(counts) > HELD:
                    yield made()
        yield made()

    found = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _edges(words: DataFrame) -> DataFrame:
    """``(node, below)``: nodes are beginnings that several words share, ``below`` the edges from
    there, one for each letter or end mark, with the word that an edge leads to if it is just one."""
    ended = F.concat("word", F.lit(END))
    places = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"), ended.alias("ended"))
    nodes = places.groupBy(F.expr("left(ended, at)").alias("node")).agg(F.min("word").alias("word"), F.count("*").alias("n"))
    edge = F.struct(F.expr("right(node, 1)").alias("letter"), F.when(F.col("n") == 1, F.col("word")).alias("only"))
    shared = nodes.groupBy(F.expr("left(node, length(node) - 1)").alias("node")).agg(F.sum("n").alias("n"), F.collect_list(edge).alias("below"))
    return shared.where("n > 1").drop("n")


def _near_in_trie(words: DataFrame) -> DataFrame:
    """``(a, b)``: each pair of words one edit apart, once."""
    edges = saved(_edges(words), "spelling")
    step = lambda x, y: (F.concat("a", x).alias("a"), F.concat("b", y).alias("b"))
    # The edit itself: another letter on either side, or one that only b has.
    first = edges.select(F.col("node").alias("a"), F.col("node").alias("b"), "below", F.explode("below").alias("y")).where(F.col("y.letter") != END)
    replaced = first.select("a", "b", "y", F.explode("below").alias("x")).where(f"x.letter < y.letter and x.letter <> '{END}'")
    replaced = replaced.select(*step("x.letter", "y.letter"), F.col("x.only").alias("only_a"), F.col("y.only").alias("only_b"), F.lit("").alias("added"))
    added = first.select(*step(F.lit(""), "y.letter"), F.lit(None).cast("string").alias("only_a"), F.col("y.only").alias("only_b"), F.col("y.letter").alias("added"))
    frontier = saved(replaced.unionByName(added), "spelling")
    # With one word on a side, the word to look for on the other is known.
    several, done = "only_a is null and only_b is null", []
    while not (open_ := frontier.where(several)).isEmpty():
        done.append(frontier.where(f"not ({several})"))
        side = lambda c: edges.select(F.col("node").alias(c), F.col("below").alias(f"below_{c}"))
        ways = open_.join(side("a"), "a").join(side("b"), "b").select("a", "b", "added", "below_b", F.explode("below_a").alias("x"))
        # A letter added within a run of the same one counts as added at its end.
        ways = ways.where("x.letter <> added").select("a", "b", "x", F.explode("below_b").alias("y")).where("x.letter = y.letter")
        ways = ways.select(*step("x.letter", "y.letter"), F.col("x.only").alias("only_a"), F.col("y.only").alias("only_b"), F.lit("").alias("added"))
        frontier = saved(ways, "spelling")
    ends = reduce(DataFrame.unionByName, [*done, frontier.where(f"not ({several})")])
    from_a = ends.where("only_a is not null").selectExpr("only_a as a", f"rtrim('{END}', b) || substr(only_a, length(a) + 1) as b", "only_b")
    from_b = ends.where("only_a is null").selectExpr(f"rtrim('{END}', a) || substr(only_b, length(b) + 1) as a", "only_b as b", "added", "substr(only_b, length(b) + 1, 1) as next")
    sought = from_a.where("only_b is null").select("b", "a").unionByName(from_b.where("added = '' or next <> added").select(F.col("a").alias("b"), F.col("b").alias("a")))
    found = sought.join(words.select(F.col("word").alias("b")), "b", "left_semi")
    return from_a.where("b = only_b").select("a", "b").unionByName(found)


def _without_each_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of a word (at -1) and of what is left without its first, second ... letter."""
    prime, step = (1 << 61) - 1, 1_000_003
    for batch in batches:
        for name, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            end, power, ends = 0, 1, [(0, 1)]
            for letter in reversed(word):
                end, power = (end + ord(letter) * power) % prime, power * step % prime
                ends.append((end, power))
            start, keys = 0, [end]
            for at, letter in enumerate(word):
                rest, power = ends[len(word) - 1 - at]
                keys.append((start * power + rest) % prime)
                start = (start * step + ord(letter)) % prime
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.int64()), pa.array(range(-1, len(word)), pa.int64()), pa.array(keys, pa.int64())], ["name", "at", "key"])


def _near_long(words: DataFrame) -> DataFrame:
    """The same pairs as :func:`_near_in_trie` for words of any length, as one join."""
    named = words.select(F.xxhash64("word").alias("name"), "word")
    keys = saved(named.mapInArrow(_without_each_letter, "name long, at long, key long"), "spelling")
    side = lambda c: keys.select(F.col("name").alias(c), F.col("at").alias(f"at_{c}"), "key")
    replaced = side("x").where("at_x >= 0").join(side("y"), "key").where("at_x = at_y and x < y")
    added = side("x").where("at_x = -1").join(side("y").where("at_y >= 0"), "key")
    pairs = replaced.select("x", "y").unionByName(added.select("x", "y")).distinct()
    spelt = lambda c, word: named.select(F.col("name").alias(c), F.col("word").alias(word))
    return pairs.join(spelt("x", "a"), "x").join(spelt("y", "b"), "y").where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: every two different ``words`` that differ by one letter added, left out or replaced, both ways round."""
    short, long = words.where(F.length("word") <= LONG), words.where(F.length("word") >= LONG)
    pairs = _near_in_trie(short)
    if not long.isEmpty():
        pairs = pairs.unionByName(_near_long(long).where(F.greatest(F.length("a"), F.length("b")) > LONG))
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("pair")).select("pair.*")


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``counts(word, n)``, one for each word.

    ``form`` is the near word with the largest ``n`` (of equal ones the first by code points)
    if that is at least ``ratio`` times the word's own, else null.  ``root`` is where the forms
    lead in the end, the word itself if it has none.
    """
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    common = -F.col("best.minus") >= ratio * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.minus")).alias("form_n")
    )
    formed = saved(formed, "spelling")
    # Every form is more common than its word, so the ways are short and have an end.
    roots = saved(formed.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while not (further := roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")).isEmpty():
        roots = saved(roots.join(further.select("word", "next"), "word", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """:func:`group_variants` of the words of ``docs`` with ``min_length`` letters and
    ``min_count`` occurrences at least.  Null texts have no words; other columns are ignored."""
    return group_variants(saved(count_words(docs, text, min_length).where(F.col("n") >= min_count), "spelling"), ratio)
