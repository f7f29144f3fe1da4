"""Find passages of benchmark items in training documents.

Each task indexes its texts in shards: an FM-index (suffix order, its last
column in a wavelet matrix, sampled positions) answers all benchmark windows at
once by backward search.  Words that no benchmark item has cannot be part of a
match, so they only separate the runs of words that are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.text import MARKS, Words, map_texts, words_of
from probeflow.sources import table_path

#: Every such position of the indexed text keeps its place; others walk back to one.
SAMPLE = 8


class Phrases(NamedTuple):
    """Distinct windows of one block of items, as symbols from 1; 0 stands before short ones.

    The items of window ``w`` are ``item[begin[w] : begin[w + 1]]``.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    length: np.ndarray
    begin: np.ndarray
    item: np.ndarray
    names: list[str | None]


def phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """All runs of ``window`` consecutive words of each item; a shorter item is one run."""
    _, _, words = words_of(pa.array([text for _, text in items], pa.string()), MARKS)
    vocabulary, symbol = np.unique(words.hash, return_inverse=True)
    counts = np.bincount(words.row, minlength=len(items)).astype(np.int64)
    begin = np.cumsum(counts) - counts
    number = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), number)
    first = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + begin[item]
    length = np.minimum(counts[item], window)
    back = np.arange(window)[None, :] - (window - length)[:, None]
    symbols = np.append(symbol + 1, 0)
    windows = np.where(back >= 0, symbols[np.clip(first[:, None] + back, 0, len(symbol))], 0).astype(np.int64)
    windows, same = np.unique(windows, axis=0, return_inverse=True)
    uses = np.unique(np.stack([same.ravel(), item], 1), axis=0)
    begin = np.searchsorted(uses[:, 0], np.arange(len(windows) + 1))
    return Phrases(vocabulary, windows, (windows > 0).sum(1), begin, uses[:, 1], [name for name, _ in items])


class WaveletMatrix:
    """How often a symbol occurs before a position, for many pairs at a time."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            on = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(on)]).astype(np.int32))
            self.zeros.append(len(on) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[on == 0], symbols[on == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            on = (symbol >> bit) & 1 == 1
            position = np.where(on, zeros + ones[position], position - ones[position])
            low = np.where(on, zeros + ones[low], low - ones[low])
        return position - low


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes; each 0 ends the suffixes before it."""
    ends = np.flatnonzero(text == 0)
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1
        ahead[rank < len(ends)] = 0
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(text) - 1:
            return order
        step *= 2


class FMIndex:
    """Full-text index of a sequence of symbols that ends with 0."""

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        before = text[order - 1]
        self.tree = WaveletMatrix(before, largest)
        self.before = before
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.place = np.where(sampled, order, -1)
        self.size = len(text)

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, with the bounds of their suffixes."""
        which = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size, np.int64)
        for column in range(windows.shape[1] - 1, -1, -1):
            symbol = windows[which, column]
            more = symbol > 0
            low = np.where(more, self.less[symbol] + self.tree.rank(symbol, low), low)
            high = np.where(more, self.less[symbol] + self.tree.rank(symbol, high), high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to a sampled one."""
        found, steps = self.place[rows], np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(found < 0)
        rows = rows[open_]
        while len(open_):
            symbol = self.before[rows]
            rows = self.less[symbol] + self.tree.rank(symbol, rows)
            steps[open_] += 1
            found[open_] = self.place[rows]
            left = found[open_] < 0
            open_, rows = open_[left], rows[left]
        return found + steps


def _indexed_runs(words: Words, sought: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Symbols to index, and the word that each one stands for."""
    near = np.minimum(np.searchsorted(sought.vocabulary, words.hash), len(sought.vocabulary) - 1)
    known = sought.vocabulary[near] == words.hash
    starts = known.copy()
    starts[1:] &= ~known[:-1] | (words.row[1:] != words.row[:-1])
    begin = np.flatnonzero(starts)
    run = np.cumsum(starts) - 1
    size = np.bincount(run[known], minlength=len(begin))
    keep = known.copy()
    keep[known] = size[run[known]] >= sought.length.min()
    which = np.flatnonzero(keep)
    if not len(which):
        return which, which
    first = np.flatnonzero(np.diff(run[which], prepend=-1))
    text = np.insert(near[which] + 1, first[1:], 0)
    place = np.insert(which, first[1:], -1)
    return np.append(text, 0), np.append(place, -1)


def match(texts: pa.Array, sought: Phrases) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]:
    """Words of the texts, which of them are hit, and the (row, item) pairs found."""
    data, at, words = words_of(texts, MARKS)
    hit = np.zeros(len(words.row) + 1, np.int64)
    pairs = np.zeros((0, 2), np.int64)
    text, place = _indexed_runs(words, sought) if len(words.row) and len(sought.item) else (hit[:0], hit[:0])
    if len(text):
        index = FMIndex(text, len(sought.vocabulary))
        which, low, high = index.search(sought.windows)
        each = high - low
        window = np.repeat(which, each)
        rows = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)
        first = place[index.locate(rows)]
        np.add.at(hit, first, 1)
        np.add.at(hit, first + sought.length[window], -1)
        found = np.unique(words.row[first] * len(sought.windows) + window)
        row, window = np.divmod(found, len(sought.windows))
        each = np.diff(sought.begin)[window]
        use = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - sought.begin[window], each)
        pairs = np.unique(np.stack([np.repeat(row, each), sought.item[use]], 1), axis=0)
    return data, at, words, np.cumsum(hit)[:-1] > 0, pairs


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 4 << 20,
    keep: list[str] | None = None,
) -> DataFrame:
    """Mark what each document shares with benchmark items.

    Adds ``n_words``; ``spans``, the merged stretches of hit words as half-open
    ranges of word and of character positions; ``n_hit``, the words in them; ``items``, the
    ids (as strings, sorted) of the items found.  Words are runs of letters,
    digits and non-ASCII characters, compared without ASCII case.  A document
    word is hit if it lies in any occurrence of ``window`` consecutive item
    words, or of a whole shorter item.

    Null and empty texts have no words.  Repeated rows each get the same
    result, items of one id count once, and an item without id marks words but
    is not listed.  Without items nothing is hit.  Items are taken in blocks of
    about ``block_bytes``; each block is one more pass over the documents.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "spans", "n_hit", "items")]
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sought = docs.sparkSession.sparkContext.broadcast(phrases([tuple(r) for r in part.collect()], window))
        last = block == blocks - 1
        out = _mark(out, text, sought, f"__{block}", kept + [f"__{b}" for b in range(block)] + ([] if last or text in kept else [text]))
    spans = F.col("__0.spans")
    if blocks > 1:
        out = _with_union(out, [f"__{b}" for b in range(blocks)])
        spans = F.col("__spans")
    return out.select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("__0.n_words").alias("n_words"),
        spans.alias("spans"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.word_end - s.word_start).alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(f"__{b}.items") for b in range(blocks)]))).alias("items"),
    )


SPANS = "array<struct<word_start: bigint, word_end: bigint, start: bigint, end: bigint>>"


def _span_lists(offsets: np.ndarray, *columns: np.ndarray) -> pa.Array:
    names = ("word_start", "word_end", "start", "end")
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def union(row: np.ndarray, spans: list[np.ndarray], rows: int) -> pa.Array:
    """Per row, the union of its spans, in order; spans that touch become one."""
    order = np.lexsort((spans[0], row))
    row, (word_start, word_end, start, end) = row[order], [x[order] for x in spans]
    lead = row * (int(word_end.max(initial=0)) + 1)  # keeps the largest end so far within a row
    reached = np.maximum.accumulate(word_end + lead)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (word_start[1:] + lead[1:] > reached[:-1])
    at = np.flatnonzero(first)
    ends = [np.maximum.reduceat(x, at) if len(at) else x for x in (word_end, end)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[at], minlength=rows))])
    return _span_lists(offsets, word_start[at], ends[0], start[at], ends[1])


def _with_union(found: DataFrame, blocks: list[str]) -> DataFrame:
    """Add ``__spans``, the union of the spans that each block of items has marked."""
    found = found.withColumn("__spans", F.concat(*[F.col(f"{b}.spans") for b in blocks]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["__spans"]
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            spans = [x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten()]
            columns = [*batch.columns[:-1], union(row, spans, len(lists))]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return found.mapInArrow(run, found.schema)


def _mark(docs: DataFrame, text: str, sought, name: str, keep: list[str]) -> DataFrame:
    def function(texts: pa.Array) -> list[pa.Array]:
        data, at, words, hit, pairs = match(texts, sought.value)
        rows = len(texts)
        n_words = np.bincount(words.row, minlength=rows)
        begin = np.cumsum(n_words) - n_words
        names = sought.value.names
        items: list[list[str]] = [[] for _ in range(rows)]
        for row, item in pairs.tolist():
            if names[item] is not None:
                items[row].append(names[item])
        edge = hit.copy()
        edge[1:] &= ~hit[:-1] | (words.row[1:] != words.row[:-1])
        ends = hit.copy()
        ends[:-1] &= ~hit[1:] | (words.row[1:] != words.row[:-1])
        first, last = np.flatnonzero(edge), np.flatnonzero(ends)
        row = words.row[first]
        letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        spans = _span_lists(
            np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]),
            first - begin[row],
            last + 1 - begin[row],
            letters[words.start[first]] - letters[at[row]],
            letters[words.end[last]] - letters[at[row]],
        )
        fields = [
            pa.array(n_words, pa.int64()),
            spans,
            pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
        ]
        return [pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])]

    kind = f"struct<n_words: bigint, spans: {SPANS}, items: array<string>>"
    return map_texts(docs, text, f"{name} {kind}", function, keep)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat passages of ``benchmark``, and of which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_benchmark_passages(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
