"""How likely each document is to a language model learnt from the corpus.

Word counts cover all training documents.  The most common words are symbols of
a gated recurrent model; all others share one symbol and are then told apart by
their counts, so the model gives every possible text a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm import recurrent
from probeflow.llm.text import SPACES, map_texts, saved, slices, words_of
from probeflow.sources import table_path

#: Counts this common are known to every task; rarer words look theirs up in the counts table.
HEAD = 1 << 18
#: Symbols of the model, in classes; the last symbol is "any other word".
SYMBOLS, CLASSES, HIDDEN = 1024, 32, 16
LANES, STEPS = 512, 32
#: Passes over parts of the training documents, between which the tasks' models are averaged.
ROUNDS = 3
#: Bytes of text that a task scores side by side.
SCORED_BYTES = 12 << 20
#: What stands for the end of a text among the hashes of words.
END = np.uint64(0x0123456789ABCDEF)
SMOOTH = 0.1


class Vocabulary(NamedTuple):
    """Common words by hash, with counts and symbols; totals over all training tokens."""

    hash: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    tokens: int
    distinct: int
    symbols: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word, or -1."""
        near = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return np.where(self.hash[near] == hashes, near, -1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by ``END``; and the tokens per text."""
    _, _, words = words_of(texts, SPACES)
    count = np.bincount(words.row, minlength=len(texts))
    return np.insert(words.hash, np.cumsum(count), END), count + 1


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(hash, n)`` of all tokens; tasks add up their own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, number = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(every)
            every = every[order]
            at = np.flatnonzero(np.diff(every, prepend=~every[:1]))
            return every[at], np.add.reduceat(number[order], at) if len(at) else number

        for batch in batches:
            for part in slices(batch.column(0)):
                key, number = np.unique(tokens(part)[0], return_counts=True)
                keys.append(key)
                counts.append(number)
            if sum(map(len, keys)) > 1 << 21:
                key, number = merged()
                keys, counts = [key], [number]
                if len(key) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(number)], ["hash", "n"])
                    keys, counts = [key[:0]], [number[:0]]
        key, number = merged()
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(number)], ["hash", "n"])

    found = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "hash bigint, n bigint")
    return found.groupBy("hash").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Take the common words from the counts; a step of counts that would pass ``HEAD`` words stays out."""
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    least, words = 1 << 20, 0
    for row in steps:
        words += row.words
        if words > HEAD:
            break
        least = row.step
    head = counts.where(step >= least).toArrow()
    key, count = head["hash"].to_numpy().view(np.uint64), head["n"].to_numpy()
    key, count = (key, count) if len(key) else (np.array([END]), np.array([0]))
    order = np.argsort(key)
    key, count = key[order], count[order]
    common = np.lexsort((key, -count))[: SYMBOLS - 1]
    symbol = np.full(len(key), SYMBOLS - 1)
    symbol[common] = np.arange(len(common))
    total = sum(row.n for row in steps)
    symbols = np.zeros(SYMBOLS)
    symbols[: len(common)] = count[common]
    symbols[-1] = total - symbols.sum()
    return Vocabulary(key, count, symbol, total, sum(row.words for row in steps), symbols)


def _windows(known: Vocabulary, at: np.ndarray, size: np.ndarray) -> recurrent.Windows:
    symbol = np.where(at >= 0, known.symbol[at], SYMBOLS - 1)
    end = known.find(np.array([END]))[0]
    return recurrent.Windows(symbol, size, LANES, STEPS, int(known.symbol[end]) if end >= 0 else SYMBOLS - 1)


def learn(docs: DataFrame, known: Vocabulary, text: str = "text") -> recurrent.Weights:
    """Train on all documents: tasks learn side by side, and each round starts from their average."""
    context = docs.sparkSession.sparkContext
    words = context.broadcast(known)
    weights = recurrent.start_weights(known.symbols, CLASSES, HIDDEN)
    names = list(weights)
    docs = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    for turn in range(ROUNDS):
        sent = context.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, moments, seen = {k: v.copy() for k, v in sent.value.items()}, {}, 0
            for batch in batches:
                for part in slices(batch.column(0), SCORED_BYTES):
                    hashes, size = tokens(part)
                    recurrent.train(own, _windows(words.value, words.value.find(hashes), size), moments)
                    seen += len(hashes)
            if seen:
                flat = np.concatenate([own[k].ravel() for k in names]).astype(np.float64) * seen
                parts = np.array_split(flat, 64)
                columns = [pa.array(range(64), pa.int32()), pa.array([seen] * 64, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "seen", "sum"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[int, list] = {}
            for batch in batches:
                for part, seen, total in zip(*(c.to_pylist() for c in batch.columns)):
                    old = held.setdefault(part, [0, 0.0])
                    held[part] = [old[0] + seen, old[1] + np.frombuffer(total)]
            rows = [(part, seen, total.tobytes()) for part, (seen, total) in held.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.binary()))], ["part", "seen", "sum"])

        schema = "part int, seen bigint, sum binary"
        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        parts = sorted(own.mapInArrow(run, schema).repartition("part").mapInArrow(add, schema).collect())
        if parts:
            flat = np.concatenate([np.frombuffer(row["sum"]) / row.seen for row in parts]).astype(np.float32)
            edge = np.cumsum([weights[k].size for k in names])[:-1]
            weights = {k: x.reshape(weights[k].shape) for k, x in zip(names, np.split(flat, edge))}
    return weights


SUMS = (
    "__row bigint, n_tokens bigint, n_known bigint, __known_log double, __n_rare bigint, __rare_log double, __model_log double, __others array<bigint>"
)


def _sums(docs: DataFrame, known: Vocabulary, weights: recurrent.Weights, text: str, keep: list[str]) -> DataFrame:
    """What each text's scores are made of; ``__others`` are its words that only the counts table may know."""
    context = docs.sparkSession.sparkContext
    words, sent = context.broadcast(known), context.broadcast(weights)
    number = iter(range(1 << 62))

    def function(texts: pa.Array) -> list[pa.Array]:
        known, rows = words.value, len(texts)
        hashes, size = tokens(texts)
        at, row = known.find(hashes), np.repeat(np.arange(rows), size)
        model = recurrent.log_likelihood(sent.value, _windows(known, at, size)) / np.log(10)
        found = at >= 0
        log = np.log10(known.count[at] + SMOOTH) * found
        rare = found & (known.symbol[at] == SYMBOLS - 1)
        others = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=rows))]).astype(np.int32)
        first = TaskContext.get().partitionId() << 40
        return [
            pa.array([first + next(number) for _ in range(rows)], pa.int64()),
            pa.array(size),
            pa.array(np.bincount(row[found & (known.count[at] > 0)], minlength=rows)),
            pa.array(np.bincount(row, log, rows)),
            pa.array(np.bincount(row[rare | ~found], minlength=rows)),
            pa.array(np.bincount(row[rare], log[rare], rows)),
            pa.array(np.bincount(row, model, rows)),
            pa.ListArray.from_arrays(others, hashes[~found].view(np.int64)),
        ]

    return map_texts(docs, text, SUMS, function, keep, SCORED_BYTES)


def log_likelihoods(docs: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score whole texts by a model that learns from the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts alone) and ``score`` (log10 probability by the recurrent model).
    Null and empty texts are an end alone.  Repeated rows are scored each and,
    in training, count each.  Without training texts every word is as likely.
    """
    counts = saved(count_words(training, text), "word_counts")
    known = vocabulary(counts)
    weights = learn(training, known, text)
    sums = saved(_sums(docs, known, weights, text, keep or docs.columns), "scores")

    found = sums.select("__row", F.explode("__others").alias("hash")).groupBy("hash", "__row").agg(F.count("*").alias("times"))
    seen = F.coalesce("n", F.lit(0))
    found = found.join(counts, "hash", "left").groupBy("__row").agg(
        F.sum("times").alias("__more"), F.sum(F.when(seen > 0, F.col("times"))).alias("__more_known"), F.sum(F.col("times") * F.log10(seen + SMOOTH)).alias("__more_log")
    )
    modelled = known.symbols[:-1]
    every = float(np.log10(known.tokens + SMOOTH * (known.distinct + 1)))
    rare = float(np.log10(known.symbols[-1] + SMOOTH * (known.distinct - np.count_nonzero(modelled) + 1)))
    more = lambda name: F.coalesce(name, F.lit(0))
    added = {
        "n_known": F.col("n_known") + more("__more_known"),
        "train_tokens": F.lit(int(known.tokens)).cast("long"),
        "base_score": F.col("__known_log") + more("__more_log") - F.col("n_tokens") * every,
        "score": F.col("__model_log") + F.col("__rare_log") + more("__more_log") - F.col("__n_rare") * rare,
    }
    joined = sums.drop("__others").join(found, "__row", "left").withColumns(added)
    return joined.drop("__row", "__known_log", "__n_rare", "__rare_log", "__model_log", "__more", "__more_known", "__more_log")


def held_out(doc_id: str) -> Column:
    """The tenth of the documents that the model does not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 10 == 0


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every one of ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = log_likelihoods(docs, docs.where(~held_out("doc_id")), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
