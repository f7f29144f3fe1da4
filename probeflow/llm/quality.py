"""Quality of texts by regularised quadratic discriminant analysis.

Each text gives a few statistics of its characters and words.  A class is a
normal distribution of the transformed statistics, with a covariance shrunk
towards the common one; the score compares the densities of both classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.text import SPACES, map_texts, saved, text_bytes, find_words, LOWER
from probeflow.sources import table_path

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
#: Signs of plain prose; every other ASCII sign counts as a symbol.
PROSE = np.zeros(256, bool)
PROSE[[ord(c) for c in ".,;:'\"()-?"]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[33:127] = True
SYMBOL &= ~(PROSE | DIGIT | UPPER | UPPER[np.arange(256) ^ 32])

STATISTICS = ("words", "word_length", "length_spread", "upper", "digits", "symbols", "prose_signs", "lines", "distinct", "repeated", "common")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, on scales on which prose is roughly normal."""
    raw, at = text_bytes(texts)
    words = find_words(LOWER[raw], at, SPACES)
    rows, size = len(texts), np.maximum(np.diff(at), 1)
    n = np.bincount(words.row, minlength=rows)
    some = np.maximum(n, 1)

    def share(of: np.ndarray) -> np.ndarray:
        count = np.concatenate([[0], np.cumsum(of[raw])])
        return np.sqrt((count[at[1:]] - count[at[:-1]]) / size)

    newline = np.zeros(256, bool)
    newline[10] = True
    length = words.end - words.start
    mean = np.bincount(words.row, length, rows) / some
    square = np.bincount(words.row, length.astype(float) ** 2, rows) / some
    own = words.hash ^ (words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    row, key, place = words.row[order], own[order], order
    again = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
    distinct = n - np.bincount(row[1:][again], minlength=rows)
    # A word is repeated if the one before it also came before its last occurrence.
    before = np.concatenate([[np.uint64(0)], words.hash[:-1]])[: len(words.hash)]
    before[np.flatnonzero(np.diff(words.row, prepend=-1))] = 0  # nothing stands before a text
    before = before[place]
    repeated = np.bincount(row[1:][again & (before[1:] == before[:-1])], minlength=rows)
    count = np.diff(np.flatnonzero(np.concatenate([[True], ~again, [True]]))) if len(key) else np.zeros(0)
    most = np.zeros(rows)
    np.maximum.at(most, row[np.concatenate([[True], ~again])] if len(key) else row, count)
    return np.stack(
        [
            np.log1p(n),
            np.log1p(mean),
            np.log1p(np.sqrt(np.maximum(square - mean**2, 0))),
            share(UPPER),
            share(DIGIT),
            share(SYMBOL),
            share(PROSE),
            share(newline),
            np.log1p(distinct) / np.log1p(some),
            np.sqrt(repeated / some),
            np.sqrt(most / some),
        ],
        1,
    )


class Discriminant(NamedTuple):
    """Per class: log prior less log density constant, mean, inverse Cholesky factor."""

    constant: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        away = [((x - m) @ f.T) for m, f in zip(self.mean, self.factor)]
        log = [c - 0.5 * (a**2).sum(1) for c, a in zip(self.constant, away)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit(count: np.ndarray, total: np.ndarray, products: np.ndarray, shrink: float, ridge: float) -> Discriminant:
    """From each class's number of rows, sums and sums of products.

    A class without rows, and any class of one, has the common covariance; the
    priors count one more row in each class.
    """
    some = np.maximum(count, 1)
    mean = np.where(count[:, None] > 0, total / some[:, None], total.sum(0) / max(count.sum(), 1))
    own = products / some[:, None, None] - mean[:, :, None] * mean[:, None, :] * (count > 0)[:, None, None]
    pooled = (own * count[:, None, None]).sum(0) / max(count.sum(), 1)
    scale = np.diag(np.maximum(np.diag(pooled), 1e-4))
    alpha = np.where(count > 1, shrink, 1.0)[:, None, None]
    covariance = (1 - alpha) * own + alpha * pooled + ridge * scale
    factor = np.linalg.inv(np.linalg.cholesky(covariance))
    log_determinant = np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(1)
    return Discriminant(np.log((count + 1) / (count.sum() + 2)) + log_determinant, mean, factor)


def learn(rows: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fit on all of ``(features array<double>, label int)``; other labels than 0 and 1 are left out.

    Tasks add up their own rows, so what reaches the driver is one sum per class and cell.
    """
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            label = batch["label"].to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[label == k]
                held[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        cell = np.arange(held.size)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(held.ravel())], ["cell", "value"])

    known = rows.where("label in (0, 1)").select("features", "label")
    cells = known.mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
    found = np.zeros(2 * (1 + size + size * size))
    for cell, value in cells:
        found[cell] = value
    found = found.reshape(2, -1)
    return fit(found[:, 0], found[:, 1 : size + 1], found[:, size + 1 :].reshape(2, size, size), shrink, ridge)


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``features``, the statistics of each text; null counts as empty."""

    def function(texts: pa.Array) -> list[pa.Array]:
        made = statistics(texts)
        return [pa.ListArray.from_arrays(np.arange(0, made.size + 1, made.shape[1], dtype=np.int32), made.ravel())]

    return map_texts(docs, text, "features array<double>", function, keep)


def with_score(docs: DataFrame, model: Discriminant, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) from ``features``."""
    names = keep or [c for c in docs.columns if c not in ("features", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            columns = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.score(x))], [*names, "score"])

    schema = docs.select(*names).withColumn("score", F.lit(0.0)).schema
    return docs.select(*names, "features").mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """The third of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[Discriminant, DataFrame]:
    """The model, and ``(doc_id, features)`` of all documents.

    Repeated or contradicting labels of a document count once each; labels of
    unknown documents and null labels teach nothing.
    """
    known = saved(with_statistics(docs, keep=["doc_id"]), "quality")
    taught = labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    return learn(known.join(taught, "doc_id")), known


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from ``labels``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model, known = learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = with_score(known, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
