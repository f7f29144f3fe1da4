"""Texts as byte buffers: the shared ground of the operators that read every word.

Arrow hands a column of strings over as one buffer and its offsets.  The
functions here find words in that buffer and hash them with a few array passes,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from probeflow.session import new_run_dir

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Bytes hashed at a time.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words: ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between words: every ASCII byte that is no letter or digit.
MARKS = np.ones(256, dtype=bool)
MARKS[128:] = False
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_CODES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of texts, in order: row of the text, byte span, 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offsets of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Whole texts in runs of about ``size`` bytes."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def find_words(data: np.ndarray, at: np.ndarray, between: np.ndarray) -> Words:
    """Words of the lower-cased ``data``; ``between`` marks the bytes that separate them."""
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(start, at)))
    return Words(row, start, end, _hashes(data, start, end, between))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, between: np.ndarray) -> np.ndarray:
    out = np.zeros(len(start), np.uint64)
    codes = np.where(between, np.uint64(0), _CODES)
    longest = int((end - start).max(initial=0))
    power = np.multiply.accumulate(np.full(longest + 1, _STEP))
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + BLOCK_BYTES, "right")))
        lo, hi = start[a], end[b - 1]
        begin = start[a:b] - lo
        place = np.arange(hi - lo) - np.repeat(begin, np.diff(begin, append=hi - lo))
        np.minimum(place, longest, out=place)
        out[a:b] = np.add.reduceat(codes[data[lo:hi]] * power[place], begin)
        a = b
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def words_of(texts: pa.Array, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """Lower-cased bytes, offsets and words of a slice of texts."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    return data, at, find_words(data, at, between)


def map_texts(
    docs: DataFrame,
    column: str,
    added: str,
    function: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns (``added``, a DDL schema) computed from whole slices of texts.

    The columns in ``keep`` (all, by default) pass through unchanged; one that
    is named like an added column gives way to it.
    """
    new = T.StructType.fromDDL(added)
    taken = {name.lower() for name in new.fieldNames()}
    passed = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*[F.col(f"`{c}`") for c in passed], F.col(f"`{column}`").cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = batch.column(batch.num_columns - 1), 0
            for part in slices(texts, size):
                rows = batch.slice(first, len(part))
                first += len(part)
                made = [x.cast(f.type) for x, f in zip(function(part), list(arrow)[len(passed) :])]
                old = [x.cast(f.type) for x, f in zip(rows.columns[:-1], arrow)]
                yield pa.RecordBatch.from_arrays([*old, *made], schema=arrow)

    return source.mapInArrow(run, schema)


def accepted(docs: DataFrame, text: str, rule: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` that meet a condition on the columns that ``rule`` adds.

    ``rule`` sees all columns but the text under other names, so columns of
    ``docs`` that are called like added ones pass through unharmed.
    """
    names = {c: c if c == text else f"__own_{i}" for i, c in enumerate(docs.columns)}
    found = rule(docs.withColumnsRenamed(names)).where(condition)
    return found.select(*[F.col(new).alias(old) if new != old else F.col(f"`{old}`") for old, new in names.items()])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches so that rows equal in the first ``keys`` columns (of numbers) stay together.

    Gives each table with the number of every row's group.
    """

    def same(table: pa.Table | pa.RecordBatch, row: int) -> np.ndarray:
        equal = np.ones(table.num_rows, bool)
        for column in table.columns[:keys]:
            value = column[row]
            equal &= np.asarray(pc.fill_null(pc.equal(column, value), False) if value.is_valid else pc.is_null(column))
        return equal

    def numbered(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        change = np.zeros(table.num_rows, bool)
        for column in table.columns[:keys]:
            for values in (pc.fill_null(column, 0), pc.is_null(column)):
                values = values.to_numpy()
                change[1:] |= values[1:] != values[:-1]
        return table, np.cumsum(change)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = int(np.count_nonzero(~same(batch, batch.num_rows - 1)))
        if held and (cut or not same(pa.Table.from_batches([held[-1].slice(0, 1), batch]), 0)[-1]):
            yield numbered([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield numbered([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield numbered(held)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then start from files, whatever becomes of the executors that
    made them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
