"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within the distance agree on at least two of ``distance + 2`` bit
blocks, so each pair of blocks deals them into small buckets without losing a
link.  In a bucket, a hierarchical index over the Gray order of the
fingerprints finds the links: a node keeps the bits that all below it share, and
a search leaves a node once the differences added up on the way exceed the
distance, or once everything below is already in the component of the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.components import connected_components
from probeflow.llm.text import map_texts, saved, text_bytes, whole_groups
from probeflow.sources import table_path

#: Fingerprints searched for at a time, times the size of their buckets.
PAIRS = 1 << 22
#: Children of an index node.
FANOUT = 8
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the hashes of all runs of ``shingle`` words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    number = max(1, len(words) - shingle + 1)
    last = ends[-number:].tolist()
    runs = [joined[a:b] for a, b in zip(starts[:number].tolist(), last)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, number)
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):  # sums of up to 255 hashes fit the eight bytes of a number
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, np.arange(0, number, 255))
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > number, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str, shingle: int, seed: int, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long."""

    def function(texts: pa.Array) -> list[pa.Array]:
        data, at = text_bytes(texts)
        data, at = data.tobytes(), at.tolist()
        made = [fingerprint(data[a:b], shingle, seed) for a, b in zip(at, at[1:])]
        return [pa.array(np.array(made, np.uint64).view(np.int64))]

    return map_texts(docs, text, "fingerprint bigint", function, keep)


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest position of a component) after linking ``a`` with ``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


class GrayIndex:
    """A tree over each bucket's fingerprints in Gray order, from single ones up to one root.

    Rows are ordered by bucket and Gray rank.  The trees of all buckets are built
    and searched together, level by level.
    """

    def __init__(self, bucket: np.ndarray, prints: np.ndarray):
        begin = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
        size = np.diff(begin, append=len(prints))
        self.root = np.repeat(np.arange(len(size)), size)
        self.place = np.arange(len(prints)) - np.repeat(begin, size)
        self.weight = np.repeat(size, size)
        every, some, self.below = [prints], [prints], []
        while size.max() > 1:
            nodes = -(-size // FANOUT)
            first = np.cumsum(nodes) - nodes
            at = np.repeat(begin - first * FANOUT, nodes) + np.arange(nodes.sum()) * FANOUT
            every.append(np.bitwise_and.reduceat(every[-1], at))
            some.append(np.bitwise_or.reduceat(some[-1], at))
            self.below.append(np.append(at, len(every[-2])))
            begin, size = first, nodes
        self.shared = [a | ~o for a, o in zip(every, some)]
        self.value = every

    def queries(self) -> Iterator[np.ndarray]:
        """All positions of shared buckets, in blocks that meet at most ``PAIRS`` others.

        Positions spread widely over a bucket come first, so that its large
        components are joined before most of their members are searched for.
        """
        spread = sum((self.place % FANOUT**level == 0).astype(np.int8) for level in range(1, len(self.value)))
        order = np.argsort(-spread, kind="stable") if len(self.value) > 1 else self.place[:0]
        order = order[self.weight[order] > 1]
        block = np.cumsum(self.weight[order]) // PAIRS
        return iter(np.split(order, np.flatnonzero(np.diff(block)) + 1))

    def links(self, label: np.ndarray, query: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Links of the positions ``query`` with fingerprints of other components."""
        low, high = [label], [label]
        for below in self.below:
            low.append(np.minimum.reduceat(low[-1], below[:-1]))
            high.append(np.maximum.reduceat(high[-1], below[:-1]))
        node = self.root[query]
        off, seen = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for level in range(len(self.value) - 1, -1, -1):
            shared, own = self.shared[level][node], label[query]
            off = off + np.bitwise_count((self.value[0][query] ^ self.value[level][node]) & shared & ~seen)
            left = (off <= distance) & ((low[level][node] != own) | (high[level][node] != own))
            query, node, off, seen = query[left], node[left], off[left], shared[left]
            if level:
                first = self.below[level - 1][node]
                number = self.below[level - 1][node + 1] - first
                node = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - first, number)
                query, off, seen = (np.repeat(x, number) for x in (query, off, seen))
        return query, node


def linked(bucket: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Labels of the components within buckets; rows are ordered by bucket and Gray rank."""
    index, label = GrayIndex(bucket, prints), np.arange(len(prints))
    for query in index.queries():
        label = merge(label, *index.links(label, query, distance))
    return label


def gray_rank(prints: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that join the components of each bucket; ``batches`` are sorted by bucket."""
    for table, bucket in whole_groups(batches, 2):
        prints = table["fingerprint"].to_numpy()
        order = np.lexsort((gray_rank(prints.view(np.uint64)), bucket))
        label = linked(bucket[order], prints[order].view(np.uint64), distance)
        own = np.flatnonzero(label != np.arange(len(label)))
        node = table["node"].combine_chunks()
        ends = [node.take(pa.array(order[x])) for x in (own, label[own])]
        yield pa.RecordBatch.from_arrays(ends, ["a", "b"])


def _grouped(docs: DataFrame, text: str, doc_id: str, shingle: int, distance: int, seed: int) -> DataFrame:
    """``(doc_id, content, fingerprint, first)`` of every document.

    ``content`` is a hash of the text.  ``first`` is the first document of the
    group: whether it lacks an id, its id, and its fingerprint, which tells apart
    documents that share an id.
    """
    own = F.col(f"`{text}`").cast("string")
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), own.alias("text"), F.xxhash64(own).alias("content"))
    signed = saved(fingerprints(docs, "text", shingle, seed, ["doc_id", "content"]), "fingerprints")
    node = F.struct(F.col("least").isNull().alias("unnamed"), F.col("least").alias("doc_id"), "fingerprint")
    prints = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).select("fingerprint", node.alias("node")), "fingerprints")

    edge = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edge, edge[1:])]
    masks = [(a | b) - ((a | b) >> 63 << 64) for a, b in combinations(blocks, 2)]
    keys = [F.struct(F.lit(i).cast("long").alias("pair"), F.col("fingerprint").bitwiseAND(m).alias("bits")) for i, m in enumerate(masks)]
    dealt = (
        prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
        .select("key.*", "fingerprint", "node")
        .repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits")
    )
    kind = prints.schema["node"].dataType.simpleString()
    links = dealt.mapInArrow(lambda batches: _bucket_links(batches, distance), f"a {kind}, b {kind}")
    above = connected_components(links)
    named = prints.join(above, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("first"))
    return signed.join(named, "fingerprint")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, distance: int = 4, seed: int = 42
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Texts are compared by white-space separated words without ASCII case.  Two
    documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.  Each
    input row gives a row, repeated ones too.  Documents without an id are
    linked too; a group in which none has an id has a null ``component_id``.
    """
    return _grouped(docs, text, doc_id, shingle, distance, seed).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, distance: int = 4, seed: int = 42
) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Different texts that share an id are different documents.  A group without
    any id keeps one document too.
    """
    found = _grouped(docs, text, doc_id, shingle, distance, seed)
    chosen = found.where("doc_id <=> first.doc_id and fingerprint = first.fingerprint")
    chosen = chosen.groupBy(F.col("doc_id").alias("__id"), "fingerprint").agg(F.min("content").alias("__content"))
    marked = docs.withColumn("__own", F.xxhash64(F.col(f"`{text}`").cast("string")))
    same = F.col(f"`{doc_id}`").cast("long").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__content"))
    return marked.join(chosen.select("__id", "__content"), same, "left_semi").dropDuplicates([doc_id, "__own"]).drop("__own")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each of ``documents`` belongs to."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
