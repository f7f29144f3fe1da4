"""Exact nearest vectors by inner product, with KD-trees over shards of the vectors."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.sources import table_path

#: Vectors in a leaf, and in the tree of one shard.
LEAF, SHARD = 256, 1 << 16


class KDTree:
    """Median splits along the widest side; each node has the tight box of its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.low, self.high, self.least, self.parts, self.children = [], [], [], [], []
        open_ = deque([np.arange(len(ids))])
        made = 1
        while open_:  # breadth first, so children get the next two numbers
            part = open_.popleft()
            own = vectors[part]
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.least.append(int(ids[part].min()))
            if len(part) <= LEAF:
                self.parts.append((ids[part], own))
                self.children.append(())
                continue
            middle = len(part) // 2
            order = np.argpartition(own[:, np.argmax(self.high[-1] - self.low[-1])], middle)
            self.parts.append(None)
            self.children.append((made, made + 1))
            made += 2
            open_ += [part[order[:middle]], part[order[middle:]]]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that any vector of a node's box can reach."""
        return product(np.maximum(queries, 0), self.high) + product(np.minimum(queries, 0), self.low)

    def improve(self, query: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> list:
        """The ``k`` best ``(-score, id)`` of ``best`` and of this tree, nodes with the best bound first."""
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k:
                if bound > best[-1][0]:
                    break
                if bound == best[-1][0] and self.least[node] > best[-1][1]:
                    continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, vectors = self.parts[node]
            scores = product(query[None], vectors)[0]
            near = scores >= (-best[-1][0] if len(best) == k else -math.inf)
            order = np.lexsort((ids[near], -scores[near]))[:k]
            found = zip((-scores[near][order]).tolist(), ids[near][order].tolist())
            best = heapq.nsmallest(k, [*best, *found])
        return best


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles; exact for numbers of any size."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        whole = np.vectorize(int, otypes=[object])
        return whole(a) @ whole(b).T
    return a @ b.T


def long(score: float) -> int:
    """The nearest number that a long holds."""
    return min(max(int(score), -(2**63)), 2**63 - 1)


def quantised(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and ``floor(scale * x)`` of the usable vectors, for each length that occurs."""
    size = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(size)), size)
    bad = np.bincount(row[~np.isfinite(flat)], minlength=len(size)) > 0
    usable = ~bad & (size > 0) & ids.is_valid().to_numpy(zero_copy_only=False)
    names = ids.fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(size[usable]).tolist():
        these = usable & (size == length)
        yield names[these], np.floor(scale * flat[these[row]].reshape(-1, length))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    k: int = 5,
    scale: int = 256,
    block: int = 4096,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of each query.

    Components are compared as ``floor(scale * x)``; the score is their exact
    inner product, held to the range of a long.  Equal scores go to the smaller
    id.  Vectors that are null, empty, without id, or that hold a null or
    non-finite component take no part, and only vectors of the query's length
    are compared with it.  Each row of ``queries`` is a query, and each row of
    ``vectors`` but its own is a candidate, repeated ids and vectors included;
    queries that share an id have their ranks under that id.  Queries are sent
    out in blocks of about ``block`` rows, each block a pass over the vectors.
    """
    pick = [F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{embedding}`").cast("array<double>").alias("v")]
    queries = queries.select(*pick).where("id is not null and v is not null")
    blocks = max(1, math.ceil(queries.count() / block))
    vectors = vectors.select(*pick)
    context, found = vectors.sparkSession.sparkContext, []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)) == number).toArrow().combine_chunks()
        column = lambda i: rows.column(i).combine_chunks() if rows.num_rows else pa.array([], rows.schema.types[i])
        sent = context.broadcast(list(quantised(column(0), column(1), scale)))
        one = vectors.mapInArrow(_search(sent, k + 1, scale), "query bigint, query_id bigint, own bigint, vec_id bigint, score bigint")
        found.append(one.withColumn("block", F.lit(number)))
    every = found[0]
    for other in found[1:]:
        every = every.unionAll(other)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id").rowsBetween(Window.unboundedPreceding, 0)
    # The query's own row is among one more than k, unless k others are before it.
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = every.withColumn("passed", F.sum(own.cast("int")).over(order)).withColumn("place", F.count("*").over(order))
    ranked = ranked.where(~(own & (F.col("passed") == 1)))
    rank = (F.col("place") - F.least("passed", F.lit(1))).cast("int")
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _search(sent, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], list[tuple[int, int]]] = {}  # carried from shard to shard, so later trees are cut early

        def shard(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            if not table.num_rows:
                return
            trees = {v.shape[1]: KDTree(i, v) for i, v in quantised(table.column(0).chunk(0), table.column(1).chunk(0), scale)}
            for group, (_, queries) in enumerate(sent.value):
                if tree := trees.get(queries.shape[1]):
                    for number, (query, bound) in enumerate(zip(queries, tree.bounds(queries))):
                        best[group, number] = tree.improve(query, bound, best.get((group, number), []), k)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD:
                shard(held)
                held = []
        if held:
            shard(held)
        rows = []
        for (group, number), found in best.items():
            ids, queries = sent.value[group]
            own = long(product(queries[number][None], queries[number][None])[0, 0])
            rows += [(group << 32 | number, int(ids[number]), own, i, long(-s)) for s, i in found]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "own", "vec_id", "score"])

    return run


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth vector id."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
