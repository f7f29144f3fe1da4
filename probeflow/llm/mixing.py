"""Mix sources of documents to target weights.

The documents of a source are put in a random but repeatable order by a hash
key, cut into key ranges.  Sums over the ranges show in which one a source's
budget ends, and only the documents of that range are summed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probeflow.llm.text import saved
from probeflow.sources import table_path

#: Key ranges of a source, as a power of two.
RANGE_BITS = 12


def word_count(text: Column | str) -> Column:
    """White-space separated words; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources by code point, null last, take the weights in turn.  Together the
    targets make ``share`` of all sizes; a source stops at ``most`` times its
    size, and what it can't take goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # Sources fill up in this order; the level is reached at the first that doesn't.
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * F.lit(float(share))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", (total - before) / rest)
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least(limit, F.col("weight") * F.col("level")))
        .drop("weight", "level")
    )


def mix(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    seed: int = 7,
) -> DataFrame:
    """Add how many words of each document go into the mix.

    Adds ``source_size``, ``target`` (of its source, in words) and ``taken``,
    repeats counted.  A source repeats its documents as often as its target
    holds it whole; for what is left, documents come in hash order until the
    budget ends, so of one document only the first words are taken.  Null is a
    source of its own, a null ``size`` counts as 0, rows that repeat an id are
    documents each, and a source without words has target 0.
    """
    key = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{size}`"))
    keyed = docs.drop("source_size", "target", "taken").withColumns(
        {
            "__key": key,
            "__range": F.shiftrightunsigned(key, 64 - RANGE_BITS),
            "__size": F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long"),
            "__source": F.col(f"`{source}`"),
        }
    )
    ranges = saved(keyed.groupBy(F.col("__source").alias("source"), "__range").agg(F.sum("__size").alias("size")), "mix")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long"))
    targets = targets.withColumn("rest", F.floor(F.col("target") - F.col("whole") * F.col("source_size")))

    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("__range"))
    ends = ranges.withColumn("so_far", so_far).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    cut = F.struct("r.__range", (F.col("so_far") - F.col("size")).alias("before"))
    ends = ends.groupBy("t.source", "source_size", "target", "whole", "rest").agg(F.min(F.when(F.col("so_far") >= F.col("rest"), cut)).alias("cut"))
    ends = saved(ends.select(F.col("source").alias("__s"), "source_size", "target", "whole", "rest", "cut"), "mix")

    joined = keyed.join(ends, F.expr("__source <=> __s"))
    at_cut = F.col("__range") == F.col("cut.__range")
    clear = joined.where(~F.coalesce(at_cut, F.lit(False)))
    early = F.coalesce(F.col("__range") < F.col("cut.__range"), F.lit(True)).cast("long")
    clear = clear.withColumn("taken", F.col("__size") * (F.col("whole") + early))
    order = Window.partitionBy("__source").orderBy("__key", f"`{doc_id}`").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("rest") - F.col("cut.before") - F.sum("__size").over(order) + F.col("__size")
    part = F.least(F.greatest(left, F.lit(0)), F.col("__size"))
    close = joined.where(at_cut).withColumn("taken", F.col("__size") * F.col("whole") + part)
    return clear.unionByName(close).drop("__key", "__range", "__size", "__source", "__s", "whole", "rest", "cut")


def mixed_documents(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The mix itself: a row for each time a document is taken, numbered in ``epoch``.

    Where a budget ends inside a document, its last row has only the first
    words.  Documents without words are not part of a mix.
    """
    words = F.col("__words")
    taken = mix(docs.withColumn("__words", word_count(F.col(f"`{text}`"))), "__words", **settings).where("taken > 0")
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / words))))
    every = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = (F.col("taken") % words).cast("int")
    cut = F.col("epoch") * words > F.col("taken")
    return taken.withColumn(text, F.when(cut, F.array_join(F.slice(every, 1, part), "")).otherwise(F.col(f"`{text}`"))).drop("__words")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of ``documents`` the training mix takes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mix")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
