"""A trie of conversations: which of them share their first turns, and how many words that saves.

Conversations are compared in blocks of several turns.  Single turns are told apart only
in blocks where the conversations that came so far together part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probeflow.llm.text import saved

#: Turns in a block.
BLOCK = 8
#: The key of the node before every first turn.
ROOT = b""


def turn_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each conversation cut into blocks of turns: ``(conv_id, depth, before, keys, words, is_last)``.

    ``keys`` has a digest for each turn of the block, taken over the conversation up to and
    with that turn; ``before`` is the one of the turn before the block, at ``depth``.
    """
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(F.concat(F.char_length(clean("role")), F.lit(":"), clean("role"), clean("text")))).alias("digest"),
        F.regexp_count(clean("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, depth, before, keys, words = [], None, 0, ROOT, [], []

        def close(is_last: bool) -> None:
            nonlocal depth, before, keys, words
            if keys:
                rows.append((conv, depth, before, keys, words, is_last))
                depth, before, keys, words = depth + len(keys), keys[-1], [], []

        for batch in batches:
            for own, digest, n in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if own != conv:
                    close(True)
                    conv, depth, before = own, 0, ROOT
                elif len(keys) == block:
                    close(False)
                keys.append(hashlib.blake2b((keys[-1] if keys else before) + digest, digest_size=16).digest())
                words.append(n)
            yield _batch(rows)
            rows = []
        close(True)
        yield _batch(rows)

    ordered = digests.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    return ordered.mapInArrow(run, "conv_id long, depth long, before binary, keys array<binary>, words array<long>, is_last boolean")


_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_TYPES)
    names = ["conv_id", "depth", "before", "keys", "words", "is_last"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names)


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """``(key, parent, depth, words, conv_id, n_convs)`` for every distinct beginning of one or more turns."""
    end = F.element_at("keys", -1)
    whole = saved(
        blocks.groupBy(end.alias("end")).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "before", "keys", "words")]
        ),
        "conversations",
    )
    # Where a block has all conversations of the one before it, none has parted.
    came = whole.select(F.col("end").alias("before"), F.col("n_convs").alias("n_before"))
    later = whole.where("depth > 0").join(came, "before").withColumn("part", F.col("n_convs") < F.col("n_before")).drop("n_before")
    every = whole.where("depth = 0").withColumn("part", F.lit(True)).unionByName(later)
    turns = every.select("*", F.posexplode("keys").alias("at", "key")).select(
        "part",
        "key",
        F.when(F.col("at") == 0, F.col("before")).otherwise(F.get("keys", F.col("at") - 1)).alias("parent"),
        (F.col("depth") + F.col("at") + 1).alias("depth"),
        F.get("words", "at").alias("words"),
        "conv_id",
        "n_convs",
    )
    refined = turns.where("part").groupBy("key", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return turns.where("not part").drop("part").unionByName(refined)


def _subtree_sums(nodes: DataFrame, first: int | None) -> DataFrame:
    """Add up ``leaf`` and ``saving`` below every node.

    A node is named after its smallest conversation, and so are all nodes below it on that
    conversation's way: a chain.  Chains hang on chains, in the end all on that of the
    ``first`` conversation; their sums are passed up over twice as many chains in each round.
    """
    sums = ["leaf", "saving"]
    plus = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
    top = nodes.groupBy("conv_id").agg(F.min_by(F.struct("parent_conv_id", "depth"), "depth").alias("top"), *[F.sum(c).alias(c) for c in sums])
    place = ["conv_id", "parent_conv_id", "depth", *sums]
    chains = top.select("conv_id", "top.parent_conv_id", (F.col("top.depth") - 1).alias("depth"), *sums, F.col("top.parent_conv_id").alias("above"))
    chains = saved(chains, "conversations")
    while not (hanging := chains.where("above is not null")).isEmpty():
        below = hanging.groupBy(F.col("above").alias("conv_id")).agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
        higher = hanging.select(F.col("conv_id").alias("above"), F.col("above").alias("higher"))
        added = chains.join(below, "conv_id", "left").select(*place[:3], *map(plus, sums), "above")
        passing = added.where(F.col("above") != first).join(higher, "above", "left").select(*place, F.col("higher").alias("above"))
        resting = added.where(F.col("above").isNull() | (F.col("above") == first)).select(*place, F.lit(None).cast("long").alias("above"))
        chains = saved(passing.unionByName(resting), "conversations")
    hung = chains.where("parent_conv_id is not null").groupBy(F.col("parent_conv_id").alias("conv_id"), "depth").agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return nodes.join(hung, ["conv_id", "depth"], "left").select(*[c for c in nodes.columns if c not in sums], *[F.sum(plus(c)).over(upward).alias(c) for c in sums])


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)`` as ``(nodes, ends)``.

    ``nodes`` has one row for each distinct sequence of first turns, and one for the empty
    sequence that all begin with: ``conv_id`` (the smallest with this beginning), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (over
    all nodes from here on, words of the last turn times the conversations beyond the first
    that hold it), and ``key``.  ``ends`` has the ``key`` of the node that each ``conv_id`` ends at.

    Turns go by ``turn``, null first; equal ones in an order of their own that is always the
    same.  A null role or text is empty.  Rows without ``conv_id`` take no part.
    ``without_turns(conv_id)`` names conversations that have none and end at the root.
    No conversations at all give no nodes.  Other columns are ignored.
    """
    blocks = saved(turn_blocks(turns, block), "conversations")
    ends = blocks.where("is_last").select("conv_id", F.element_at("keys", -1).alias("key"))
    if without_turns is not None:
        silent = without_turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(silent.join(ends, "conv_id", "left_anti").withColumn("key", F.lit(bytearray(ROOT))))
    ends = saved(ends, "conversations")
    first, count = ends.agg(F.min("conv_id"), F.count("*")).first()
    spark = turns.sparkSession
    root = spark.createDataFrame(
        [(bytearray(ROOT), None, 0, 0, first, count)] if count else [], "key binary, parent binary, depth long, words long, conv_id long, n_convs long"
    )
    nodes = saved(_turn_nodes(blocks).unionByName(root), "conversations")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    # Every first turn hangs on the root, whose name is known; the others look theirs up.
    above = nodes.where("depth > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = reduce(
        DataFrame.unionByName,
        [
            nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")),
            nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long")),
            nodes.where("depth > 1").join(above, "parent"),
        ],
    )
    valued = named.join(children, "key", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saving"),
        "key",
    )
    summed = _subtree_sums(saved(valued, "conversations"), first)
    return summed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaf").alias("n_leaves"), F.col("saving").alias("saved_tokens"), "key"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of the conversations that end there: their numbers in
    ascending order, with commas between.  They are read one after another, never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = own, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], _DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": state.hexdigest()}], _DIGESTS)

    ordered = ends.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(run, "key binary, ends_sha256 string")


_DIGESTS = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])


def trie_report(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, without_turns)
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.join(end_digests(ends), "key", "left").drop("key").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nobody)))
