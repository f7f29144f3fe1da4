"""A Bloom-filter sketch of the device history as a small DataFrame.

The sketch is ``(word BIGINT, bits BIGINT)``: bit ``b`` of word ``w`` is bit
``64 * w + b`` of the filter.  Building is a partial-plus-final ``bit_or``
aggregation, so each map task sends at most one row per word.  The sketch has
at most ``ceil(m / 64)`` rows whatever the data size (74,884 rows, about
1.2 MB, at 1,000,000 pairs and 10 %), which is the bound that makes it safe to
broadcast.  Probing costs ``k`` broadcast hash joins on the word, with no
shuffle of the probed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.functions.bloom import BloomSpec, bit_position, mask_of, word_of
from probeflow.operators.visits import PAIR

DEFAULT_SPEC = BloomSpec(capacity=1_000_000, error_rate=0.1)


def bloom_positions(keys: DataFrame, spec: BloomSpec, key_cols=PAIR) -> DataFrame:
    """``(word, mask)`` rows, one per hash of each key."""
    positions = F.array(*[bit_position(spec, i, *key_cols) for i in range(spec.num_hashes)])
    return keys.select(F.explode(positions).alias("_pos")).select(
        word_of(F.col("_pos")).alias("word"), mask_of(F.col("_pos")).alias("mask")
    )


def build_sketch(keys: DataFrame, spec: BloomSpec = DEFAULT_SPEC, key_cols=PAIR) -> DataFrame:
    """The sketch of the distinct rows of ``keys[key_cols]``."""
    return (
        bloom_positions(keys.where(_all_present(key_cols)), spec, key_cols)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Union of sketches of the same spec: OR of their words."""
    out = sketches[0]
    for other in sketches[1:]:
        out = out.unionByName(other)
    return out.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def history_sketch(history: DataFrame, spec: BloomSpec = DEFAULT_SPEC) -> DataFrame:
    """Sketch of every stored pair with both ids present."""
    return build_sketch(history.select(*PAIR), spec)


def _all_present(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sketch_contains(
    keys: DataFrame, sketch: DataFrame, spec: BloomSpec = DEFAULT_SPEC, key_cols=PAIR, out: str = "maybe_known"
) -> DataFrame:
    """``keys`` with a column ``out``: true when all ``k`` bits of the key are set.

    False answers are certain; true answers may be false hits.
    """
    small = F.broadcast(sketch.select(F.col("word").alias("_w"), F.col("bits").alias("_b")))
    df = keys
    hit = F.lit(True)
    for i in range(spec.num_hashes):
        pos = bit_position(spec, i, *key_cols)
        wcol, mcol, bcol = f"_w{i}", f"_m{i}", f"_b{i}"
        df = df.withColumn(wcol, word_of(pos)).withColumn(mcol, mask_of(pos))
        probe = small.select(F.col("_w").alias(f"_sw{i}"), F.col("_b").alias(bcol))
        df = df.join(probe, df[wcol] == probe[f"_sw{i}"], "left")
        hit = hit & F.coalesce((F.col(bcol).bitwiseAND(F.col(mcol))) != 0, F.lit(False))
        df = df.drop(f"_sw{i}")
    tmp = [c for i in range(spec.num_hashes) for c in (f"_w{i}", f"_m{i}", f"_b{i}")]
    return df.withColumn(out, hit & _all_present(key_cols)).drop(*tmp)
