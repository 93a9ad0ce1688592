"""Approximate operators: distinct-count sketches, heavy hitters and sampling.

Each one bounds what crosses the shuffle independently of the data size:
HyperLogLog sketches are fixed-size per group, a frequent-items sketch holds a
fixed number of counters per task, and hash sampling keeps a fixed fraction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col
from linetally.plans.workspace import materialize

# log2 of the number of HyperLogLog buckets: 2^14 buckets give a relative
# standard error near 0.8%, and small sets are kept as exact coupon lists.
HLL_LG_K = 14
# A frequent-items sketch that tracks m items is off by at most this factor / m of all items.
SKETCH_ERROR_FACTOR = 3.5
# tasks that merge the sketches of all others before the last merge
SKETCH_GROUPS = 64


def approx_distinct(c: ColumnOrName, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values (HyperLogLog).

    Built on ``hll_sketch_agg``, whose partial sketches merge on the map side,
    so each group ships one fixed-size sketch per map task. A task that meets more
    than ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold`` groups (128 by
    default) sorts its rows instead; raise it where executors can hold more sketches.
    The sketch skips empty strings, so every value gets the same one-character prefix first:
    that keeps values distinct and lets the empty string count as a value.
    """
    tagged = F.concat(F.lit("v"), _col(c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("bigint")


def hash_sample(df: DataFrame, fraction: float, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Bernoulli sample that keeps each row with probability ``fraction``.

    The decision comes from a 64-bit hash of the ``keys`` columns and the seed,
    so copies of a row (same keys) are kept or dropped together and the sample
    is reproducible across task retries.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    threshold = int(fraction * (1 << 63))
    if threshold >= (1 << 63) - 1:
        return df
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return df.where(h < F.lit(threshold))


def heavy_hitters(
    df: DataFrame,
    item: str,
    support: float,
    error: float,
    scratch: str,
    verify: bool = True,
) -> DataFrame:
    """Items holding at least ``support`` of all occurrences, with their counts.

    Pass 1 keeps a frequent-items sketch per task and writes the candidates to
    ``scratch``. The sketches meet in ``SKETCH_GROUPS`` tasks before the last one
    merges them, so no task receives one from every other. With ``N`` non-null items,
    a sketched count lies between the true one and ``error * N`` above it. So every
    item sought is a candidate, and there are at most ``1 / (support - error)``.

    With ``verify`` (the default), pass 2 broadcasts the candidates, counts
    them exactly and returns those at or above ``support * N`` with exact counts.
    Without it, the candidates are returned with counts that never exceed the true
    ones and fall short by at most ``error * N``.
    """
    if not 0.0 < error < support <= 1.0:
        raise ValueError("need 0 < error < support <= 1")
    sketch_error = min(error, support / 3)
    tracked = math.ceil(SKETCH_ERROR_FACTOR / sketch_error)
    most = math.ceil(1 / (support - sketch_error))
    items = df.select(F.col(item).cast("string").alias("item")).where(F.col("item").isNotNull())
    merged = (
        items.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"),
            F.count(F.lit(1)).alias("n"),
        )
        .groupBy(F.lit(0).alias("_all"))  # no row at all without items, which can't be combined
        .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    )
    candidates = materialize(
        merged.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
        .where(F.col("count") >= F.col("n") * support)
        .select("item", (F.col("count") - F.floor(F.col("n") * error)).alias("cnt"), "n"),
        scratch,
    )
    if not verify:
        return candidates.select("item", "cnt")
    return (
        items.join(F.broadcast(candidates.select("item", "n")), "item")
        .groupBy("item", "n")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= F.col("n") * support)
        .select("item", "cnt")
    )
