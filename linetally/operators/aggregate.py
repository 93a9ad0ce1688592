"""Counting, merging, distinct keys, ordering and ranking of count tables.

A count table is a DataFrame ``(key string, cnt bigint)``. All aggregations
are plain ``groupBy`` aggregates, so Spark combines partial counts on the map
side before the shuffle: a hot key costs one row per map task, not one row per
occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col


def count_by_key(df: DataFrame, key: ColumnOrName, name: str = "key") -> DataFrame:
    """One row per distinct key value: ``(name, cnt)``, cnt the number of rows."""
    return df.groupBy(_col(key).alias(name)).agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(*counts: DataFrame, key: str = "key") -> DataFrame:
    """Sum partial count tables per key (the final step of a partial aggregation).

    Merging the counts of any split of the input gives the counts of the whole.
    """
    if not counts:
        raise ValueError("merge_counts needs at least one count table")
    union = reduce(
        lambda a, b: a.unionByName(b), (c.select(key, F.col("cnt").cast("bigint")) for c in counts)
    )
    return union.groupBy(key).agg(F.sum("cnt").alias("cnt"))


def distinct_keys(df: DataFrame, key: ColumnOrName, name: str = "key") -> DataFrame:
    """Each distinct key once with the constant count 1."""
    return (
        df.select(_col(key).alias(name))
        .distinct()
        .withColumn("cnt", F.lit(1).cast("bigint"))
    )


def sort_by_key(counts: DataFrame, key: str = "key", single_file: bool = False) -> DataFrame:
    """Order a report by key bytes (Spark's binary string order is UTF-8 byte order).

    By default the result is range-partitioned, so sorted part files are
    written in parallel. ``single_file`` moves the already aggregated rows into
    one partition and sorts there, for a report that must be one file.
    """
    if single_file:
        return counts.repartition(1).sortWithinPartitions(key)
    return counts.orderBy(key)


def number_by_key(df: DataFrame, key: str, id_col: str, scratch: str) -> DataFrame:
    """Add ``id_col``: the 0-based position of each (distinct) key in byte order.

    The rows are range-partitioned and sorted on ``key``; each row records its
    partition and its position inside it, and that table is written to
    ``scratch`` so both numbers are fixed. The per-partition row counts (one
    row per partition, so a bounded table) give each partition's offset, which
    is broadcast back. No step moves all rows into one task.
    """
    ranged = (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ranged.write.mode("errorifexists").parquet(scratch)
    stored = df.sparkSession.read.parquet(scratch)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    index_in_part = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    others = [c for c in stored.columns if c not in ("_part", "_seq")]
    return stored.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + index_in_part).alias(id_col), *others
    )


def top_k(counts: DataFrame, k: int, key: str = "key", value: str = "cnt") -> DataFrame:
    """The k rows with the largest value, ties by key bytes, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition
    keeps its own top k and only those rows meet in the final merge.
    """
    ranked = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return ranked.select(F.row_number().over(w).alias("rank"), key, value)
