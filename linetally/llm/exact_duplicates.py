"""Exact duplicates, with frequent texts taken out of the shuffle.

A text that many documents share would send all its rows to one task. So frequent
digests are found first, with Spark's frequent-items sketch, a Misra-Gries summary
that keeps a bounded number of counters and merges between tasks. Their rows are
then counted exactly, and the winner of each is broadcast and marked where the rows
are read. Only the remaining digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.sketches import heavy_hitters
from linetally.plans.workspace import materialize, new_scratch

#: share of all rows from which a text counts as frequent; at most 1.5 / SUPPORT texts can
SUPPORT = 0.0002


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text without its white space; a null is an empty text."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs(doc_id, text)``.

    Texts are equal when they are identical without white space (space and U+0009 to
    U+000D); a null equals an empty text. Of equal texts, the row with the most code
    points stays, then that with the smallest ``doc_id``; rows without one come last.
    Of fully equal rows, repeated ``doc_id`` included, exactly one has ``kept`` set.
    Other columns are ignored.
    """
    scratch = new_scratch(docs.sparkSession, "exact-duplicates")
    rows = materialize(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.struct(
                (-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"),
                F.col("doc_id").isNull().alias("nameless"),
                F.col("doc_id"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("place"),
        ),
        f"{scratch}/digests",
    )
    # a sketched item is 64 bits of the digest: a collision adds a candidate, never an error
    item = F.xxhash64("digest")
    frequent = (
        heavy_hitters(rows.select(item.alias("item")), "item", support, support / 3, f"{scratch}/frequent", verify=False)
        .where("cnt > 1")
        .select(F.col("item").cast("long").alias("item"))
    )
    winners = materialize(
        rows.join(F.broadcast(frequent), item == F.col("item"), "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("group_size")),
        f"{scratch}/winners",
    )
    marked = rows.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").withColumns(
        {"first": F.min("place").over(same), "group_size": F.count("*").over(same)}
    )
    return marked.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
