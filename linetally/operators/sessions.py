"""Sessionization of timed events per user.

A session is a maximal run of a user's events in which each event follows the
previous one by at most ``gap``. Two events that fall into the same bucket of
width ``gap`` are closer than ``gap``, so they always share a session. The
events are therefore first reduced to one row per (user, bucket) with the
bucket's first time, last time and count, a partial aggregation that collapses
even the busiest user to at most one row per bucket before any shuffle. Only
those bucket rows are ordered per user (at most one row per ``gap`` of the
covered time span), and sessions are cut where a bucket starts more than
``gap`` after the previous bucket ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    df: DataFrame,
    user: str,
    time: str,
    gap_minutes: int = 30,
) -> DataFrame:
    """Rows ``(user, session_start, session_end, hits)``, one per session."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    buckets = (
        df.groupBy(user, F.window(time, f"{int(gap_minutes)} minutes").start.alias("_bucket"))
        .agg(
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    by_user = Window.partitionBy(user).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_user)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session",
        F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy(user, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("hits"),
    ).drop("_session")
