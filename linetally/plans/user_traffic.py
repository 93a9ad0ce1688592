"""How users move through the API and how fast they call it.

Both jobs look at a user's lines in order of time. One user may hold a large share
of all lines, so lines are ordered within hours of a user, and only what an hour
needs from its neighbour is copied over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.time import floor_to_hour
from linetally.plans.access_logs import WELL_FORMED_LOG_LINES_SQL, well_formed_lines
from linetally.plans.tables import LOG_PLACE, log_lines


def uri_call_flow(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often users call one URI right after another: ``(from_uri, to_uri, cnt)``.

    A step joins two consecutive lines of a user that lie at most ``gap_minutes``
    (60 at most) apart, so the line before an hour's first one matters only if it is
    the last of the hour before. Lines of equal time are ordered by their place.
    """
    if not 0 < gap_minutes <= 60:
        raise ValueError("gap_minutes must lie in 1..60")
    order = ("event_time", *LOG_PLACE)
    lines = (
        well_formed_lines(log_lines(spark, tables_dir))
        .where(F.col("user_id") != "")
        .select("user_id", floor_to_hour("event_time").alias("hour"), *order, "uri", F.lit(True).alias("own"))
    )
    last = lines.groupBy("user_id", "hour").agg(F.max(F.struct(*order, "uri")).alias("last"))
    carried = last.select(
        "user_id", F.expr("hour + INTERVAL 1 HOUR").alias("hour"), "last.*", F.lit(False).alias("own")
    )
    in_order = Window.partitionBy("user_id", "hour").orderBy(*order)
    steps = (
        lines.union(carried)
        .withColumn("from_uri", F.lag("uri").over(in_order))
        .withColumn("from_time", F.lag("event_time").over(in_order))
        .where(
            F.col("own")
            & (F.col("event_time") <= F.col("from_time") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
        )
    )
    return steps.groupBy("from_uri", F.col("uri").alias("to_uri")).agg(F.count(F.lit(1)).alias("cnt"))


def user_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most requests within 60 seconds: ``(user_id, peak_hits, peak_start)``.

    The 60 seconds start at one of the user's lines, and a line exactly 60 seconds
    later is outside; of equal peaks the earliest is returned. Lines of equal time are counted
    before they are ordered, and an hour's first minute is copied to the hour before.
    """
    moments = (
        well_formed_lines(log_lines(spark, tables_dir), ("user_id", "event_time"))
        .where(F.col("user_id") != "")
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("hits"))
        .withColumn("own_hour", floor_to_hour("event_time"))
    )
    hours = F.when(
        F.minute("event_time") == 0,
        F.array("own_hour", F.expr("own_hour - INTERVAL 1 HOUR")),
    ).otherwise(F.array("own_hour"))
    counted = moments.withColumn("hour", F.explode(hours)).withColumn(
        "in_minute",
        F.expr(
            """sum(hits) OVER (PARTITION BY user_id, hour ORDER BY event_time
               RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999' SECOND FOLLOWING)"""
        ),
    )
    best = (
        counted.where(F.col("hour") == F.col("own_hour"))
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("in_minute")).alias("neg"), "event_time")).alias("best"))
    )
    return best.select(
        "user_id", (-F.col("best.neg")).alias("peak_hits"), F.col("best.event_time").alias("peak_start")
    )


# The same results as DuckDB statements over ``api_log_lines``.
URI_CALL_FLOW_SQL = f"""
SELECT from_uri, uri AS to_uri, count(*)::BIGINT AS cnt
FROM (
    SELECT uri, event_time, lag(uri) OVER w AS from_uri, lag(event_time) OVER w AS from_time
    FROM ({WELL_FORMED_LOG_LINES_SQL}) WHERE user_id <> ''
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, encode(log_file), byte_offset)
)
WHERE event_time <= from_time + INTERVAL 30 MINUTES
GROUP BY ALL
"""
USER_PEAK_RATES_SQL = f"""
SELECT user_id, max(hits)::BIGINT AS peak_hits, arg_min(event_time, (-hits, event_time)) AS peak_start
FROM (
    SELECT user_id, event_time, count(*) OVER (
        PARTITION BY user_id ORDER BY event_time
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59999 MILLISECONDS FOLLOWING
    ) AS hits
    FROM ({WELL_FORMED_LOG_LINES_SQL}) WHERE user_id <> ''
)
GROUP BY user_id
"""
