"""Call sequences that many user sessions share.

A long sequence is shared only if both its start and its end, one call shorter, are
shared. So the search starts from single calls and joins neighbouring places of shared
sequences, one call longer each time, until none is shared any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.access_logs import WELL_FORMED_LOG_LINES_SQL, well_formed_lines
from linetally.plans.tables import LOG_PLACE, log_lines
from linetally.plans.workspace import materialize, new_scratch


def session_calls(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(user_id, session, place, size, uri)``: every line's session and its place in it, from 0.

    Lines of a user in the same ``gap_minutes`` of the clock always share a session. So
    lines are ordered within such a stretch only, and a user's stretches, not lines,
    are put in order to number sessions and to know where each stretch starts.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    stretch = F.window("event_time", f"{int(gap_minutes)} minutes").start
    # The join below would put this filter into one of its inputs only. With it in both, they are
    # equal up to the shuffle that drops copies, and Spark reads and shuffles the lines once.
    timed = lines.withColumn("stretch", stretch).where("stretch IS NOT NULL")
    stretches = timed.groupBy("user_id", "stretch").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    by_user = Window.partitionBy("user_id").orderBy("stretch")
    begins = F.coalesce(F.col("first") > F.lag("last").over(by_user) + gap, F.lit(True))
    by_session = Window.partitionBy("user_id", "session")
    placed = (
        stretches.withColumn("begins", begins.cast("int"))
        .withColumn("session", F.sum("begins").over(by_user))
        .withColumn("size", F.sum("n").over(by_session))
        .withColumn("start", F.sum("n").over(by_session.orderBy("stretch")) - F.col("n"))
    )
    in_order = Window.partitionBy("user_id", "stretch").orderBy("event_time", *LOG_PLACE)
    return (
        timed.withColumn("nth", F.row_number().over(in_order) - 1)
        .join(placed.select("user_id", "stretch", "session", "size", "start"), ["user_id", "stretch"])
        .select("user_id", "session", (F.col("start") + F.col("nth")).alias("place"), "size", "uri")
    )


def frequent_uri_paths(
    spark: SparkSession, tables_dir: str, gap_minutes: int = 30, min_share: float = 0.001
) -> DataFrame:
    """Sequences of two or more URIs called directly one after another in at least
    ``min_share`` of the sessions with two or more lines, and in two: ``(path, sessions)``.

    A gap of over ``gap_minutes`` starts a new session; a session counts once for a path.
    There is a pass for every length of a shared path; each reads only places of paths
    that are shared so far.
    """
    scratch = new_scratch(spark, "frequent_uri_paths")
    lines = well_formed_lines(log_lines(spark, tables_dir)).where("user_id <> ''")
    calls = materialize(session_calls(lines, gap_minutes).where("size > 1"), f"{scratch}/calls")
    sessions = calls.where("place = 0").count()
    least = max(2.0, min_share * sessions)

    def shared(places: DataFrame, path: list[str]) -> DataFrame:
        """The values of ``path`` that enough sessions hold, with their number."""
        once = places.groupBy("user_id", "session", *path).agg(F.lit(1).alias("one"))
        return once.groupBy(*path).agg(F.count("one").alias("sessions")).where(F.col("sessions") >= least)

    def numbered(paths: DataFrame, name: str) -> DataFrame:
        return materialize(paths.withColumn("id", F.monotonically_increasing_id()), f"{scratch}/{name}")

    known = numbered(shared(calls, ["uri"]).withColumn("path", F.array("uri")), "paths-1")
    places = materialize(
        calls.join(known.select("uri", "id"), "uri").select("user_id", "session", "place", "id"), f"{scratch}/places-1"
    )
    found, length = [], 1
    while True:
        length += 1
        after = places.select("user_id", "session", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
        pairs = materialize(places.join(after, ["user_id", "session", "place"]), f"{scratch}/pairs-{length}")
        heads = known.select("id", F.col("path").alias("head"))
        tails = known.select(F.col("id").alias("next"), F.element_at("path", -1).alias("last"))
        longer = shared(pairs, ["id", "next"]).join(heads, "id").join(tails, "next")
        known = numbered(
            longer.select(
                F.col("id").alias("head"), "next", "sessions", F.concat("head", F.array("last")).alias("path")
            ),
            f"paths-{length}",
        )
        if known.isEmpty():
            break
        found.append(known.select("path", "sessions"))
        joined = known.select(F.col("head").alias("id"), "next", F.col("id").alias("longer"))
        places = materialize(
            pairs.join(joined, ["id", "next"]).select("user_id", "session", "place", F.col("longer").alias("id")),
            f"{scratch}/places-{length}",
        )
    result = spark.createDataFrame([], "path array<string>, sessions bigint")
    for paths in found:
        result = result.union(paths)
    return result


# The same result as a DuckDB statement over ``api_log_lines``, for paths of up to 12 URIs.
FREQUENT_URI_PATHS_SQL = f"""
WITH timed AS (
    SELECT user_id, uri, event_time, log_file, byte_offset,
           event_time > lag(event_time) OVER w + INTERVAL 30 MINUTES AS gap
    FROM ({WELL_FORMED_LOG_LINES_SQL}) WHERE user_id <> ''
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, encode(log_file), byte_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY event_time, encode(log_file), byte_offset) AS session
    FROM timed
),
calls AS (
    SELECT user_id, session, list(uri ORDER BY event_time, encode(log_file), byte_offset) AS uris
    FROM numbered GROUP BY ALL HAVING count(*) > 1
),
paths AS (
    SELECT DISTINCT user_id, session, uris[s : s + n - 1] AS path
    FROM calls, range(1, len(uris)) a(s), range(2, 13) b(n) WHERE s + n - 1 <= len(uris)
)
SELECT path, count(*)::BIGINT AS sessions FROM paths
GROUP BY path HAVING count(*) >= greatest(2, 0.001 * (SELECT count(*) FROM calls))
"""
