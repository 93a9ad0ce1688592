"""What changes, returns, overloads and dominates in the API's traffic.

Each job first reduces the log to small counts or summaries per day, minute or URI,
so that a busy day, node or URI costs few rows in the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.access_log import event_time_from_text
from linetally.functions.text import trim_line
from linetally.functions.time import floor_to_minute
from linetally.operators.lines import physical_lines
from linetally.operators.parse import select_where, well_formed_fields
from linetally.plans.access_logs import (
    PHYSICAL_LOG_LINES_SQL,
    TIMEOUT_LINE_PATTERN,
    TIMEOUT_LINE_SQL_PATTERN,
    TRIMMED_SQL,
    WELL_FORMED_LOG_LINES_SQL,
    uri_hit_counts,
    well_formed_lines,
)
from linetally.plans.count_reports import VALID_REPORT_LINES_SQL, read_count_reports
from linetally.plans.tables import LOG_PLACE, log_lines
from linetally.plans.uri_history import REPORT_DAY_PATTERN
from linetally.plans.workspace import materialize, new_scratch

#: log2 of the entries of a day's user summary (0.5 MB); estimates are off by about 0.4 %
SUMMARY_LG_K = 16


# ---------------------------------------------------------------- returning users


def store_user_summaries(logs: DataFrame, path: str) -> DataFrame:
    """Write ``(day, users)``: one sketch of the day's distinct user ids, replacing earlier ones.

    Copies of a line change nothing in a sketch, so none are removed, and each task sends
    one sketch for a day however many lines it holds.
    """
    users = well_formed_fields(logs.select("line"), fields=("event_time", "user_id")).where("user_id <> ''")
    summaries = users.groupBy(F.to_date("event_time").alias("day")).agg(
        F.theta_sketch_agg("user_id", SUMMARY_LG_K).alias("users")
    )
    summaries.write.mode("overwrite").parquet(path)
    return logs.sparkSession.read.parquet(path)


def users_on_both_days(summaries: DataFrame) -> DataFrame:
    """``(day_a, day_b, users)``: estimated users seen on both days, for all pairs of stored days."""
    days = summaries.agg(F.array_sort(F.collect_set("day")).alias("days"))
    later = F.slice("days", F.col("place") + 2, F.size("days"))  # those after day_a
    pairs = days.select("days", F.posexplode("days").alias("place", "day_a")).select(
        "day_a", F.explode(later).alias("day_b")
    )
    first = summaries.select(F.col("day").alias("day_a"), F.col("users").alias("users_a"))
    second = summaries.select(F.col("day").alias("day_b"), F.col("users").alias("users_b"))
    both = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return pairs.join(first, "day_a").join(second, "day_b").select("day_a", "day_b", both.alias("users"))


def returning_users(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Users seen on both of two days, for every pair of days: ``(day_a, day_b, users)``.

    The log is read once, to store a summary per day at ``summaries``; pairs are
    answered from those alone. Lines without a user id are left out.
    """
    path = summaries or f"{new_scratch(spark, 'returning_users')}/summaries"
    return users_on_both_days(store_user_summaries(log_lines(spark, tables_dir), path))


# ---------------------------------------------------------------- before a timeout


def timeout_lines(logs: DataFrame) -> DataFrame:
    """``(log_file, byte_offset, timeout_time)`` of each upstream timeout that the gateway logged."""
    trimmed = logs.select(*LOG_PLACE, trim_line("line").alias("_trimmed"))
    time = event_time_from_text(F.substr("_trimmed", F.lit(9), F.lit(23)))
    timed = trimmed.withColumn("_time", F.when(F.col("_trimmed").rlike(TIMEOUT_LINE_PATTERN), time))
    found = [*(F.col(c) for c in LOG_PLACE), F.col("_time").alias("timeout_time")]
    return physical_lines(select_where(timed, F.col("_time").isNotNull(), found), LOG_PLACE)


def gateway_node(log_file: str = "log_file") -> Column:
    """The gateway node that wrote a log file: what follows the last ``.node`` in its name."""
    return F.substring_index(log_file, ".node", -1)


def requests_before_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URIs called on a node in the 60 seconds before each of its upstream timeouts:
    ``(log_file, byte_offset, timeout_time, uri, hits)``.

    Calls in the millisecond of the timeout itself don't count. Timeouts and calls meet
    by node and minute; those 60 seconds lie in a timeout's own minute and the one before.
    """
    logs = log_lines(spark, tables_dir)
    calls = (
        well_formed_lines(logs, ("event_time", "uri"))
        .groupBy(gateway_node().alias("node"), "event_time", "uri")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("minute", floor_to_minute("event_time"))
    )
    own = floor_to_minute("timeout_time")
    timeouts = timeout_lines(logs).select(
        "*",
        gateway_node().alias("node"),
        F.explode(F.array(own, own - F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
    )
    just_before = (F.col("event_time") < F.col("timeout_time")) & (
        F.col("event_time") >= F.col("timeout_time") - F.expr("INTERVAL 60 SECONDS")
    )
    return (
        calls.join(timeouts, ["node", "minute"])
        .where(just_before)
        .groupBy(*LOG_PLACE, "timeout_time", "uri")
        .agg(F.sum("n").alias("hits"))
    )


# ---------------------------------------------------------------- busy areas


def uri_tree_hot_spots(spark: SparkSession, tables_dir: str, min_percent: int = 1) -> DataFrame:
    """Path prefixes with at least ``min_percent`` of all hits beyond the busy areas inside
    them: ``(prefix, hits, own_hits)``.

    The tree is searched level by level, and only below prefixes that hold enough hits to
    matter. At most ``100 / min_percent`` prefixes of a level do, so these few are compared
    on the driver; the counts of the URIs stay where they are.
    """
    counts = materialize(
        uri_hit_counts(log_lines(spark, tables_dir)).withColumn(
            "depth", F.length("key") - F.length(F.replace("key", F.lit("/"), F.lit(""))) + 1
        ),
        f"{new_scratch(spark, 'uri_tree_hot_spots')}/counts",
    )
    total = counts.agg(F.sum("cnt")).first()[0]
    levels: list[dict[str, int]] = []
    while total:
        level = len(levels) + 1
        below = counts.where(F.col("depth") >= level)
        if levels:
            below = below.where(F.substring_index("key", "/", level - 1).isin(list(levels[-1])))
        busy = (
            below.groupBy(F.substring_index("key", "/", level).alias("prefix"))
            .agg(F.sum("cnt").alias("hits"))
            .where(F.col("hits") * 100 >= total * min_percent)
        )
        found = {row["prefix"]: row["hits"] for row in busy.collect()}
        if not found:
            break
        levels.append(found)
    spots, inside = [], {}  # ``inside``: hits of the hot spots below each prefix
    for level in reversed(levels):
        covered: dict[str, int] = {}
        for prefix, hits in level.items():
            own = hits - inside.get(prefix, 0)
            if own * 100 >= total * min_percent:
                spots.append((prefix, hits, own))
                own = 0
            if "/" in prefix:
                parent = prefix.rpartition("/")[0]
                covered[parent] = covered.get(parent, 0) + hits - own
        inside = covered
    return spark.createDataFrame(spots, "prefix string, hits bigint, own_hits bigint")


# ---------------------------------------------------------------- shifts in traffic


def daily_uri_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, day, hits)`` from earlier count reports and the current log, added up."""
    reported = read_count_reports(spark, tables_dir).select(
        "key", F.regexp_extract("report_file", REPORT_DAY_PATTERN, 1).try_cast("date").alias("day"), "cnt"
    )
    logged = well_formed_lines(log_lines(spark, tables_dir), ("event_time", "uri"))
    counted = logged.groupBy(F.col("uri").alias("key"), F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return (
        reported.where("day IS NOT NULL").union(counted).groupBy("key", "day").agg(F.sum("cnt").alias("hits"))
    )


def traffic_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each URI's daily hits shifted most:
    ``(key, change_day, mean_before, mean_after, fit)``.

    ``fit`` is the share of the variation between days that goes away when the days before
    ``change_day`` and those from it on each get a mean of their own. A day on which a URI
    wasn't called counts 0 hits. URIs with the same hits every day are left out.

    Days without calls aren't filled in: between two days with calls the fit is best next to
    one of them, so a URI costs as many rows as it has days with calls.
    """
    hits = materialize(daily_uri_hits(spark, tables_dir), f"{new_scratch(spark, 'traffic_changes')}/hits")
    calendar = sorted(row["day"] for row in hits.select("day").distinct().collect())
    n = len(calendar)
    places = spark.createDataFrame(list(enumerate(calendar)), "place int, day date")
    whole = Window.partitionBy("key")
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x, mean = F.col("hits").cast("double"), F.col("total") / F.lit(float(max(n, 1)))
    series = (
        hits.where("hits > 0")
        .join(F.broadcast(places), "day")
        .withColumns(
            {
                "total": F.sum(x).over(whole),
                "called": F.count(F.lit(1)).over(whole),
                "least": F.min("hits").over(whole),
                "most": F.max("hits").over(whole),
                "through": F.sum(x).over(so_far),
            }
        )
        .where((F.col("called") < n) | (F.col("least") < F.col("most")))
        .withColumn(
            "variation",
            F.sum((x - mean) * (x - mean)).over(whole) + (F.lit(n) - F.col("called")) * mean * mean,
        )
    )
    sides = F.array(
        F.struct(F.col("place").alias("before"), (F.col("through") - x).alias("sum")),
        F.struct((F.col("place") + 1).alias("before"), F.col("through").alias("sum")),
    )
    k, before, total = F.col("before"), F.col("sum"), F.col("total")
    shift = n * before - k * total
    splits = (
        series.select("key", "total", "variation", F.inline(sides))
        .where((k > 0) & (k < n))
        .withColumn("fit", shift / (k * (n - k)) * shift / (n * F.col("variation")))
    )
    best = splits.groupBy("key", "total").agg(
        F.min_by(F.struct("before", "sum", "fit"), F.struct(-F.round("fit", 9), "before")).alias("best")
    )
    return (
        best.select("key", "total", "best.*")
        .join(F.broadcast(places.withColumnRenamed("place", "before")), "before")
        .select(
            "key",
            F.col("day").alias("change_day"),
            (before / k).alias("mean_before"),
            ((total - before) / (n - k)).alias("mean_after"),
            "fit",
        )
    )


# The same results as DuckDB statements over the stored tables.
REQUESTS_BEFORE_TIMEOUTS_SQL = f"""
WITH timeouts AS (
    SELECT log_file, byte_offset,
           strptime(substr(t, 9, 23), '%Y-%m-%d %H:%M:%S,%g') AS timeout_time
    FROM (SELECT *, {TRIMMED_SQL} AS t FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL)
    WHERE regexp_matches(t, {TIMEOUT_LINE_SQL_PATTERN})
      AND try_strptime(substr(t, 9, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
)
SELECT t.log_file, t.byte_offset, t.timeout_time, c.uri, count(*)::BIGINT AS hits
FROM timeouts t JOIN ({WELL_FORMED_LOG_LINES_SQL}) c
  ON list_last(string_split(c.log_file, '.node')) = list_last(string_split(t.log_file, '.node'))
 AND c.event_time < t.timeout_time AND c.event_time >= t.timeout_time - INTERVAL 60 SECONDS
GROUP BY ALL
"""
TRAFFIC_CHANGES_SQL = f"""
WITH daily AS (
    SELECT key, day, sum(cnt)::DOUBLE AS hits FROM (
        SELECT key, TRY_CAST(regexp_extract(report_file, '{REPORT_DAY_PATTERN}', 1) AS DATE) AS day, cnt
        FROM ({VALID_REPORT_LINES_SQL})
        UNION ALL
        SELECT uri, CAST(event_time AS DATE), 1 FROM ({WELL_FORMED_LOG_LINES_SQL}))
    WHERE day IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT k.key, d.day, coalesce(hits, 0) AS hits
    FROM (SELECT DISTINCT key FROM daily) k CROSS JOIN (SELECT DISTINCT day FROM daily) d
    LEFT JOIN daily USING (key, day)
),
splits AS (
    SELECT key, day, avg(hits) OVER b AS mean_before, avg(hits) OVER a AS mean_after,
           count(*) OVER b AS n_before, count(*) OVER a AS n_after,
           avg(hits) OVER w AS mean, var_pop(hits) OVER w AS var, count(*) OVER w AS n,
           min(hits) OVER w AS low, max(hits) OVER w AS high
    FROM filled
    WINDOW w AS (PARTITION BY key),
           b AS (PARTITION BY key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           a AS (PARTITION BY key ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
fits AS (
    SELECT *, (n_before * (mean_before - mean) ** 2 + n_after * (mean_after - mean) ** 2) / (n * var) AS fit
    FROM splits WHERE n_before > 0 AND low < high
)
SELECT key, day AS change_day, mean_before, mean_after, fit FROM fits
QUALIFY row_number() OVER (PARTITION BY key ORDER BY round(fit, 9) DESC, day) = 1
"""
