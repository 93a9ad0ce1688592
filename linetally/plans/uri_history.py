"""When each URI was called, across earlier count reports and current logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.report_line import parse_report_line
from linetally.operators.parse import well_formed_fields
from linetally.plans.access_logs import WELL_FORMED_LOG_LINES_SQL
from linetally.plans.count_reports import VALID_REPORT_LINES_SQL
from linetally.plans.tables import log_lines, report_lines

REPORT_DAY_PATTERN = r"uri-hits\.([0-9]{4}-[0-9]{2}-[0-9]{2})"


def uri_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day and number of days with calls, per URI:
    ``(key, first_day, last_day, active_days)``.

    New endpoints show by their first day, dead ones by their last. A report
    counts for the day in its file name, a well-formed log line for the day of
    its request. Repeated rows change nothing, so they are reduced to distinct
    (URI, day) pairs before anything is counted.
    """
    reported = (
        report_lines(spark, tables_dir)
        .select("report_file", parse_report_line("line").alias("p"))
        .where(F.col("p.valid") & (F.col("p.cnt") > 0))
        .select(
            F.col("p.key").alias("key"),
            F.regexp_extract("report_file", REPORT_DAY_PATTERN, 1).try_cast("date").alias("day"),
        )
    )
    logged = well_formed_fields(log_lines(spark, tables_dir), fields=("event_time", "uri")).select(
        F.col("uri").alias("key"), F.to_date("event_time").alias("day")
    )
    days = reported.where(F.col("day").isNotNull()).union(logged).distinct()
    return days.groupBy("key").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
    )


# The same result as a DuckDB statement over ``report_lines`` and ``api_log_lines``.
URI_LIFECYCLE_SQL = f"""
SELECT key, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS active_days
FROM (
    SELECT key, TRY_CAST(regexp_extract(report_file, '{REPORT_DAY_PATTERN}', 1) AS DATE) AS day
    FROM ({VALID_REPORT_LINES_SQL}) WHERE cnt > 0
    UNION ALL
    SELECT uri, CAST(event_time AS DATE) FROM ({WELL_FORMED_LOG_LINES_SQL})
)
WHERE day IS NOT NULL
GROUP BY key
"""
