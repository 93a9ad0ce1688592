"""Jobs over lines of earlier ``key<TAB>count`` reports (the ``report_lines`` table):
reading them back, setting malformed lines aside and merging partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.report_line import parse_report_line
from linetally.operators.aggregate import merge_counts
from linetally.operators.lines import physical_lines
from linetally.plans.access_logs import URI_HIT_COUNTS_SQL, uri_hit_counts
from linetally.plans.reporting import publish_report
from linetally.plans.tables import REPORT_PLACE, log_lines, report_lines
from linetally.plans.workspace import new_scratch
from linetally.sources.guard import check_output_for
from linetally.sources.text_files import read_kv_text, write_kv_text

_FLAGGED_SCHEMA = (
    "report_file string, line_no bigint, line string, key string, cnt bigint, valid boolean"
)


def parsed_report_lines(reports: DataFrame) -> DataFrame:
    """Physical report lines with ``(valid, key, cnt)`` parsed from each line."""
    flagged = reports.select(*REPORT_PLACE, "line", parse_report_line("line").alias("p")).select(
        *REPORT_PLACE, "line", "p.key", "p.cnt", F.col("p.valid").alias("valid")
    )
    return physical_lines(flagged, REPORT_PLACE)


def report_values(reports: DataFrame) -> DataFrame:
    """``(key, cnt)`` of every valid line; copies of a line are not removed here."""
    parsed = reports.select(parse_report_line("line").alias("p")).where(F.col("p.valid"))
    return parsed.select("p.key", "p.cnt")


def read_count_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(report_file, line_no, key, cnt)`` of every valid physical line."""
    parsed = parsed_report_lines(report_lines(spark, tables_dir))
    return parsed.where("valid").select(*REPORT_PLACE, "key", "cnt")


def report_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(report_file, line_no, line)`` of every physical line that is not valid."""
    parsed = parsed_report_lines(report_lines(spark, tables_dir))
    return parsed.where(~F.col("valid")).select(*REPORT_PLACE, "line")


def merge_count_reports(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Total per key over all report files; malformed lines go to a quarantine.

    One pass writes the parsed lines split by validity (a table partitioned by
    ``valid``); the totals are summed from the valid part and published as a
    sorted report. The other lines, with file and line number, replace the
    Parquet table at ``quarantine``.
    """
    reports = report_lines(spark, tables_dir)
    if quarantine is not None:
        check_output_for(quarantine, reports)
    scratch = new_scratch(spark, "merge_count_reports")
    split_path = f"{scratch}/lines"
    parsed_report_lines(reports).write.partitionBy("valid").parquet(split_path)
    stored = spark.read.schema(_FLAGGED_SCHEMA).parquet(split_path)
    if quarantine is not None:
        rejected = stored.where(~F.col("valid")).select(*REPORT_PLACE, "line")
        rejected.write.mode("overwrite").parquet(quarantine)
    totals = merge_counts(stored.where("valid").select("key", "cnt"))
    published = publish_report(totals, output or f"{scratch}/report", scratch, inputs=(reports,))
    return published.orderBy("key")


def write_kv_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid report rows as raw ``key<TAB>count`` text and read them back."""
    rows = read_count_reports(spark, tables_dir).select("key", "cnt")
    path = f"{new_scratch(spark, 'write_kv_text')}/report"
    write_kv_text(rows, path)
    return read_kv_text(spark, path)


def uri_totals_all_days(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """All-time hits per URI: earlier report values plus current log hits."""
    reports = report_lines(spark, tables_dir)
    logs = log_lines(spark, tables_dir)
    parsed = parsed_report_lines(reports).where("valid").select("key", "cnt")
    totals = merge_counts(parsed, uri_hit_counts(logs))
    scratch = new_scratch(spark, "uri_totals_all_days")
    published = publish_report(
        totals, output or f"{scratch}/report", scratch, inputs=(reports, logs)
    )
    return published.orderBy("key")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables ``report_lines`` and ``api_log_lines`` that
# state what the jobs above return; the tests compare each job with them.

PARSED_REPORT_LINES_SQL = """
SELECT report_file, line_no, line, v,
       coalesce(strpos(line, chr(9)) > 0 AND regexp_full_match(v, '[0-9]{1,19}')
                AND try_cast(v AS BIGINT) IS NOT NULL, false) AS valid,
       substr(line, 1, length(line) - length(v) - 1) AS key,
       try_cast(v AS BIGINT) AS cnt
FROM (SELECT DISTINCT report_file, line_no, line,
             regexp_extract(line, '\\t([^\\t]*)$', 1) AS v
      FROM report_lines)
"""
VALID_REPORT_LINES_SQL = (
    f"SELECT report_file, line_no, key, cnt FROM ({PARSED_REPORT_LINES_SQL}) WHERE valid"
)
INVALID_REPORT_LINES_SQL = (
    f"SELECT report_file, line_no, line FROM ({PARSED_REPORT_LINES_SQL}) WHERE NOT valid"
)
MERGED_REPORT_COUNTS_SQL = (
    f"SELECT key, sum(cnt)::BIGINT AS cnt FROM ({VALID_REPORT_LINES_SQL}) GROUP BY key"
)
REPORT_ROWS_SQL = f"SELECT key, cnt FROM ({VALID_REPORT_LINES_SQL})"
URI_TOTALS_ALL_DAYS_SQL = f"""
SELECT key, sum(cnt)::BIGINT AS cnt FROM (
  SELECT key, cnt FROM ({VALID_REPORT_LINES_SQL})
  UNION ALL
  SELECT key, cnt FROM ({URI_HIT_COUNTS_SQL})) GROUP BY key
"""
