"""The access log as a typed table, and a check that no bytes of it are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.access_logs import (
    PHYSICAL_LOG_LINES_SQL,
    WELL_FORMED_LOG_LINES_SQL,
    well_formed_lines,
)
from linetally.plans.tables import log_lines
from linetally.plans.workspace import materialize, new_scratch
from linetally.sources.guard import check_output_for

ACCESS_LOG_SCHEMA = (
    "log_date date, log_file string, byte_offset bigint, "
    "event_time timestamp_ntz, user_id string, uri string"
)
#: bytes of a log file whose lines are put in order together
COVERAGE_BLOCK = 64 << 20


def access_log_table(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the well-formed lines as a typed table partitioned by request date and
    return it: ``(log_date, log_file, byte_offset, event_time, user_id, uri)``.

    A rerun replaces the earlier table. Rows are gathered by date before the write,
    so a date gets a few large files instead of one per task; a busy date is split.
    """
    logs = log_lines(spark, tables_dir)
    path = output or f"{new_scratch(spark, 'access_log_table')}/table"
    check_output_for(path, logs)
    typed = well_formed_lines(logs).withColumn("log_date", F.to_date("event_time"))
    typed.hint("rebalance", "log_date").write.mode("overwrite").partitionBy("log_date").parquet(path)
    stored = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)
    return stored.select("log_date", "log_file", "byte_offset", "event_time", "user_id", "uri")


def log_coverage_gaps(
    spark: SparkSession, tables_dir: str, block: int = COVERAGE_BLOCK
) -> DataFrame:
    """Byte ranges of each log file that no stored line covers: ``(log_file, gap_start, gap_end)``.

    A line covers its UTF-8 bytes and the LF after them; a null line covers nothing.
    Lines are ordered within blocks of a file, not within the whole file. Each block
    starts from the largest end that the blocks before it reach, so a line that runs
    on into later blocks still covers them.
    """
    lines = log_lines(spark, tables_dir).where(F.col("line").isNotNull())
    spans = materialize(
        lines.select(
            "log_file",
            F.floor(F.col("byte_offset") / block).alias("block"),
            F.col("byte_offset").alias("start"),
            (F.col("byte_offset") + F.octet_length("line") + 1).alias("end"),
        ),
        f"{new_scratch(spark, 'log_coverage_gaps')}/spans",
    )
    earlier_blocks = Window.partitionBy("log_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reached = (
        spans.groupBy("log_file", "block")
        .agg(F.max("end").alias("end"))
        .select(
            "log_file",
            "block",
            F.lit(-1).cast("bigint").alias("start"),
            F.coalesce(F.max("end").over(earlier_blocks), F.lit(0)).alias("end"),
        )
    )
    earlier_lines = Window.partitionBy("log_file", "block").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        spans.union(reached)
        .withColumn("covered", F.max("end").over(earlier_lines))
        .where(F.col("start") > F.col("covered"))
        .select("log_file", F.col("covered").alias("gap_start"), F.col("start").alias("gap_end"))
    )


# The same results as DuckDB statements over ``api_log_lines``.
ACCESS_LOG_TABLE_SQL = f"""
SELECT CAST(event_time AS DATE) AS log_date, log_file, byte_offset, event_time, user_id, uri
FROM ({WELL_FORMED_LOG_LINES_SQL})
"""
LOG_COVERAGE_GAPS_SQL = f"""
SELECT log_file, covered::BIGINT AS gap_start, byte_offset AS gap_end
FROM (
    SELECT log_file, byte_offset, coalesce(max(byte_offset + strlen(line) + 1) OVER (
        PARTITION BY log_file ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS covered
    FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL
)
WHERE byte_offset > covered
"""
