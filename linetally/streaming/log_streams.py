"""Streams over access-log lines: running URI counts, per-minute counts and a
clean line table, each line applied exactly once.

A line is known by its place ``(log_file, byte_offset)``; the places applied so far are
in a ledger (``linetally.streaming.ledger``). It is partitioned by the date in the log
file's name, and a batch reads only the dates it holds.

All jobs take a streaming DataFrame with the columns of the log table, a
``state`` folder for results and ledger, and a checkpoint folder, and return
the started query. See ``linetally.streaming.commits`` for restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.time import floor_to_hour, floor_to_minute
from linetally.operators.parse import uri_rows, well_formed_fields
from linetally.plans.access_logs import WELL_FORMED_LOG_LINES_SQL, log_file_date
from linetally.plans.tables import LOG_PLACE
from linetally.streaming.commits import AppendedRows, SummedCounts
from linetally.streaming.jobs import start_query
from linetally.streaming.ledger import Ledger, apply_new

UNDATED = "undated"
MAX_DELAY_MINUTES = 60


def _log_date() -> Column:
    day = log_file_date()
    return F.when(day != "", day).otherwise(F.lit(UNDATED))


LEDGER = Ledger("ledger", "log_file string, byte_offset bigint", _log_date)
LINES = AppendedRows(
    "lines", "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz"
)
LATE_LINES = AppendedRows(
    "late_lines",
    "log_file string, byte_offset bigint, ingested_at timestamp_ntz, "
    "event_time timestamp_ntz, key string",
)
URI_HITS = SummedCounts("uri_hits", ["key"], "cnt", "key string, cnt bigint")
MINUTE_HITS = SummedCounts(
    "minute_hits",
    ["window_start", "key"],
    "cnt",
    "window_start timestamp_ntz, key string, cnt bigint",
)
ARRIVALS = SummedCounts(
    "arrivals", ["arrived_at"], "late_lines", "arrived_at timestamp_ntz, late_lines bigint"
)


def apply_lines(
    batch: DataFrame, batch_id: int, state: str, store: Callable[[DataFrame, str, int], None]
) -> None:
    """Give ``store(lines, state, seq)`` the new lines of a micro-batch, and commit."""
    apply_new(batch, batch_id, LEDGER, state, store)


def _start(
    logs: DataFrame, state: str, checkpoint: str, trigger: dict | None, name: str, store
) -> StreamingQuery:
    rows = logs.select(*LOG_PLACE, "line", "ingested_at")
    writer = rows.writeStream.foreachBatch(
        lambda batch, batch_id: apply_lines(batch, batch_id, state, store)
    )
    return start_query(writer, checkpoint, trigger, name)


# ---------------------------------------------------------------- hits per URI


def store_uri_hits(lines: DataFrame, state: str, seq: int) -> None:
    """Add the URI hits of new lines to the running totals."""
    keys = uri_rows(lines.where(F.col("line").isNotNull()).select("line"))
    URI_HITS.add(keys.groupBy("key").agg(F.count(F.lit(1)).alias("cnt")), state, seq)


def stream_uri_hit_count(
    logs: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep hits per URI up to date; read them with ``uri_hit_totals``."""
    return _start(logs, state, checkpoint, trigger, "uri_hit_count", store_uri_hits)


def uri_hit_totals(spark: SparkSession, state: str) -> DataFrame:
    """The URI counts as of the last committed batch: ``(key, cnt)``."""
    return URI_HITS.read(spark, state)


# ---------------------------------------------------------------- hits per minute


def store_minute_hits(lines: DataFrame, state: str, seq: int) -> None:
    """Count on-time lines per minute and URI; set late lines aside and count them."""
    timed = well_formed_fields(
        lines, keep=(*LOG_PLACE, "ingested_at"), fields=("event_time", "uri")
    ).withColumnRenamed("uri", "key")
    deadline = F.col("event_time") + F.expr(f"INTERVAL {MAX_DELAY_MINUTES} MINUTES")
    is_late = F.coalesce(F.col("ingested_at") > deadline, F.lit(False))
    # All three tables need the parsed lines. Kept on disk, these take no memory from the tasks.
    timed = timed.persist(StorageLevel.DISK_ONLY)
    try:
        late = timed.where(is_late)
        hits = timed.where(~is_late).groupBy(floor_to_minute("event_time").alias("window_start"), "key")
        MINUTE_HITS.add(hits.agg(F.count(F.lit(1)).alias("cnt")), state, seq)
        LATE_LINES.add(late, state, seq)
        arrivals = lines.select("ingested_at", F.lit(0).cast("bigint").alias("late")).unionByName(
            late.select("ingested_at", F.lit(1).cast("bigint").alias("late"))
        )
        ARRIVALS.add(
            arrivals.where(F.col("ingested_at").isNotNull())
            .groupBy(floor_to_minute("ingested_at").alias("arrived_at"))
            .agg(F.sum("late").alias("late_lines")),
            state,
            seq,
        )
    finally:
        timed.unpersist()


def stream_uri_hits_per_minute(
    logs: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hits per (minute of request time, URI) over well-formed lines.

    A line is late if it was ingested more than an hour after its own request
    time. That is decided line by line, so neither a line with a wrong clock
    nor a delayed file changes what happens to other lines. Late lines are left
    out of the counts and kept in a side table. Read the results with
    ``minute_hits``, ``final_minute_hits``, ``late_lines`` and ``late_line_counts``.
    """
    return _start(logs, state, checkpoint, trigger, "uri_hits_per_minute", store_minute_hits)


def minute_hits(spark: SparkSession, state: str) -> DataFrame:
    """``(window_start, key, cnt)`` as of the last committed batch."""
    return MINUTE_HITS.read(spark, state)


def final_minute_hits(spark: SparkSession, state: str) -> DataFrame:
    """The windows of ``minute_hits`` that no on-time line can reach any more.

    This holds for lines read in order of ``ingested_at``: a window is final
    when the newest arrival is at least an hour after its end.
    """
    newest = ARRIVALS.read(spark, state).agg(F.max("arrived_at").alias("_newest"))
    closed = F.expr(f"window_start + INTERVAL {MAX_DELAY_MINUTES + 1} MINUTES <= _newest")
    # The other side is the single row of a global aggregate.
    return minute_hits(spark, state).join(F.broadcast(newest), closed, "left_semi")


def late_lines(spark: SparkSession, state: str) -> DataFrame:
    """The lines left out as late, with their place, times and URI (``key``)."""
    return LATE_LINES.read(spark, state)


def late_line_counts(spark: SparkSession, state: str) -> DataFrame:
    """``(arrival_hour, late_lines)`` for each hour in which any line arrived."""
    return (
        ARRIVALS.read(spark, state)
        .groupBy(floor_to_hour("arrived_at").alias("arrival_hour"))
        .agg(F.sum("late_lines").alias("late_lines"))
    )


# ---------------------------------------------------------------- clean line table


def store_lines(lines: DataFrame, state: str, seq: int) -> None:
    """Append new lines, null ones included, to the line table."""
    LINES.add(lines, state, seq)


def stream_log_ingest(
    logs: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each log line once, at its first arrival; read with ``ingested_lines``."""
    return _start(logs, state, checkpoint, trigger, "log_ingest", store_lines)


def ingested_lines(spark: SparkSession, state: str) -> DataFrame:
    """The lines of all committed batches."""
    return LINES.read(spark, state)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over ``api_log_lines`` that state what the streams above hold
# once the whole table has arrived, whatever the batch boundaries.

INGESTED_LOG_LINES_SQL = (
    "SELECT DISTINCT log_file, byte_offset, line, ingested_at FROM api_log_lines"
)
ON_TIME_MINUTE_HITS_SQL = f"""
SELECT date_trunc('minute', event_time) AS window_start, uri AS key, count(*)::BIGINT AS cnt
FROM ({WELL_FORMED_LOG_LINES_SQL})
WHERE NOT coalesce(ingested_at > event_time + INTERVAL 60 MINUTE, false)
GROUP BY ALL
"""
LATE_LINE_COUNTS_SQL = f"""
WITH late AS (
    SELECT date_trunc('hour', ingested_at) AS arrival_hour, count(*) AS n
    FROM ({WELL_FORMED_LOG_LINES_SQL})
    WHERE ingested_at > event_time + INTERVAL 60 MINUTE GROUP BY ALL
)
SELECT arrival_hour, coalesce(any_value(n), 0)::BIGINT AS late_lines
FROM (SELECT date_trunc('hour', ingested_at) AS arrival_hour FROM api_log_lines
      WHERE ingested_at IS NOT NULL)
LEFT JOIN late USING (arrival_hour)
GROUP BY ALL
"""
