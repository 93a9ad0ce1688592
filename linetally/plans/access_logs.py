"""Jobs over API access-log lines (the ``api_log_lines`` table).

The building blocks take a log DataFrame ``(log_file, byte_offset, line, ...)``;
the job functions take ``(spark, tables_dir)`` and read the stored table.

Every job first projects the few columns it needs and derives its key
(URI, first field, parsed fields) row by row, then removes re-delivered
copies by the line's place ``(log_file, byte_offset)``, so the de-duplicating
shuffle carries narrow rows. Counts are ``groupBy`` aggregates with map-side
partial aggregation, so a hot URI or user costs one row per map task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.access_log import event_time_from_text
from linetally.functions.time import floor_to_hour, floor_to_minute
from linetally.functions.text import extract_first_field, trim_line, uri_of_trimmed
from linetally.operators.aggregate import count_by_key, distinct_keys, number_by_key, top_k
from linetally.operators.lines import physical_lines, union_inputs
from linetally.operators.parse import (
    select_where,
    uri_rows,
    well_formed_fields,
    with_access_fields,
    with_uri,
    with_user_kind,
)
from linetally.operators.sessions import sessionize
from linetally.operators.sketches import approx_distinct, hash_sample
from linetally.plans.reporting import publish_report
from linetally.plans.tables import LOG_PLACE, log_lines
from linetally.plans.workspace import materialize, new_scratch
from linetally.sources.guard import check_output_for
from linetally.sources.text_files import read_kv_text, write_kv_text, write_text_lines

# Name of an access-log file: api-access.<yyyy-MM-dd>.node<N>.log
LOG_FILE_PREFIX = "api-access."
LOG_FILE_DATE_PATTERN = r"^api-access\.([0-9]{4}-[0-9]{2}-[0-9]{2})\."


# ---------------------------------------------------------------- building blocks


def uri_lines(logs: DataFrame) -> DataFrame:
    """``(log_file, byte_offset, key)``: the URI of each physical line that has one."""
    keyed = uri_rows(logs.select(*LOG_PLACE, "line"), keep=LOG_PLACE)
    return physical_lines(keyed, LOG_PLACE)


def uri_hit_counts(logs: DataFrame) -> DataFrame:
    """``(key, cnt)``: hits per URI over physical, non-blank lines."""
    return count_by_key(uri_lines(logs), "key")


def strict_uri_lines(logs: DataFrame) -> DataFrame:
    """Like ``uri_lines``, but the job fails on the first line that is blank
    after trimming, naming its file and offset."""
    trimmed = logs.where(F.col("line").isNotNull()).select(
        *LOG_PLACE, trim_line("line").alias("_trimmed")
    )
    checked = trimmed.select(
        *LOG_PLACE,
        F.when(
            F.col("_trimmed") == "",
            F.raise_error(
                F.concat(
                    F.lit("blank log line at "),
                    F.col("log_file"),
                    F.lit(":"),
                    F.col("byte_offset").cast("string"),
                )
            ),
        )
        .otherwise(uri_of_trimmed("_trimmed"))
        .alias("key"),
    )
    return physical_lines(checked, LOG_PLACE)


def well_formed_lines(
    logs: DataFrame, fields: Sequence[str] = ("event_time", "user_id", "uri")
) -> DataFrame:
    """``(log_file, byte_offset, *fields)`` of the physical lines that match the
    access-log format. Ask only for the fields a job uses: they travel through
    the de-duplicating shuffle."""
    flat = well_formed_fields(logs.select(*LOG_PLACE, "line"), keep=LOG_PLACE, fields=fields)
    return physical_lines(flat, LOG_PLACE)


def log_file_date(log_file: str = "log_file"):
    """The ``yyyy-MM-dd`` date in a log file name, as a string."""
    return F.regexp_extract(F.col(log_file), LOG_FILE_DATE_PATTERN, 1)


def files_dated(logs: DataFrame, first: str, last: str) -> DataFrame:
    """Rows of the log files whose name date lies in ``[first, last]``.

    Names sort by their date, so the selection is also a plain string range on
    ``log_file``, which Spark pushes into the Parquet scan to skip row groups
    and files; the date check on the parsed name keeps the selection exact.
    """
    after_last = (datetime.date.fromisoformat(last) + datetime.timedelta(days=1)).isoformat()
    d = log_file_date()
    in_range = (F.col("log_file") >= f"{LOG_FILE_PREFIX}{first}.") & (
        F.col("log_file") < f"{LOG_FILE_PREFIX}{after_last}."
    )
    return logs.where(in_range & (d != "") & (d >= first) & (d <= last))


# ---------------------------------------------------------------- row-level jobs


def trim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physical line stripped of U+0000..U+0020 at both ends."""
    logs = log_lines(spark, tables_dir)
    return physical_lines(
        logs.select(*LOG_PLACE, trim_line("line").alias("trimmed")), LOG_PLACE
    )


def extract_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URI cut from each physical line (null for null or blank lines)."""
    logs = log_lines(spark, tables_dir)
    keyed = with_uri(logs.select(*LOG_PLACE, "line"), name="uri").select(*LOG_PLACE, "uri")
    return physical_lines(keyed, LOG_PLACE)


def late_log_lines(spark: SparkSession, tables_dir: str, max_delay_hours: int = 1) -> DataFrame:
    """Well-formed lines that landed more than ``max_delay_hours`` after their time."""
    logs = log_lines(spark, tables_dir)
    parsed = well_formed_fields(
        logs.select(*LOG_PLACE, "ingested_at", "line"),
        keep=(*LOG_PLACE, "ingested_at"),
        fields=("event_time",),
    )
    late = parsed.where(
        F.col("ingested_at") > F.col("event_time") + F.expr(f"INTERVAL {max_delay_hours} HOURS")
    ).select(*LOG_PLACE, "event_time", "ingested_at")
    return physical_lines(late, LOG_PLACE)


# ---------------------------------------------------------------- URI reports


def uri_hit_report(
    spark: SparkSession, tables_dir: str, output: str | None = None, single_file: bool = False
) -> DataFrame:
    """Hits per URI, written as a key-sorted ``key<TAB>count`` report.

    The report replaces earlier output at ``output`` (default: a fresh folder
    under the session's checkpoint folder); the output may not overlap the
    input. Returns the counts in key byte order.
    """
    logs = log_lines(spark, tables_dir)
    scratch = new_scratch(spark, "uri_hit_report")
    stored = publish_report(
        uri_hit_counts(logs),
        output or f"{scratch}/report",
        scratch,
        inputs=(logs,),
        single_file=single_file,
    )
    return stored.orderBy("key")


def uri_hit_report_strict(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """The URI report in strict mode: a blank line fails the job before any write."""
    logs = log_lines(spark, tables_dir)
    scratch = new_scratch(spark, "uri_hit_report_strict")
    counts = count_by_key(strict_uri_lines(logs), "key")
    stored = publish_report(counts, output or f"{scratch}/report", scratch, inputs=(logs,))
    return stored.orderBy("key")


def distinct_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URI once with the value 1 (copies need no removal for a distinct)."""
    logs = log_lines(spark, tables_dir)
    return distinct_keys(uri_rows(logs.select("line")), "key")


def sorted_uri_report(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """URI counts numbered by key byte order ``(pos, key, cnt)``.

    The report is written too: as range-sorted part files (ordered by name),
    or as one sorted file with ``single_file``, which puts every key through
    one task and suits only reports of bounded size.
    """
    logs = log_lines(spark, tables_dir)
    scratch = new_scratch(spark, "sorted_uri_report")
    stored = publish_report(
        uri_hit_counts(logs),
        output or f"{scratch}/report",
        scratch,
        inputs=(logs,),
        single_file=single_file,
    )
    return number_by_key(stored, "key", "pos", f"{scratch}/ranged").select("pos", "key", "cnt")


def top_uris(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URIs ``(rank, key, cnt)``, ties by key bytes."""
    return top_k(uri_hit_counts(log_lines(spark, tables_dir)), k)


def uri_hits_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial URI counts per log file ``(log_file, key, cnt)``."""
    lines = uri_lines(log_lines(spark, tables_dir))
    return lines.groupBy("log_file", "key").agg(F.count(F.lit(1)).alias("cnt"))


def approx_uri_hit_report(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """URI counts estimated from a ``fraction`` sample of the physical lines.

    Copies of a line hash alike, so sampling before de-duplication keeps the
    sample uniform over physical lines and shrinks every later shuffle.
    """
    logs = log_lines(spark, tables_dir).where(F.col("line").isNotNull())
    sample = hash_sample(logs.select(*LOG_PLACE, "line"), fraction, LOG_PLACE, seed)
    counts = uri_hit_counts(sample)
    return counts.select("key", F.round(F.col("cnt") / F.lit(fraction)).cast("bigint").alias("cnt"))


def uri_hits_per_day(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Hits per (request date, URI) of well-formed lines, stored one folder per day.

    Dynamic partition overwrite replaces only the days present in the input;
    the result holds those days alone.
    """
    logs = log_lines(spark, tables_dir)
    scratch = new_scratch(spark, "uri_hits_per_day")
    path = output or f"{scratch}/report"
    check_output_for(path, logs)
    lines = well_formed_lines(logs, ("event_time", "uri"))
    counts = lines.groupBy(F.to_date("event_time").alias("day"), F.col("uri").alias("key")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    stored = materialize(counts, f"{scratch}/counts")
    (
        stored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return stored


# ---------------------------------------------------------------- traffic profiles


def count_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines per log file ``(key, cnt)``, null lines included."""
    places = physical_lines(log_lines(spark, tables_dir).select(*LOG_PLACE), LOG_PLACE)
    return count_by_key(places, "log_file")


def requests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first space-delimited field (level tag and date on good lines)."""
    logs = log_lines(spark, tables_dir)
    fields = logs.select(*LOG_PLACE, extract_first_field("line").alias("key")).where(
        F.col("key").isNotNull()
    )
    return count_by_key(physical_lines(fields, LOG_PLACE), "key").orderBy("key")


def hits_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per user id string over well-formed lines ``(user_id, cnt)``."""
    lines = well_formed_lines(log_lines(spark, tables_dir), ("user_id",))
    return count_by_key(lines, "user_id", "user_id")


def distinct_users_per_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URI: hits and exact number of distinct user ids ``(key, hits, users)``.

    Two-level aggregation: (URI, user) pairs first, then per URI, which
    avoids the row expansion of a distinct aggregate and spreads a hot URI
    over its users.
    """
    lines = well_formed_lines(log_lines(spark, tables_dir), ("uri", "user_id"))
    pairs = lines.groupBy("uri", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("uri").alias("key")).agg(
        F.sum("n").alias("hits"), F.count(F.lit(1)).alias("users")
    )


def approx_distinct_users_per_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URI, a HyperLogLog estimate of its distinct user ids ``(key, users)``.

    Distinct counts ignore copies, so no de-duplication shuffle is needed.
    """
    logs = log_lines(spark, tables_dir)
    parsed = well_formed_fields(logs.select("line"), fields=("uri", "user_id"))
    return parsed.groupBy(F.col("uri").alias("key")).agg(approx_distinct("user_id").alias("users"))


def user_id_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per user-id kind; non-null lines of another shape are 'malformed'."""
    logs = log_lines(spark, tables_dir).where(F.col("line").isNotNull())
    kinds = with_user_kind(with_access_fields(logs.select(*LOG_PLACE, "line")))
    return count_by_key(physical_lines(kinds.select(*LOG_PLACE, "kind"), LOG_PLACE), "kind", "kind")


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute of request time ``(minute, cnt)``."""
    lines = well_formed_lines(log_lines(spark, tables_dir), ("event_time",))
    return lines.groupBy(floor_to_minute("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per non-empty user id, split by gaps over ``gap_minutes``."""
    lines = well_formed_lines(log_lines(spark, tables_dir), ("user_id", "event_time")).where(
        F.col("user_id") != ""
    )
    return sessionize(lines, "user_id", "event_time", gap_minutes).select(
        "user_id", "session_start", "session_end", "hits"
    )


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts found at two or more places ``(line, cnt)``."""
    logs = log_lines(spark, tables_dir).where(F.col("line").isNotNull())
    places = physical_lines(logs.select(*LOG_PLACE, "line"), LOG_PLACE)
    return count_by_key(places, "line", "line").where(F.col("cnt") >= 2)


def _busiest(counts: DataFrame, key: str) -> DataFrame:
    """Per day, the key with the most lines (ties: smallest key bytes) and its lines.

    ``min`` over ``(-cnt, key)`` picks it in one aggregation, so no day is
    ever sorted as a whole.
    """
    best = counts.groupBy("day").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(key).alias("k"))).alias("_best")
    )
    return best.select(
        "day", F.col("_best.k").alias(f"top_{key}"), (-F.col("_best.neg")).alias(f"top_{key}_hits")
    )


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skew profile per request date of the well-formed lines:
    ``(day, lines, top_uri, top_uri_hits, top_user_id, top_user_id_hits)``.

    Shows how much of a day the busiest URI and user hold, to size skew
    before choosing partitions. All steps are partially aggregated counts.
    """
    lines = well_formed_lines(log_lines(spark, tables_dir), ("event_time", "uri", "user_id"))
    daily = lines.select(F.to_date("event_time").alias("day"), "uri", "user_id")
    by_uri = daily.groupBy("day", "uri").agg(F.count(F.lit(1)).alias("cnt"))
    by_user = daily.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("cnt"))
    totals = by_uri.groupBy("day").agg(F.sum("cnt").alias("lines"))
    return (
        totals.join(_busiest(by_uri, "uri"), "day")
        .join(_busiest(by_user, "user_id"), "day")
        .select("day", "lines", "top_uri", "top_uri_hits", "top_user_id", "top_user_id_hits")
    )


# ---------------------------------------------------------------- gateway health


# Durations beyond 64 bits are counted as lines but left out of minimum, maximum and mean.
# A gateway timeout line, once trimmed: [ERROR][<time>][GATEWAY:]upstream timeout after <n> ms
TIMEOUT_LINE_PATTERN = (
    r"^\[ERROR\]\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]"
    r"\[GATEWAY:\]upstream timeout after ([0-9]+) ms\z"
)
# A URI that carries the response status and duration: <uri> <status> <n>ms
TIMED_URI_PATTERN = r"^(.*) ([0-9]{3}) ([0-9]+)ms\z"


def gateway_timeouts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream timeouts reported by the gateway, per hour of their own time:
    ``(hour, timeouts, min_ms, max_ms, avg_ms)``, the mean rounded to 3 decimals.

    The error lines carry no URI, so the URI reports leave them out; this
    profile watches upstream health beside the traffic.
    """
    logs = log_lines(spark, tables_dir).select(*LOG_PLACE, trim_line("line").alias("_trimmed"))
    timed = logs.withColumn(
        "_time",
        F.when(
            F.col("_trimmed").rlike(TIMEOUT_LINE_PATTERN),
            event_time_from_text(F.substr("_trimmed", F.lit(9), F.lit(23))),
        ),
    )
    timeouts = select_where(
        timed,
        F.col("_time").isNotNull(),
        [
            *(F.col(c) for c in LOG_PLACE),
            floor_to_hour("_time").alias("hour"),
            F.regexp_extract("_trimmed", TIMEOUT_LINE_PATTERN, 1).try_cast("bigint").alias("ms"),
        ],
    )
    return physical_lines(timeouts, LOG_PLACE).groupBy("hour").agg(
        F.count(F.lit(1)).alias("timeouts"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.round(F.avg("ms"), 3).alias("avg_ms"),
    )


def uri_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response status and duration per URI, for well-formed lines whose URI
    ends in ``' <status> <n>ms'``: ``(key, status, requests, min_ms, max_ms, avg_ms)``,
    with the suffix split off the URI key and the mean rounded to 3 decimals."""
    lines = well_formed_lines(log_lines(spark, tables_dir), ("uri",))
    timed = select_where(
        lines,
        F.col("uri").rlike(TIMED_URI_PATTERN),
        [
            F.regexp_extract("uri", TIMED_URI_PATTERN, 1).alias("key"),
            F.regexp_extract("uri", TIMED_URI_PATTERN, 2).alias("status"),
            F.regexp_extract("uri", TIMED_URI_PATTERN, 3).try_cast("bigint").alias("ms"),
        ],
    )
    return timed.groupBy("key", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.round(F.avg("ms"), 3).alias("avg_ms"),
    )


# Percentiles of the latency profile and the accuracy of their sketch: a
# returned value's rank is within 1/accuracy of the asked rank.
LATENCY_PERCENTILES = (0.5, 0.95, 0.99)
PERCENTILE_ACCURACY = 10000


def uri_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 duration per URI and status, for the same
    lines as ``uri_latency_profile``: ``(key, status, requests, p50_ms, p95_ms, p99_ms)``.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    URI with a huge share of the lines costs no more memory than any other.
    """
    lines = well_formed_lines(log_lines(spark, tables_dir), ("uri",))
    timed = select_where(
        lines,
        F.col("uri").rlike(TIMED_URI_PATTERN),
        [
            F.regexp_extract("uri", TIMED_URI_PATTERN, 1).alias("key"),
            F.regexp_extract("uri", TIMED_URI_PATTERN, 2).alias("status"),
            F.regexp_extract("uri", TIMED_URI_PATTERN, 3).try_cast("bigint").alias("ms"),
        ],
    )
    q = timed.groupBy("key", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("ms", list(LATENCY_PERCENTILES), PERCENTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "key",
        "status",
        "requests",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


# ---------------------------------------------------------------- validation


def log_line_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Split physical lines into a clean and a quarantine table in one pass.

    Both land under ``output`` as one Parquet table partitioned by
    ``well_formed``; returns the quarantined ``(log_file, byte_offset, line)``.
    """
    logs = log_lines(spark, tables_dir)
    parsed = with_access_fields(logs.select(*LOG_PLACE, "line", "ingested_at"))
    flagged = physical_lines(
        parsed.select(*LOG_PLACE, "line", "ingested_at", "well_formed"), LOG_PLACE
    )
    path = output or f"{new_scratch(spark, 'log_line_quarantine')}/split"
    check_output_for(path, logs)
    flagged.write.mode("overwrite").partitionBy("well_formed").parquet(path)
    stored = spark.read.schema(
        "log_file string, byte_offset bigint, line string, ingested_at timestamp_ntz, "
        "well_formed boolean"
    ).parquet(path)
    return stored.where(~F.col("well_formed")).select(*LOG_PLACE, "line")


# ---------------------------------------------------------------- inputs and sinks


def union_log_inputs(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[str, str] = ("2026-03-02", "2026-03-05"),
    second: tuple[str, str] = ("2026-03-04", "2026-03-08"),
) -> DataFrame:
    """UNION ALL of two selections of log files (by the date in their names)."""
    logs = physical_lines(
        log_lines(spark, tables_dir).select(*LOG_PLACE, "line"), LOG_PLACE
    )
    a = files_dated(logs, *first).select("log_file", "line")
    b = files_dated(logs, *second).select("log_file", "line")
    return union_inputs(a, b)


def _counts_of_day_and_all(spark: SparkSession, tables_dir: str, day: str):
    logs = log_lines(spark, tables_dir)
    return uri_hit_counts(files_dated(logs, day, day)), uri_hit_counts(logs)


def write_overwrite(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-03-02"
) -> DataFrame:
    """Write one day's URI report, overwrite it with the full report, read it back."""
    day_counts, all_counts = _counts_of_day_and_all(spark, tables_dir, first_day)
    path = f"{new_scratch(spark, 'write_overwrite')}/report"
    write_kv_text(day_counts, path, mode="overwrite")
    write_kv_text(all_counts, path, mode="overwrite")
    return read_kv_text(spark, path)


def write_error_if_exists(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-03-02"
) -> DataFrame:
    """Write one day's report, require that a second write to the path fails,
    and read back the untouched first report."""
    day_counts, all_counts = _counts_of_day_and_all(spark, tables_dir, first_day)
    path = f"{new_scratch(spark, 'write_error_if_exists')}/report"
    write_kv_text(day_counts, path, mode="errorifexists")
    try:
        write_kv_text(all_counts, path, mode="errorifexists")
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    else:
        raise RuntimeError(f"writing over the existing report at {path} did not fail")
    return read_kv_text(spark, path)


def write_text_lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the physical non-null lines as text and read the files back as lines."""
    logs = log_lines(spark, tables_dir).where(F.col("line").isNotNull())
    lines = physical_lines(logs.select(*LOG_PLACE, "line"), LOG_PLACE)
    path = f"{new_scratch(spark, 'write_text_lines')}/lines"
    write_text_lines(lines, path, "line")
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the table ``api_log_lines`` that state what the jobs
# above return; the tests compare each job with its statement.

TRIMMED_SQL = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
PHYSICAL_LOG_LINES_SQL = "SELECT DISTINCT log_file, byte_offset, line, ingested_at FROM api_log_lines"
WELL_FORMED_LINE_SQL = (
    r"'^\[DEFINED\]\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\]"
    r"\[API_ACCESS:\]UserID:((?:-?[0-9]+)?),API_Access:/((?s:.*))$'"
)
PARSED_LOG_LINES_SQL = f"""
SELECT log_file, byte_offset, line, ingested_at, t,
       regexp_matches(t, {WELL_FORMED_LINE_SQL})
         AND try_strptime(regexp_extract(t, {WELL_FORMED_LINE_SQL}, 1), '%Y-%m-%d %H:%M:%S,%g')
             IS NOT NULL AS well_formed,
       try_strptime(regexp_extract(t, {WELL_FORMED_LINE_SQL}, 1), '%Y-%m-%d %H:%M:%S,%g')
         AS event_time,
       regexp_extract(t, {WELL_FORMED_LINE_SQL}, 2) AS user_id,
       regexp_extract(t, {WELL_FORMED_LINE_SQL}, 3) AS uri
FROM (SELECT *, {TRIMMED_SQL} AS t FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL)
"""
WELL_FORMED_LOG_LINES_SQL = f"SELECT * FROM ({PARSED_LOG_LINES_SQL}) WHERE well_formed"
URI_LINES_SQL = f"""
SELECT log_file, byte_offset, substr(t, strpos(t, ':/') + 2) AS key
FROM (SELECT *, {TRIMMED_SQL} AS t FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL)
WHERE t <> ''
"""
URI_HIT_COUNTS_SQL = f"SELECT key, count(*)::BIGINT AS cnt FROM ({URI_LINES_SQL}) GROUP BY key"

TRIMMED_LINES_SQL = (
    f"SELECT log_file, byte_offset, {TRIMMED_SQL} AS trimmed FROM ({PHYSICAL_LOG_LINES_SQL})"
)
EXTRACTED_URIS_SQL = f"""
SELECT log_file, byte_offset,
       CASE WHEN t <> '' THEN substr(t, strpos(t, ':/') + 2) END AS uri
FROM (SELECT *, {TRIMMED_SQL} AS t FROM ({PHYSICAL_LOG_LINES_SQL}))
"""
DISTINCT_URIS_SQL = f"SELECT DISTINCT key, 1::BIGINT AS cnt FROM ({URI_LINES_SQL})"
SORTED_URI_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY encode(key)) - 1)::BIGINT AS pos, key, cnt
FROM ({URI_HIT_COUNTS_SQL})
"""
TOP_URIS_SQL = f"""
SELECT rank::INTEGER AS rank, key, cnt FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, encode(key)) AS rank, key, cnt
  FROM ({URI_HIT_COUNTS_SQL})) WHERE rank <= 10
"""
URI_HITS_PER_FILE_SQL = (
    f"SELECT log_file, key, count(*)::BIGINT AS cnt FROM ({URI_LINES_SQL}) GROUP BY ALL"
)
URI_HITS_PER_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, uri AS key, count(*)::BIGINT AS cnt
FROM ({WELL_FORMED_LOG_LINES_SQL}) GROUP BY ALL
"""
LINES_PER_FILE_SQL = """
SELECT log_file AS key, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT log_file, byte_offset FROM api_log_lines) GROUP BY ALL
"""
REQUESTS_PER_FIRST_FIELD_SQL = f"""
SELECT split_part(line, ' ', 1) AS key, count(*)::BIGINT AS cnt
FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE strpos(line, ' ') > 1 GROUP BY ALL
"""
HITS_PER_USER_SQL = (
    f"SELECT user_id, count(*)::BIGINT AS cnt FROM ({WELL_FORMED_LOG_LINES_SQL}) GROUP BY ALL"
)
DISTINCT_USERS_PER_URI_SQL = f"""
SELECT uri AS key, count(*)::BIGINT AS hits, count(DISTINCT user_id)::BIGINT AS users
FROM ({WELL_FORMED_LOG_LINES_SQL}) GROUP BY ALL
"""
USER_ID_KINDS_SQL = f"""
SELECT kind, count(*)::BIGINT AS cnt FROM (
  SELECT CASE WHEN NOT well_formed THEN 'malformed'
              WHEN user_id = '' THEN 'empty'
              WHEN starts_with(user_id, '-') THEN 'negative'
              WHEN length(user_id) = 16 THEN 'full'
              WHEN length(user_id) < 16 THEN 'short'
              ELSE 'long' END AS kind
  FROM ({PARSED_LOG_LINES_SQL})) GROUP BY ALL
"""
REQUESTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS cnt
FROM ({WELL_FORMED_LOG_LINES_SQL}) GROUP BY ALL
"""
USER_SESSIONS_SQL = f"""
WITH l AS (SELECT user_id, event_time FROM ({WELL_FORMED_LOG_LINES_SQL}) WHERE user_id <> ''),
s AS (SELECT user_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL
                    OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS hits
FROM n GROUP BY user_id, sid
"""
DUPLICATE_LOG_LINES_SQL = f"""
SELECT line, count(*)::BIGINT AS cnt FROM ({PHYSICAL_LOG_LINES_SQL})
WHERE line IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""
LATE_LOG_LINES_SQL = f"""
SELECT log_file, byte_offset, event_time, ingested_at FROM ({WELL_FORMED_LOG_LINES_SQL})
WHERE ingested_at > event_time + INTERVAL 1 HOUR
"""
QUARANTINED_LOG_LINES_SQL = f"""
SELECT log_file, byte_offset, line FROM ({PHYSICAL_LOG_LINES_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({WELL_FORMED_LOG_LINES_SQL}) w
                  WHERE w.log_file = p.log_file AND w.byte_offset = p.byte_offset)
"""
UNION_LOG_INPUTS_SQL = f"""
WITH p AS (SELECT log_file, line, regexp_extract(log_file, '^api-access\\.([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.', 1) AS d
           FROM ({PHYSICAL_LOG_LINES_SQL}))
SELECT log_file, line FROM p WHERE d <> '' AND d BETWEEN '2026-03-02' AND '2026-03-05'
UNION ALL
SELECT log_file, line FROM p WHERE d <> '' AND d BETWEEN '2026-03-04' AND '2026-03-08'
"""
FIRST_DAY_URI_HIT_COUNTS_SQL = f"""
SELECT key, count(*)::BIGINT AS cnt FROM ({URI_LINES_SQL})
WHERE starts_with(log_file, 'api-access.2026-03-02.') GROUP BY key
"""
WRITTEN_LINES_SQL = f"""
SELECT unnest(string_split_regex(regexp_replace(line, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line
FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL
"""
TIMEOUT_LINE_SQL_PATTERN = (
    r"'^\[ERROR\]\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]"
    r"\[GATEWAY:\]upstream timeout after ([0-9]+) ms$'"
)
GATEWAY_TIMEOUTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', strptime(substr(t, 9, 23), '%Y-%m-%d %H:%M:%S,%g')) AS hour,
       count(*)::BIGINT AS timeouts,
       min(ms)::BIGINT AS min_ms, max(ms)::BIGINT AS max_ms, round(avg(ms), 3)::DOUBLE AS avg_ms
FROM (SELECT *, TRY_CAST(regexp_extract(t, {TIMEOUT_LINE_SQL_PATTERN}, 1) AS BIGINT) AS ms
      FROM (SELECT {TRIMMED_SQL} AS t FROM ({PHYSICAL_LOG_LINES_SQL}) WHERE line IS NOT NULL)
      WHERE regexp_matches(t, {TIMEOUT_LINE_SQL_PATTERN})
        AND try_strptime(substr(t, 9, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL)
GROUP BY ALL
"""
URI_LATENCY_PROFILE_SQL = f"""
SELECT regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]+)ms$', 1) AS key,
       regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]+)ms$', 2) AS status,
       count(*)::BIGINT AS requests,
       min(ms)::BIGINT AS min_ms, max(ms)::BIGINT AS max_ms, round(avg(ms), 3)::DOUBLE AS avg_ms
FROM (SELECT uri, TRY_CAST(regexp_extract(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]+)ms$', 3) AS BIGINT) AS ms
      FROM ({WELL_FORMED_LOG_LINES_SQL})
      WHERE regexp_matches(uri, '^((?s:.*)) ([0-9]{{3}}) ([0-9]+)ms$'))
GROUP BY ALL
"""
HOT_KEY_SHARE_SQL = f"""
WITH d AS (SELECT CAST(event_time AS DATE) AS day, uri, user_id FROM ({WELL_FORMED_LOG_LINES_SQL})),
u AS (SELECT day, uri, count(*) AS cnt FROM d GROUP BY ALL),
p AS (SELECT day, user_id, count(*) AS cnt FROM d GROUP BY ALL),
tu AS (SELECT day, uri AS top_uri, cnt AS top_uri_hits,
              row_number() OVER (PARTITION BY day ORDER BY cnt DESC, encode(uri)) AS r FROM u),
tp AS (SELECT day, user_id AS top_user_id, cnt AS top_user_id_hits,
              row_number() OVER (PARTITION BY day ORDER BY cnt DESC, encode(user_id)) AS r FROM p)
SELECT t.day, t.lines, tu.top_uri, tu.top_uri_hits::BIGINT AS top_uri_hits,
       tp.top_user_id, tp.top_user_id_hits::BIGINT AS top_user_id_hits
FROM (SELECT day, count(*)::BIGINT AS lines FROM d GROUP BY day) t
JOIN tu ON tu.day = t.day AND tu.r = 1
JOIN tp ON tp.day = t.day AND tp.r = 1
"""
