"""Structured Streaming jobs over text lines, count reports and landed files.

Every job takes a streaming DataFrame (any source: a folder of arriving
Parquet files, Kafka, ...) with the columns of its table, plus the folders of
its output and of its checkpoint, and returns the started query (or queries).
Restarting a job with the same checkpoint folder resumes after the last
completed micro-batch and neither loses nor double-counts rows. The streams of
access-log lines are in ``linetally.streaming.log_streams``.

Word counts and report merges know a line by its place and apply each place once,
by a ledger of the places seen (``linetally.streaming.ledger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.report_line import parse_report_line
from linetally.operators.lines import tokenize
from linetally.plans.tables import NOTE_PLACE, REPORT_PLACE
from linetally.sources.file_table import file_lines
from linetally.sources.paths import qualified_path
from linetally.streaming.commits import AppendedRows, SummedCounts, apply_once
from linetally.streaming.ledger import Ledger, apply_new, hash_part

DEFAULT_TRIGGER = {"availableNow": True}
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FIRST_SEEN_TOKENS = Ledger("tokens", "key string", hash_part("key"))
NOTE_LEDGER = Ledger("ledger", "doc_name string, line_no bigint", hash_part("doc_name"))
REPORT_LEDGER = Ledger("ledger", "report_file string, line_no bigint", hash_part("report_file"))
WORDS = SummedCounts("words", ["key"], "cnt", "key string, cnt bigint")
REPORT_TOTALS = SummedCounts("totals", ["key"], "cnt", "key string, cnt bigint")
REJECTED_LINES = AppendedRows("rejected", "report_file string, line_no bigint, line string")


def start_query(stream, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        stream.option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder as they arrive, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- running counts


def _store_words(lines: DataFrame, state: str, seq: int) -> None:
    tokens = tokenize(lines, "line").groupBy(F.col("token").alias("key"))
    WORDS.add(tokens.agg(F.count(F.lit(1)).alias("cnt")), state, seq)


def stream_word_count(
    notes: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep occurrences per token up to date; read them with ``word_totals``."""
    lines = notes.select(*NOTE_PLACE, "line").where(F.col("line").isNotNull())
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: apply_new(batch, batch_id, NOTE_LEDGER, state, _store_words)
    )
    return start_query(writer, checkpoint, trigger, "word_count")


def word_totals(spark: SparkSession, state: str) -> DataFrame:
    """The running token counts as of the last committed batch: ``(key, cnt)``."""
    return WORDS.read(spark, state)


def _store_report_lines(lines: DataFrame, state: str, seq: int) -> None:
    parsed = lines.withColumn("p", parse_report_line("line"))
    totals = parsed.where("p.valid").groupBy(F.col("p.key").alias("key"))
    REPORT_TOTALS.add(totals.agg(F.sum("p.cnt").alias("cnt")), state, seq)
    REJECTED_LINES.add(parsed.where(~F.col("p.valid")).drop("p"), state, seq)


def stream_report_merge(
    reports: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Fold valid report lines into running totals per key and set invalid ones aside.

    Read them with ``report_totals`` and ``rejected_report_lines``.
    """
    writer = reports.select(*REPORT_PLACE, "line").writeStream.foreachBatch(
        lambda batch, batch_id: apply_new(batch, batch_id, REPORT_LEDGER, state, _store_report_lines)
    )
    return start_query(writer, checkpoint, trigger, "report_merge")


def report_totals(spark: SparkSession, state: str) -> DataFrame:
    """The running report totals as of the last committed batch: ``(key, cnt)``."""
    return REPORT_TOTALS.read(spark, state)


def rejected_report_lines(spark: SparkSession, state: str) -> DataFrame:
    """The invalid lines of all committed batches, with their file and line number."""
    return REJECTED_LINES.read(spark, state)


# ---------------------------------------------------------------- exactly-once ingestion


def _store_new_tokens(notes: DataFrame, state: str, seq: int) -> None:
    """Add the tokens of a batch that no earlier batch holds."""
    # Distinct first: a frequent token leaves each task once.
    tokens = tokenize(notes, "line").select(F.col("token").alias("key")).distinct()
    FIRST_SEEN_TOKENS.add(FIRST_SEEN_TOKENS.new_rows(tokens, state, seq), state, seq)


def stream_distinct_tokens(
    notes: DataFrame, state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store each token once, in the batch where it first occurs.

    Read them with ``first_seen_tokens``.
    """
    lines = notes.select("line").where(F.col("line").isNotNull())
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: apply_once(
            batch, batch_id, state, lambda rows, seq: _store_new_tokens(rows, state, seq)
        )
    )
    return start_query(writer, checkpoint, trigger, "distinct_tokens")


def first_seen_tokens(spark: SparkSession, state: str) -> DataFrame:
    """The tokens of all committed batches: ``(key, cnt=1)``."""
    return FIRST_SEEN_TOKENS.read(spark, state).withColumn("cnt", F.lit(1).cast("bigint"))


def read_landing_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files that appear under ``landing``: ``(path, modified_at, content)``.

    Spark's file source remembers processed files in the checkpoint, reads
    new files oldest first and skips hidden ('.'), underscore ('_') and
    in-progress (``_temporary``) files. Paths are relative to ``landing``.
    """
    root = qualified_path(spark, landing).rstrip("/") + "/"
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    outside = F.raise_error(F.concat(F.lit(f"not under {root}: "), "path"))
    relative = F.when(
        F.startswith("path", F.lit(root)), F.substr("path", F.lit(len(root) + 1))
    ).otherwise(outside)
    return reader.load(landing).select(
        relative.alias("path"), F.col("modificationTime").alias("modified_at"), "content"
    )


def stream_landed_file_ingest(
    files: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the lines of each arriving file ``(path, content)`` to ``target``.

    Each file is decoded like a text reader does (gzip, BOM, invalid UTF-8,
    LF/CR/CRLF line ends).
    """
    return start_query(
        file_lines(files).writeStream.format("parquet").outputMode("append").option("path", target),
        checkpoint,
        trigger,
        "landed_file_ingest",
    )
