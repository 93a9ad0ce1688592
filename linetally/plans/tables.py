"""The stored tables the jobs read, by name, from a tables folder.

``api_log_lines``
    ``(log_file, byte_offset, line, ingested_at)``: one row per access-log line.
    A line's place is ``(log_file, byte_offset)``; re-delivered rows are copies.
``note_lines``
    ``(doc_name, line_no, line)``: free-text documents, one row per line.
``report_lines``
    ``(report_file, line_no, line)``: lines of earlier ``key<TAB>count`` reports.
``landed_files``
    ``(path, modified_at, content)``: raw files as found in a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "api_log_lines"
NOTE_LINES = "note_lines"
REPORT_LINES = "report_lines"
LANDED_FILES = "landed_files"

# Columns that identify one physical line of each line table.
LOG_PLACE = ("log_file", "byte_offset")
NOTE_PLACE = ("doc_name", "line_no")
REPORT_PLACE = ("report_file", "line_no")


def table_path(tables_dir: str, name: str) -> str:
    """Where the table ``name`` is stored under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name``; jobs select only the columns they need from it."""
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of access-log lines."""
    return read_table(spark, tables_dir, LOG_LINES)


def note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of free-text note lines."""
    return read_table(spark, tables_dir, NOTE_LINES)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of lines of earlier count reports."""
    return read_table(spark, tables_dir, REPORT_LINES)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of raw files of the landing folder."""
    return read_table(spark, tables_dir, LANDED_FILES)
