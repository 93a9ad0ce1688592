"""Jobs over raw files of a landing folder (the ``landed_files`` table):
listing, decoding, per-file checks, landing into cluster storage and the URI
report straight from raw files.

Each file is one row, so decoding, line splitting and per-file statistics run
inside that row with no shuffle; only the final URI counts aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.aggregate import count_by_key
from linetally.operators.parse import select_where, uri_rows
from linetally.plans.reporting import publish_report
from linetally.plans.tables import landed_files
from linetally.plans.workspace import new_scratch
from linetally.sources.file_table import (
    decoded_files,
    file_line_stats,
    file_lines,
    files_without_lines,
    listed_files,
)
from linetally.sources.guard import check_output_for, check_output_path
from linetally.sources import text_files
from linetally.sources.text_files import clear_landed_files, land_lines, read_landed_lines


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line)``: every line of every visible landed file."""
    return file_lines(landed_files(spark, tables_dir))


def list_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, length, modified_at)`` of the visible, non-empty landed files."""
    return listed_files(landed_files(spark, tables_dir))


def read_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, content)``: the full decoded text of each visible, non-empty file."""
    texts = decoded_files(landed_files(spark, tables_dir))
    return select_where(texts, F.col("text") != "", [F.col("path"), F.col("text").alias("content")])


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, n_lines, n_chars)`` per visible file, empty files included."""
    return file_line_stats(landed_files(spark, tables_dir))


def source_file_name(path: str = "path"):
    """The last component of a file path."""
    return F.element_at(F.split(F.col(path), "/"), -1)


def _names_without_lines(files: DataFrame) -> DataFrame:
    return files_without_lines(files).select(source_file_name().alias("source_file"))


def ingest_logs(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Land the lines of every visible file into ``dest``, one folder per file name.

    Landing a file again replaces its earlier copy, also when the file has no
    lines any more. Returns the store as ``(source_file, line)``.
    """
    files = landed_files(spark, tables_dir)
    lines = file_lines(files).select(source_file_name().alias("source_file"), "line")
    target = dest or f"{new_scratch(spark, 'ingest_logs')}/landed"
    check_output_for(target, files)
    clear_landed_files(_names_without_lines(files), target)
    land_lines(lines, target)
    return read_landed_lines(spark, target)


def ingest_log_files(spark: SparkSession, paths: str | Sequence[str], dest: str) -> DataFrame:
    """Land raw log files from ``paths`` into ``dest``, one folder per file name.

    The files are read in parallel by Spark's text source (large uncompressed
    files split across tasks; gzip decoded; hidden files skipped), each line
    tagged with its file's name. Re-landing a file replaces its earlier copy.
    ``dest`` may not overlap an input. Returns the store as ``(source_file, line)``.
    """
    inputs = [paths] if isinstance(paths, str) else list(paths)
    check_output_path(dest, inputs)
    scanned = text_files.scan_text_lines(spark, inputs)
    check_output_for(dest, scanned)
    lines = scanned.select(source_file_name().alias("source_file"), "line")
    short = text_files.list_short_files(spark, inputs)
    empty = text_files.list_empty_files(spark, inputs)
    clear_landed_files(_names_without_lines(short).union(empty.select(source_file_name())), dest)
    land_lines(lines, dest)
    return read_landed_lines(spark, dest)


def uri_hits_from_landed_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Hits per URI straight from the raw files, written as a sorted report."""
    files = landed_files(spark, tables_dir)
    keys = uri_rows(file_lines(files).select("line"))
    scratch = new_scratch(spark, "uri_hits_from_landed_files")
    stored = publish_report(
        count_by_key(keys, "key"), output or f"{scratch}/report", scratch, inputs=(files,)
    )
    return stored.orderBy("key")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statement over the table ``landed_files`` that states what the listing
# returns; decoding jobs are checked against a Python reading in the tests.

LISTED_FILES_SQL = """
SELECT path, octet_length(content)::BIGINT AS length, modified_at FROM landed_files
WHERE NOT regexp_matches(path, '(^|/)[_.]') AND octet_length(content) > 0
"""
