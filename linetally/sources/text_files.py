"""Plain-text sources and sinks: line scans, whole-file reads, listings,
``key<TAB>count`` reports and landing of raw logs.

Readers use Spark's text and binaryFile sources, which split large
uncompressed files across tasks, decode gzip, drop a leading UTF-8 byte-order
mark and skip hidden ('_' and '.') files. Writers use the text sink, which
writes each row's string as-is followed by LF, with no quoting or trimming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col
from linetally.sources.paths import path_exists

KV_SEPARATOR = "\t"


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _file_path():
    """The path of the file being read, as the file system spells it."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded)


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line: ``(path, line)``.

    Lines end at LF, CR or CRLF; invalid UTF-8 becomes U+FFFD so equal texts
    group together. A path listed twice is read twice. Only the ``value``
    column is used, so partition-style folders (``k=v``) add no columns.
    """
    return spark.read.text(_as_list(paths)).select(
        _file_path().alias("path"),
        F.make_valid_utf8("value").alias("line"),
    )


def union_inputs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """UNION ALL of several text inputs as ``(path, line)``; repeats count twice."""
    return scan_text_lines(spark, paths)


def scan_whole_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per file: ``(path, content)`` with the file's full decoded text.

    Each file must fit in one row; use ``scan_text_lines`` for large logs.
    """
    return spark.read.text(_as_list(path), wholetext=True).select(
        _file_path().alias("path"),
        F.make_valid_utf8("value").alias("content"),
    )


def list_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The visible, non-empty files under a folder: ``(path, length, modified_at)``.

    The binaryFile source reads file contents only when they are selected, so
    this is a pure listing.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(_as_list(path))
        .where(F.col("length") > 0)
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )


def list_short_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Files of at most 128 KB with their bytes: ``(path, content)``.

    A gzip file without content is not longer, whatever its header holds.
    """
    files = spark.read.format("binaryFile").load(_as_list(path))
    return files.where(F.col("length") <= 128 * 1024).select("path", "content")


def list_empty_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The visible files without a single byte: ``(path)``.

    Spark lists such files but reads no row from them, so they are the listed files
    that the binaryFile source has no row for.
    """
    files = spark.read.format("binaryFile").load(_as_list(path))
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string")
    names = listed.select(F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B"))).alias("path"))
    location = F.regexp_replace("path", "^[a-zA-Z]+:/+", "/")  # written file:/ here and file:/// there
    filled = files.select(location.alias("location"))
    return names.withColumn("location", location).join(filled, "location", "left_anti").select("path")


def write_text_lines(
    df: DataFrame, path: str, line: ColumnOrName = "line", mode: str = "errorifexists"
) -> None:
    """Write one line per row (UTF-8 text, LF after each, nothing escaped).

    A null row is written as an empty line, and a line holding CR or LF reads
    back as several lines; filter or check such rows first where that matters.
    """
    df.select(_col(line).alias("value")).write.mode(mode).text(path)


def require_keys(counts: DataFrame, key: str = "key") -> DataFrame:
    """Fail the job on a null key: a text report cannot tell it from ''."""
    checked = F.when(
        F.col(key).isNull(), F.raise_error(F.lit(f"null {key} cannot be written to a report"))
    ).otherwise(F.col(key))
    return counts.withColumn(key, checked)


def kv_text(counts: DataFrame, key: str = "key", value: str = "cnt") -> DataFrame:
    """Render count rows as raw ``key<TAB>count`` strings (null keys fail the job)."""
    return require_keys(counts, key).select(
        F.concat(F.col(key), F.lit(KV_SEPARATOR), F.col(value).cast("string")).alias("value")
    )


def write_kv_text(
    counts: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    key: str = "key",
    value: str = "cnt",
) -> None:
    """Write a count table as ``key<TAB>count`` lines, sorted by key bytes.

    Keys are written raw, even when empty or holding tabs or quotes. The rows
    are range-partitioned so part files are sorted and ordered by name; with
    ``single_file`` the (already aggregated) rows are sorted in one task.
    ``mode`` is a Spark save mode: ``overwrite`` replaces all earlier output,
    ``errorifexists`` refuses an existing path. Spark marks a completed
    write with a ``_SUCCESS`` file.
    """
    if single_file:
        ordered = counts.repartition(1).sortWithinPartitions(key)
    else:
        ordered = counts.orderBy(key)
    kv_text(ordered, key, value).write.mode(mode).text(path)


def read_kv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read ``key<TAB>count`` report files back into ``(key, cnt)``.

    Each line is split at its last TAB, so keys holding tabs survive. This is
    the reader for reports this library wrote: a line without a TAB
    or with a count that is not a number fails the job. For reports of unknown quality, parse lines with
    ``linetally.functions.parse_report_line``, which sets bad lines aside.
    """
    raw = spark.read.text(_as_list(path)).select(F.col("value").alias("line"))
    value = F.substring_index("line", KV_SEPARATOR, -1)
    key = F.substr("line", F.lit(1), F.length("line") - F.length(value) - F.lit(1))
    no_tab = F.raise_error(F.concat(F.lit("report line without a TAB: "), "line"))
    return raw.select(
        F.when(F.instr("line", KV_SEPARATOR) > 0, key).otherwise(no_tab).alias("key"),
        value.cast("bigint").alias("cnt"),
    )


def land_lines(lines: DataFrame, dest: str, source_file: str = "source_file") -> None:
    """Write ``(source_file, line)`` rows as text, one folder per source file name.

    Dynamic partition overwrite replaces only the folders of the files being
    landed, so re-landing a file replaces its earlier copy and leaves other
    files alone. Rows are not shuffled: each task writes its own part file
    into every folder it has lines for, so one very large source file is
    still written by many tasks. A folder's part files, in the order of their names,
    hold the lines in the order of the rows. The destination must be a folder of its
    own: loose files beside partition folders are not read back.
    """
    # Spark sorts each task's rows by folder anyway; the row number keeps the lines of one in order
    named = F.coalesce(source_file, F.lit("")).alias(source_file)
    (
        lines.select(named, F.col("line").alias("value"), F.monotonically_increasing_id().alias("_row"))
        .sortWithinPartitions(source_file, "_row")
        .drop("_row")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(source_file)
        .text(dest)
    )


def landed_folders(spark: SparkSession, dest: str, source_file: str = "source_file") -> DataFrame:
    """``(source_file, folder)`` of every file name with lines under ``dest``.

    Only the store's folders are listed; no stored line is read.
    """
    stored = spark.read.format("binaryFile").schema(
        f"path string, modificationTime timestamp, length long, content binary, {source_file} string"
    )
    folder = F.regexp_replace("path", "/[^/]*$", "")
    return stored.load(dest).select(source_file, folder.alias("folder")).distinct()


def clear_landed_files(names: DataFrame, dest: str, source_file: str = "source_file") -> None:
    """Replace the landed copies of the named files, which now hold no line, by nothing.

    ``land_lines`` gets no rows of such files, so it leaves their folders alone.
    Only files with an earlier copy under ``dest`` are touched, one at a time.
    Call it before ``land_lines``: a file of the same name may hold lines.
    """
    spark = names.sparkSession
    if not path_exists(spark, dest):
        return
    nothing = spark.createDataFrame([], "value string")
    emptied = landed_folders(spark, dest, source_file).join(names, source_file, "left_semi")
    for row in emptied.toLocalIterator():
        nothing.write.mode("overwrite").text(row["folder"])


def read_landed_lines(spark: SparkSession, dest: str, source_file: str = "source_file") -> DataFrame:
    """Read a landed store back as ``(source_file, line)``; file names stay strings."""
    return (
        spark.read.schema(f"value string, {source_file} string")
        .text(dest)
        .select(source_file, F.col("value").alias("line"))
    )
