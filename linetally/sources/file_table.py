"""Files held as rows ``(path, modified_at, content bytes)``.

This is the shape of Spark's ``binaryFile`` source and of a landing table that
stores raw uploads. The functions here decode such rows the way a text reader
decodes files on disk, so the same jobs run on files and on stored uploads.
Each file is one row, so it must fit in a single value; the per-file work
(decoding, splitting, counting) stays inside that row and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.decode import (
    decode_utf8,
    gunzip,
    is_gzip_path,
    is_visible_path,
    split_lines,
    strip_bom,
)


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw files under a folder as ``(path, modified_at, content)`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "content")
    )


def visible_files(files: DataFrame, path: str = "path") -> DataFrame:
    """Drop files with a path component starting with '_' or '.'."""
    return files.where(is_visible_path(path))


def uncompressed(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Replace the content of ``.gz`` files by its decompressed bytes.

    Python gets the bytes of compressed files only, and null for the others.
    """
    packed = F.when(is_gzip_path(path), F.col(content))
    unpacked = F.when(is_gzip_path(path), gunzip(packed)).otherwise(F.col(content))
    return files.withColumn(content, unpacked)


def decoded_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Visible files with their full text: ``(path, text)``; a BOM is kept."""
    vis = uncompressed(visible_files(files, path), path, content)
    return vis.select(path, decode_utf8(content).alias("text"))


def file_lines(
    files: DataFrame, path: str = "path", content: str = "content", line_no: str | None = None
) -> DataFrame:
    """One row per line of every visible file: ``(path, [line_no,] line)``.

    Gzip is decoded, a leading BOM dropped, invalid UTF-8 replaced, and lines
    split at LF, CR or CRLF; a final terminator adds no empty line. With
    ``line_no`` set, each line's 1-based number within its file is added.
    """
    texts = decoded_files(files, path, content).select(
        path, split_lines(strip_bom("text")).alias("_lines")
    )
    # The outer form: for the inner one Spark adds a filter on the array's size and
    # pushes it below the decoding, which would then run twice.
    if line_no is None:
        return texts.select(path, F.explode_outer("_lines").alias("line")).where("line IS NOT NULL")
    lines = texts.select(path, F.posexplode_outer("_lines").alias("_pos", "line"))
    return lines.where("line IS NOT NULL").select(path, (F.col("_pos") + 1).alias(line_no), "line")


def file_line_stats(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """``(path, n_lines, n_chars)`` per visible file, computed inside each row.

    n_chars counts code points of the lines, without terminators or BOM.
    """
    texts = decoded_files(files, path, content).select(
        path, split_lines(strip_bom("text")).alias("_lines")
    )
    return texts.select(
        path,
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.aggregate("_lines", F.lit(0).cast("bigint"), lambda acc, x: acc + F.length(x)).alias(
            "n_chars"
        ),
    )


def files_without_lines(
    files: DataFrame, path: str = "path", content: str = "content"
) -> DataFrame:
    """The paths of visible files that hold no line.

    A plain file of more than three bytes, the length of a BOM, holds a line, so
    only shorter and compressed files are decoded.
    """
    may_be_empty = is_gzip_path(path) | (F.length(content) <= 3)
    return file_line_stats(files.where(may_be_empty), path, content).where("n_lines = 0").select(path)


def listed_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Visible, non-empty files with their stored size: ``(path, length, modified_at)``."""
    return (
        visible_files(files, path)
        .select(path, F.length(content).cast("bigint").alias("length"), "modified_at")
        .where(F.col("length") > 0)
    )
