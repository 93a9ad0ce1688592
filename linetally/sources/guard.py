"""Refuse an output path that would overwrite or sit inside a job's input.

Spark's overwrite mode deletes the output folder before the job reads its
input, so overwriting a folder that is also read destroys the input. The
check compares full paths before anything is written.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.paths import input_roots, qualified_path

_PARTS = re.compile(r"(?:([A-Za-z][\w+.-]*):)?(?://([^/]*))?(.*)", re.DOTALL)


class OverlappingOutputError(ValueError):
    """The output path equals, contains or lies inside an input path."""


def _full(path: str) -> tuple[str, str, str]:
    """Scheme, host and folder of a path; the session's file system fills gaps.

    Ports are left out: a name node is the same with and without its default port.
    """
    scheme, host, folder = _PARTS.fullmatch(path).groups()
    spark = SparkSession.getActiveSession()
    default = "file:///"
    if spark is not None:
        settings = spark.sparkContext._jsc.hadoopConfiguration()
        default = settings.get("fs.defaultFS") or default
    default_scheme, default_host, _ = _PARTS.fullmatch(default).groups()
    scheme = scheme or default_scheme
    if scheme == "file":
        return ("file", "", os.path.normpath(os.path.abspath(folder)))
    if not folder.startswith("/") and not host and spark is not None:
        folder = _PARTS.fullmatch(qualified_path(spark, path)).group(3)
    if not host and scheme == default_scheme:
        host = default_host
    return (scheme, (host or "").lower().split(":")[0], posixpath.normpath(folder or "/"))


def _inside(inner: str, outer: str) -> bool:
    return inner == outer or inner.startswith(outer.rstrip("/") + "/")


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Raise OverlappingOutputError if ``output`` overlaps any of ``inputs``."""
    out = _full(output)
    for path in inputs:
        src = _full(path)
        if src[:2] != out[:2]:
            continue
        if _inside(src[2], out[2]) or _inside(out[2], src[2]):
            raise OverlappingOutputError(f"output {output!r} overlaps input {path!r}")


def check_output_for(output: str, *frames: DataFrame) -> None:
    """Check ``output`` against every path the given DataFrames read."""
    for df in frames:
        check_output_path(output, input_roots(df))
