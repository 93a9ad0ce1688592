"""Decoding of raw file bytes into text and lines.

These mirror what Spark's text reader does to a file on disk, for files
that arrive as binary values in a table (the shape of Spark's ``binaryFile``
source): skip hidden files, gunzip ``.gz`` files, drop a leading byte-order
mark, replace invalid UTF-8 and split at LF, CR or CRLF.

Only gunzip runs in Python, as an Arrow-batched pandas UDF that the caller
applies to the compressed rows alone; the rest stays in the JVM.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linetally.functions.text import ColumnOrName, _col

# A path component starting with '_' or '.' marks a hidden file or folder
# (_SUCCESS, _temporary/, .crc), which text readers skip.
HIDDEN_COMPONENT_PATTERN = r"(^|/)[_.]"
GZIP_SUFFIX = ".gz"
BYTE_ORDER_MARK = "\ufeff"
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
FINAL_LINE_BREAK_PATTERN = r"(\r\n|\r|\n)\z"


def is_visible_path(path: ColumnOrName) -> Column:
    """False when any component of the path starts with '_' or '.'."""
    return ~_col(path).rlike(HIDDEN_COMPONENT_PATTERN)


def is_gzip_path(path: ColumnOrName) -> Column:
    """True for paths ending in '.gz', whose content is gzip-compressed."""
    return _col(path).endswith(GZIP_SUFFIX)


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (concatenated members included)."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


def decode_utf8(content: ColumnOrName) -> Column:
    """Bytes to string, each maximal invalid UTF-8 subsequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def strip_bom(text: ColumnOrName) -> Column:
    """Drop one leading U+FEFF."""
    t = _col(text)
    return F.when(t.startswith(BYTE_ORDER_MARK), F.substr(t, F.lit(2))).otherwise(t)


def split_lines(text: ColumnOrName) -> Column:
    """Array of the lines of a decoded text.

    Lines end at LF, CR or CRLF; a final terminator adds no empty line and an
    empty text has no lines. Empty lines between terminators are kept.
    """
    t = _col(text)
    body = F.regexp_replace(t, FINAL_LINE_BREAK_PATTERN, "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK_PATTERN, -1)
    )
