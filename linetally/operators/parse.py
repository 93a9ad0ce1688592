"""Row-level parsing steps as DataFrame transforms.

The column functions in ``linetally.functions`` nest the trimmed line, the
format check and the parsed time inside several conditional branches; used in
one projection, those pieces are evaluated again in every branch. These
transforms compute each piece once in its own projection (Catalyst does not
inline an expensive expression that a later projection references more than
once).

Filters need the same care. A ``where`` on a computed column is pushed below
the projection that computes it, with the column's definition copied into the
filter, so the parse would run twice: once to filter and once to project.
``select_where`` filters by emitting each row through a generator of zero or
one element instead, which the optimizer does not push anything through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.access_log import (
    ACCESS_LINE_PATTERN,
    KIND_MALFORMED,
    event_time_from_text,
    user_id_kind,
)
from linetally.functions.text import trim_line, uri_of_trimmed

_TIME_POS, _TIME_LEN, _USER_POS, _URI_GAP = 11, 23, 55, 13


def select_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """``df.where(condition).select(*columns)`` with one evaluation per row.

    ``columns`` must be named (aliased) columns of ``df``.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def _trimmed(df: DataFrame, line: str) -> DataFrame:
    return df.withColumn("_trimmed", trim_line(line))


def with_uri(df: DataFrame, line: str = "line", name: str = "key") -> DataFrame:
    """Add ``name``: the URI of the line (null for null or blank lines)."""
    return _trimmed(df, line).withColumn(name, uri_of_trimmed("_trimmed")).drop("_trimmed")


def uri_rows(
    df: DataFrame, keep: Sequence[str] = (), line: str = "line", name: str = "key"
) -> DataFrame:
    """``(*keep, name)`` for each line that has a URI; null and blank lines give no row."""
    t = _trimmed(df, line)
    return select_where(
        t,
        F.col("_trimmed") != "",
        [*(F.col(c) for c in keep), uri_of_trimmed("_trimmed").alias(name)],
    )


def _parsed(df: DataFrame, line: str) -> DataFrame:
    """Adds ``_trimmed``, ``_time`` (null unless well-formed), ``_rest`` and ``_user``."""
    return (
        _trimmed(df, line)
        .withColumn(
            "_time",
            F.when(
                F.col("_trimmed").rlike(ACCESS_LINE_PATTERN),
                event_time_from_text(F.substr("_trimmed", F.lit(_TIME_POS), F.lit(_TIME_LEN))),
            ),
        )
        .withColumn("_rest", F.substr("_trimmed", F.lit(_USER_POS)))
        .withColumn("_user", F.substring_index("_rest", ",", 1))
    )


def _uri_of_rest() -> Column:
    return F.substr("_rest", F.length("_user") + F.lit(_URI_GAP + 1))


def with_access_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``well_formed``, ``event_time``, ``user_id`` and ``uri`` to every row.

    The fields are null unless the line is well-formed (see
    ``linetally.functions.access_log``). To keep only well-formed lines use
    ``well_formed_fields``.
    """
    ok = F.col("_time").isNotNull()
    return _parsed(df, line).select(
        *df.columns,
        ok.alias("well_formed"),
        F.col("_time").alias("event_time"),
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, _uri_of_rest()).alias("uri"),
    )


def well_formed_fields(
    df: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = ("event_time", "user_id", "uri"),
    line: str = "line",
) -> DataFrame:
    """``(*keep, *fields)`` for the well-formed lines only; the others give no row."""
    available = {
        "event_time": F.col("_time").alias("event_time"),
        "user_id": F.col("_user").alias("user_id"),
        "uri": _uri_of_rest().alias("uri"),
    }
    return select_where(
        _parsed(df, line),
        F.col("_time").isNotNull(),
        [*(F.col(c) for c in keep), *(available[f] for f in fields)],
    )


def with_user_kind(df: DataFrame) -> DataFrame:
    """Add ``kind`` from the columns of ``with_access_fields``: the user-id kind
    of a well-formed line, else 'malformed'."""
    return df.withColumn(
        "kind",
        F.when(F.col("well_formed"), user_id_kind("user_id")).otherwise(F.lit(KIND_MALFORMED)),
    )
