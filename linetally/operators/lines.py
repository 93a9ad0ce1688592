"""Row-level operators over line relations: de-duplication of physical lines,
first-field filtering, tokenizing and unions of inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col, has_first_field, tokens


def physical_lines(df: DataFrame, place: Sequence[str]) -> DataFrame:
    """Keep one row per physical line, identified by its ``place`` columns.

    Re-delivered copies of a row share their place (file and offset, document
    and line number) and are whole-row copies, so every column derived from
    the row agrees between copies too. The rows are therefore de-duplicated
    on all the (projected) columns: a keys-only hash aggregate with a partial
    step, so copies inside one map task collapse before the shuffle and a
    heavily copied row cannot flood one reducer. (Carrying the other columns
    through ``first()`` instead would force a sort-based aggregate.) Project
    the narrow columns a job needs, place included, before calling this.
    """
    missing = [c for c in place if c not in df.columns]
    if missing:
        raise ValueError(f"place columns {missing} are not among {df.columns}")
    return df.distinct()


def filter_has_first_field(df: DataFrame, line: ColumnOrName = "line") -> DataFrame:
    """Keep lines that hold a space which is not their first character."""
    return df.where(has_first_field(_col(line)))


def tokenize(
    df: DataFrame,
    line: ColumnOrName = "line",
    keep: Sequence[str] = (),
    token: str = "token",
    position: str | None = None,
) -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns carried along.

    With ``position`` set, the token's 1-based position within its line is
    added as an int column. Null lines and blank lines give no rows.
    """
    arr = tokens(_col(line))
    if position is None:
        return df.select(*keep, F.explode(arr).alias(token))
    return df.select(*keep, F.posexplode(arr).alias("_pos", token)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), token
    )


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """UNION ALL of any number of line relations; an input given twice counts twice."""
    if not inputs:
        raise ValueError("union_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), inputs)
