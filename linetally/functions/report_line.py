"""Parsing of saved ``key<TAB>count`` report lines.

A line is valid when it holds a TAB and the text after its last TAB is 1 to 19
ASCII digits whose value fits a signed 64-bit integer. The key is everything
before the last TAB, raw: it may be empty or hold TABs, spaces or quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col

# 1 to 19 ASCII digits and nothing else; \z keeps a trailing CR or LF out.
COUNT_PATTERN = r"^[0-9]{1,19}\z"


def parse_report_line(line: ColumnOrName) -> Column:
    """Struct ``(valid, key, cnt)``; key and cnt are null unless the line is valid."""
    c = _col(line)
    value = F.substring_index(c, "\t", -1)
    number = F.when(value.rlike(COUNT_PATTERN), value.try_cast("bigint"))
    valid = F.coalesce((F.instr(c, "\t") > 0) & number.isNotNull(), F.lit(False))
    key = F.substr(c, F.lit(1), F.length(c) - F.length(value) - F.lit(1))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, key).alias("key"),
        F.when(valid, number).alias("cnt"),
    )
