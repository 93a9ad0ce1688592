"""Zone-free arithmetic on TIMESTAMP_NTZ columns.

Request times are wall-clock times without a zone. ``date_trunc`` and casts
to TIMESTAMP read such a value in the session time zone, which shifts it (and
breaks on daylight-saving gaps) when the session is not in UTC. These helpers
rebuild values from the wall-clock fields instead, so results do not depend on
the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col


def floor_to_minute(ts: ColumnOrName) -> Column:
    """The TIMESTAMP_NTZ truncated to its minute."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def floor_to_hour(ts: ColumnOrName) -> Column:
    """The TIMESTAMP_NTZ truncated to its hour."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
