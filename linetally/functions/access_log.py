"""Parsing of API access-log lines.

A well-formed line, once trimmed, reads::

    [DEFINED][yyyy-MM-dd HH:mm:ss,SSS][API_ACCESS:]UserID:<id>,API_Access:/<uri>

where ``<id>`` is empty or an optional '-' followed by ASCII digits, and
``<uri>`` is the rest of the line (possibly empty). Tags are case-sensitive.
The fixed-width prefix lets one regular-expression check validate the shape;
the fields are then cut with plain substring arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import ColumnOrName, _col, trim_line

# Shape of the start of a trimmed well-formed line, up to the slash before the
# URI; whatever follows is the URI, so the check can stop there.
ACCESS_LINE_PATTERN = (
    r"^\[DEFINED\]\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]"
    r"\[API_ACCESS:\]UserID:(-?[0-9]+)?,API_Access:/"
)
# 1-based positions inside a trimmed well-formed line.
_TIME_POS, _TIME_LEN = 11, 23
_USER_POS = 55
# Length of ',API_Access:/', which sits between the user id and the URI.
_URI_GAP = 13

# User-id kinds of the profile.
KIND_EMPTY, KIND_NEGATIVE, KIND_FULL, KIND_SHORT, KIND_LONG, KIND_MALFORMED = (
    "empty",
    "negative",
    "full",
    "short",
    "long",
    "malformed",
)


def event_time_from_text(ts: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss,SSS' into TIMESTAMP_NTZ; invalid dates give null.

    The components go straight into ``try_make_timestamp_ntz``, so no session
    time zone is involved and wall-clock times that fall into a daylight-saving
    gap stay valid.
    """
    s = _col(ts)
    seconds = F.substr(s, F.lit(18), F.lit(2))
    secs = F.concat(seconds, F.lit("."), F.substr(s, F.lit(21), F.lit(3))).cast("decimal(16,6)")
    made = F.try_make_timestamp_ntz(
        F.substr(s, F.lit(1), F.lit(4)).cast("int"),
        F.substr(s, F.lit(6), F.lit(2)).cast("int"),
        F.substr(s, F.lit(9), F.lit(2)).cast("int"),
        F.substr(s, F.lit(12), F.lit(2)).cast("int"),
        F.substr(s, F.lit(15), F.lit(2)).cast("int"),
        secs,
    )
    return F.when(seconds.cast("int") < 60, made)


def parse_access_line(line: ColumnOrName) -> Column:
    """Struct ``(well_formed, event_time, user_id, uri)`` of a raw log line.

    ``well_formed`` is false for null lines, for lines of another shape and
    for lines whose time is not a valid calendar time; the other fields are
    null unless the line is well-formed.

    As one nested expression this evaluates the trim and the format check in
    several branches; jobs over many lines use the staged transforms in
    ``linetally.operators.parse``, which compute each piece once per row.
    """
    t = trim_line(_col(line))
    shaped = t.rlike(ACCESS_LINE_PATTERN)
    ts = event_time_from_text(F.substr(t, F.lit(_TIME_POS), F.lit(_TIME_LEN)))
    ok = F.coalesce(shaped & ts.isNotNull(), F.lit(False))
    rest = F.substr(t, F.lit(_USER_POS))
    user = F.substring_index(rest, ",", 1)
    uri = F.substr(rest, F.length(user) + F.lit(_URI_GAP + 1))
    return F.struct(
        ok.alias("well_formed"),
        F.when(ok, ts).alias("event_time"),
        F.when(ok, user).alias("user_id"),
        F.when(ok, uri).alias("uri"),
    )


def user_id_kind(user_id: ColumnOrName) -> Column:
    """Kind of a user id of a well-formed line: empty, negative, full, short or long."""
    u = _col(user_id)
    n = F.length(u)
    return (
        F.when(u == "", F.lit(KIND_EMPTY))
        .when(u.startswith("-"), F.lit(KIND_NEGATIVE))
        .when(n == 16, F.lit(KIND_FULL))
        .when(n < 16, F.lit(KIND_SHORT))
        .otherwise(F.lit(KIND_LONG))
    )
