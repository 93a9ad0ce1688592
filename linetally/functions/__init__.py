"""Column expressions: trimming, URI and field cutting, tokens, log and report parsing."""

from linetally.functions.access_log import (
    ACCESS_LINE_PATTERN,
    event_time_from_text,
    parse_access_line,
    user_id_kind,
)
from linetally.functions.decode import (
    decode_utf8,
    gunzip,
    is_gzip_path,
    is_visible_path,
    split_lines,
    strip_bom,
)
from linetally.functions.report_line import parse_report_line
from linetally.functions.text import (
    TOKEN_PATTERN,
    TRIM_CHARS,
    extract_first_field,
    extract_uri,
    has_first_field,
    tokens,
    trim_line,
)

__all__ = [
    "ACCESS_LINE_PATTERN",
    "TOKEN_PATTERN",
    "TRIM_CHARS",
    "decode_utf8",
    "event_time_from_text",
    "extract_first_field",
    "extract_uri",
    "gunzip",
    "has_first_field",
    "is_gzip_path",
    "is_visible_path",
    "parse_access_line",
    "parse_report_line",
    "split_lines",
    "strip_bom",
    "tokens",
    "trim_line",
    "user_id_kind",
]
