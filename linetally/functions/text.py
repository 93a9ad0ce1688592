"""Column expressions that cut keys out of raw text lines.

Every function takes a column (or a column name) and returns a column, so the
expressions run inside the JVM under whole-stage code generation and compose
with ``select``/``where``/``groupBy`` like any built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters U+0000 through U+0020 (controls and the space): what the log
# job strips from both ends of a line before cutting the URI. U+00A0 and other
# Unicode spaces are not among them.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# The marker that precedes a URI in an access-log line.
URI_MARKER = ":/"

# Token delimiters: space, tab, LF, CR and form feed. Vertical tab and U+00A0
# belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_line(line: ColumnOrName) -> Column:
    """Strip U+0000..U+0020 from both ends; null stays null, blank becomes ''."""
    return F.btrim(_col(line), F.lit(TRIM_CHARS))


def uri_of_trimmed(t: ColumnOrName) -> Column:
    """The URI cut from an already trimmed line (see ``extract_uri``)."""
    c = _col(t)
    return F.when(c != "", F.substr(c, F.instr(c, F.lit(URI_MARKER)) + F.lit(2)))


def extract_uri(line: ColumnOrName) -> Column:
    """The URI of a log line: the trimmed line after its first ':/'.

    Without a marker the URI is the trimmed line minus its first code point
    (``instr`` gives 0, so ``substr`` starts at the second character). The
    URI runs to the end of the line, spaces included, and is never decoded or
    case-folded. Null lines and lines that are blank after trimming give null.
    """
    return uri_of_trimmed(trim_line(line))


def has_first_field(line: ColumnOrName) -> Column:
    """True when the line holds a space (U+0020) that is not its first character."""
    return F.instr(_col(line), " ") > 1


def extract_first_field(line: ColumnOrName) -> Column:
    """The raw text before the first space; null when the line has no first field."""
    c = _col(line)
    return F.when(has_first_field(c), F.substring_index(c, " ", 1))


def tokens(line: ColumnOrName) -> Column:
    """Array of the line's whitespace-separated tokens (never empty strings)."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)
