"""String and timestamp column functions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming untrusted text: ASCII
# space, tab, newline, vertical tab, form feed, carriage return, the
# separators U+001C..U+001F, U+0085, no-break space and the Unicode space
# separators. This is the set Python's str.strip() removes.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_whitespace(column: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(column, f"\\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def enum_text(column: Column, max_length: int = 128) -> Column:
    """Lowercase, trimmed enum text; 'unknown' when null, empty, too long or with controls."""
    text = F.lower(strip_whitespace(column))
    bad = (column.isNull() | (F.length(text) == 0) | (F.length(text) > max_length)
           | text.rlike("[\\x00-\\x1F]"))
    return F.when(bad, F.lit("unknown")).otherwise(text)


def is_digits(column: Column, signed: bool = False) -> Column:
    """True when the text is one or more ASCII digits (optionally after a minus sign)."""
    return column.rlike("\\A-?[0-9]+\\z" if signed else "\\A[0-9]+\\z")


def numeric_id(column: Column, dtype: str = "bigint", signed: bool = True) -> Column:
    """Cast id text of plain digits to an integer type; null for other text or overflow."""
    return F.when(is_digits(column, signed), column.try_cast(dtype))


# ISO 8601 date-times: a calendar date, then optionally 'T' or a space, a time to the hour,
# minute or second with a fraction, and 'Z' or an offset. Date, time and offset may each
# be written with separators or without.
_ISO = (
    r"\A(\d{4})(-?)(\d{2})\2(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?"
    r"(?:Z|([+-]\d{2})(?::?(\d{2}))?)?)?\z"
)


def parse_iso_utc(column: Column) -> Column:
    """Parse ISO 8601 text to a timestamp; zone-less text is UTC, offsets honoured.

    Text of another shape, or naming an impossible date, time or offset, gives null.
    """
    def part(number: int, default: str = "00") -> Column:
        found = F.regexp_extract(column, _ISO, number)
        return F.when(found == "", default).otherwise(found)

    written = F.concat(part(1), F.lit("-"), part(3), F.lit("-"), part(4), F.lit("T"), part(5), F.lit(":"), part(6),
                       F.lit(":"), part(7), F.lit("."), part(8, "0"), part(9, "+00"), F.lit(":"), part(10))
    return F.when(column.rlike(_ISO), written.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end with microseconds kept, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
