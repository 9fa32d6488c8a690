"""Text expressions for strict line parsing.

They follow the rules of the feeds' original producers: a field is trimmed of every character
at or below U+0020 (so a no-break space survives), a line is split at each single separator
character (so two separators make an empty field), and trailing empty fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that Java-style trimming strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign followed by ASCII digits; the range check is left to the cast.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def trim_control(col: Column) -> Column:
    """Strip characters at or below U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def split_fields(line: Column, sep: str) -> Column:
    """Split at every single ``sep`` and drop trailing empty fields.

    Trailing empty fields can only come from separators at the end of the line, so removing
    those first gives the same fields as splitting and then dropping the empty tail.
    """
    return F.split(F.rtrim(line, F.lit(sep)), sep if sep not in r".$^|?*+()[]{}\\" else "\\" + sep)


def field(fields: Column, index: int) -> Column:
    """The trimmed field at a 0-based ``index``, or null when the line is too short."""
    return trim_control(F.get(fields, index))


def strict_long(text: Column) -> Column:
    """BIGINT from a signed run of ASCII digits, null for anything else or on overflow."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT from a signed run of ASCII digits, null for anything else or on overflow."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def ends_with_any(col: Column, suffixes: tuple[str, ...]) -> Column:
    """True when the whole string ends with one of ``suffixes``, case-sensitive."""
    result = F.lit(False)
    for suffix in suffixes:
        result = result | col.endswith(suffix)
    return result
