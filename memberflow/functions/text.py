"""Text primitives with exact character sets.

Spark's one-argument ``trim`` strips only spaces and ``\\s`` in Java regex is
ASCII only, so the sets below are spelled out.  Trimming and blank tests use
``btrim`` with an explicit character set, a native string operation, rather
than a regular expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chars(*spans: tuple[int, int]) -> str:
    return "".join(chr(c) for lo, hi in spans for c in range(lo, hi + 1))


#: Characters removed from both ends when a value is trimmed: U+0000 to U+0020.
TRIM_CHARS = _chars((0x00, 0x20))

#: Characters that make a value blank when it holds nothing else: U+0009 to
#: U+000D, U+001C to U+001F, U+0020, U+1680, U+2000 to U+2006, U+2008 to U+200A,
#: U+2028, U+2029, U+205F and U+3000 (no-break spaces do not count).
BLANK_CHARS = _chars((0x09, 0x0D), (0x1C, 0x20), (0x1680, 0x1680), (0x2000, 0x2006), (0x2008, 0x200A),
                     (0x2028, 0x2029), (0x205F, 0x205F), (0x3000, 0x3000))

#: Characters stripped from chat text: Unicode whitespace as ``str.strip``
#: understands it (U+0009 to U+000D, U+001C to U+0020, U+0085, U+00A0, U+1680,
#: U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
STRIP_CHARS = _chars((0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
                     (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))


def java_trim(c: Column) -> Column:
    """Remove U+0000 to U+0020 from both ends; null stays null."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def python_strip(c: Column) -> Column:
    """Remove Unicode whitespace from both ends; null stays null."""
    return F.btrim(c, F.lit(STRIP_CHARS))


def is_blank(c: Column) -> Column:
    """True when the value is null, empty or only whitespace (never null)."""
    return c.isNull() | (F.btrim(c, F.lit(BLANK_CHARS)) == "")


def utf16_units(c: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
