"""Tokenising text with built-in column functions.

Whitespace here is every Unicode White_Space character plus the information
separators U+001C-U+001F, the set that Python's ``str.split()`` uses.  Java's
``\\s`` and Spark's ``trim`` are narrower, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C-U+001F, as a regex character-class body:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
WHITESPACE = "".join(map(chr, (*range(0x09, 0x0e), *range(0x1c, 0x21), 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b),
                              0x2028, 0x2029, 0x202f, 0x205f, 0x3000)))
EDGE_WHITESPACE_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def words(text: Column) -> Column:
    """Array of maximal non-whitespace runs; null text gives an empty array."""
    return F.coalesce(
        F.array_remove(F.split(F.translate(text, WHITESPACE, " " * len(WHITESPACE)), " ", -1), ""),
        F.array().cast("array<string>"),
    )


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set)."""
    return F.regexp_replace(text, EDGE_WHITESPACE_PATTERN, "")


def space_pieces(text: Column) -> Column:
    """Trim, then cut at every single U+0020; keeps empty pieces and tabs.

    Null text gives an empty array; empty or blank text gives one empty word.
    """
    return F.coalesce(
        F.split(trim_whitespace(text), " ", -1),
        F.array().cast("array<string>"),
    )
