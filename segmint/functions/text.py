"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's white space.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value with surrounding white space removed; null stays null. Most values begin and end with
    a visible ASCII character; they pass without a search for any white space."""
    v = _col(c).cast("string")
    plain = [F.ascii(end).between(0x21, 0x7E) for end in (v, F.substring(v, -1, 1))]
    return F.when(plain[0] & plain[1], v).otherwise(F.btrim(v, F.lit(WHITE_SPACE)))


def category_label(c: str | Column, missing: str = "NA") -> Column:
    """A category for grouping: trimmed, with null or empty text becoming ``missing``; case is kept."""
    t = trimmed(c)
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(t)


def indicator_suffix(value: str | Column) -> Column:
    """Indicator column suffix for a category value: every character other than an ASCII letter,
    digit or underscore becomes ``_``; null becomes ``None``."""
    v = _col(value)
    return F.when(v.isNull(), F.lit("None")).otherwise(F.regexp_replace(v, "[^A-Za-z0-9_]", "_"))
