"""Numeric expressions that stay valid under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmint.functions.text import trimmed

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN compares greater than every number in Spark; treat it as missing instead."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_double(c: Column) -> Column:
    """Lenient cast of text to double: text that is not a plain decimal number gives null, also
    ``NaN``, ``Infinity`` and the ``30d`` that a cast alone would read. Surrounding white space is ignored."""
    text = trimmed(c.cast("string"))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))
