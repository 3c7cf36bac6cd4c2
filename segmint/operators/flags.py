"""0/1 flags, labels and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions import nan_to_null


def positive_flag(df: DataFrame, column: str, out: str) -> DataFrame:
    """1 when the value is above 0, else 0 (null gives 0)."""
    return df.withColumn(out, F.when(F.col(column) > 0, 1).otherwise(0))


def label_at_least(df: DataFrame, column: str, threshold: float, out: str = "label") -> DataFrame:
    """1 when the value is at least ``threshold``, else 0; null and NaN give 0."""
    return df.withColumn(out, F.when(nan_to_null(F.col(column).try_cast("double")) >= threshold, 1).otherwise(0))


def label_at_most(df: DataFrame, column: str, threshold: float, out: str = "label") -> DataFrame:
    """1 when the value is at most ``threshold``, else 0; null and NaN give 0. Not the complement
    of ``label_at_least``."""
    return df.withColumn(out, F.when(nan_to_null(F.col(column).try_cast("double")) <= threshold, 1).otherwise(0))


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag is 0 (a null flag is removed too) and drop the flag."""
    return df.where(F.col(flag) == 0).drop(flag)


def filter_class(df: DataFrame, column: str, value: int) -> DataFrame:
    return df.where(F.col(column) == value)
