"""Missing values and lenient recoding of text that stands for numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions import to_double, trimmed


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default per column. Columns absent from ``df`` are ignored; a text
    default for a numeric column turns that column into text, so no value is lost to a cast."""
    types = dict(df.dtypes)
    exprs = {}
    for c, v in values.items():
        if c not in types:
            continue
        if isinstance(v, str) and types[c] != "string":
            exprs[c] = F.coalesce(F.col(c).cast("string"), F.lit(v))
        else:
            exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(types[c]) if not isinstance(v, str) else F.lit(v))
    return df.withColumns(exprs) if exprs else df


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the mean and the number of averaged values of each column. Text columns count
    only values that are numbers after trimming white space."""
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        v = to_double(F.col(c)) if types[c] == "string" else F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.count(v).alias(f"{c}__n")]
    return df.agg(*aggs)


def _means(df: DataFrame, columns: Sequence[str]) -> Column:
    """The means of ``columns`` as one struct: a scalar subquery that runs when the result is asked for."""
    return column_means(df, columns).select(F.struct(*[F.col(f"{c}__mean").alias(c) for c in columns])).scalar()


def fill_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's mean over the non-null values, taken by one aggregation inside
    the plan. The columns become double, so a mean filled into an integer column is not truncated."""
    means = _means(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), means[c]) for c in columns})


def replace_token(df: DataFrame, values: Mapping[str, float], token: str = "NA") -> DataFrame:
    """Recode text that stands for a number: the whole value ``token`` (or a null) becomes the
    given number, other numbers are parsed, any other text becomes null. Output is double."""
    exprs = {}
    for c, v in values.items():
        t = trimmed(F.col(c).cast("string"))
        exprs[c] = F.when(t.isNull() | (t == token), F.lit(float(v))).otherwise(to_double(t))
    return df.withColumns(exprs)


def replace_token_with_mean(df: DataFrame, column: str, token: str = "NA") -> DataFrame:
    """Recode a numeric text column whose gaps are ``token`` or null with the mean of its numeric
    values (one aggregation inside the plan)."""
    t = trimmed(F.col(column).cast("string"))
    value = F.when(t.isNull() | (t == token), _means(df, [column])[column]).otherwise(to_double(t))
    return df.withColumn(column, value)


def cap_unlimited(df: DataFrame, column: str, cap: str, word: str = "Unlimited") -> DataFrame:
    """Turn the whole value ``word`` into the number ``cap`` (kept as text); other values unchanged."""
    return df.withColumn(column, F.when(F.col(column) == word, F.lit(cap)).otherwise(F.col(column)))


def encode_yes_no(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``Y`` to 1 and ``N`` to 0, ignoring case and surrounding white space; anything else null."""
    exprs = {}
    for c in columns:
        v = F.upper(trimmed(F.col(c)))
        exprs[c] = F.when(v == "Y", 1).when(v == "N", 0).otherwise(F.lit(None).cast("int"))
    return df.withColumns(exprs)


def absolute_span(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """``abs(start - end)`` (a span across midnight is not wrapped); drops both inputs."""
    return df.withColumn(out, F.abs(F.col(start) - F.col(end))).drop(start, end)
