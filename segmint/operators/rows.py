"""Row selection helpers: first row per group, ordered previews and stacking of classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, group: str, order_by: Sequence[str]) -> DataFrame:
    """One row per group: the row that sorts first by ``order_by`` (ascending).

    An aggregation (``min_by`` of the row) rather than a ranking window: each task keeps one row
    per group before the shuffle, so a group holding most of the rows costs one row per task.
    """
    payload = [c for c in df.columns if c != group]
    order: Column = F.struct(*[F.col(c) for c in order_by])
    first = df.groupBy(group).agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return first.select(group, *[F.col(f"_first.{c}").alias(c) for c in payload])


def preview(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (each task keeps its own first ``n``)."""
    return df.select(*columns).orderBy(*order_by).limit(n)


def union_classes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two row sets by column name, keeping duplicates."""
    return a.unionByName(b)
