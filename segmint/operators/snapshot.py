"""Keyed deliveries: latest row per key, exact copies, and merging new deliveries into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Rows that tie on the key and ``order_by`` must be copies of one another (any one is kept).
    Built as an aggregation (``max_by`` of the row) rather than a ranking window, so each task
    keeps only its latest row per key before the shuffle: a key delivered very many times costs
    one row per task, not one task holding all of its rows. Pass ``columns`` to carry only the
    columns a caller needs; the scan then reads only those.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in wanted if c != key]
    if order_by not in payload:
        payload.append(order_by)
    latest = df.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order_by)).alias("_latest"))
    out = latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload])
    return out.select(*[c for c in [key, *payload] if c in wanted or c == order_by])


def split_exact_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table into its distinct rows and the exact copies set aside.

    Returns ``(distinct_rows, copies)``: ``copies`` holds each row that occurred more than once,
    once, with ``surplus_copies`` (occurrences beyond the first). Rows are equal when every column
    is equal, nulls included. One aggregation counts each full row; map-side combining keeps a
    large group of copies from reaching one task, and the set-aside table records the copies by
    count rather than repeating them.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = counted.drop("_copies")
    copies = counted.where(F.col("_copies") > 1).select(*cols, (F.col("_copies") - 1).alias("surplus_copies"))
    return distinct_rows, copies


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str, order_by: str) -> DataFrame:
    """Merge new deliveries into a stored keyed table: per key the row with the newest
    ``order_by`` wins, whether it is stored or incoming. Keys absent from ``incoming`` keep their
    stored row unchanged.
    """
    incoming = incoming.select(*stored.columns)
    return latest_rows(stored.unionByName(incoming), key, order_by)
