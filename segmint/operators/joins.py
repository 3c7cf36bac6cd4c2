"""Joins of the pipeline, and a guarded broadcast for stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest summary (in bytes) that is shipped whole to every task instead of shuffled.
BROADCAST_MAX_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a flat row in Spark's memory format: a word for each column and one for its nulls, then the texts."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(8 * (len(df.columns) + 1))).cast("long")


def broadcast_if_small(stored: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a stored summary for broadcast only if its rows take at most ``max_bytes``.

    Spark estimates a checkpoint by the plan that made it, often as large as that plan's input, so the
    rows are measured. A larger table is returned unmarked and joined by a shuffle. Tables read from
    files need no mark: Spark knows their size and broadcasts below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    size = stored.agg(F.sum(row_bytes(stored))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def left_join_large(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join to a table that grows with ``df``, always by a shuffle on the key.

    Where a plan reads only the key or a few columns, Spark takes even a table of millions of rows for small enough
    to broadcast, and collects it in the driver's memory."""
    return df.join(other.hint("merge"), key, "left")


def suffix_dimension(dim: DataFrame, key: str, new_key: str, suffix: str, attributes: Sequence[str]) -> DataFrame:
    """Rename the dimension key to ``new_key`` and suffix every attribute for one role."""
    return dim.select(F.col(key).alias(new_key), *[F.col(a).alias(f"{a}{suffix}") for a in attributes])


def join_extension(base: DataFrame, ext: DataFrame, key: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Widen the base table with the extension table (left join; a repeated extension key
    repeats the base row, a base row without extension keeps nulls)."""
    if rename:
        ext = ext.withColumnsRenamed(rename)
    return left_join_large(base, ext, key)


def join_profile(df: DataFrame, snapshot: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add the chosen attributes of a profile snapshot by key (left join, not as-of)."""
    return left_join_large(df, snapshot.select(key, *columns), key)


def consolidate(master: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Put the features beside every master row (left join on key; repeated keys repeat rows)."""
    return left_join_large(master, features, key)


def rows_in_leaves(scored: DataFrame, leaves: DataFrame, leaf: str = "leaf_node") -> DataFrame:
    """Scored rows whose leaf is among ``leaves`` (a semi join; the leaf list has at most one row
    per tree leaf, so it is shipped to every task)."""
    return scored.join(F.broadcast(leaves.select(leaf).distinct()), leaf, "left_semi")
