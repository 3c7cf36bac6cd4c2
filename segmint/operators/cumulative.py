"""Running sums over an ordered key, computed in parallel across range partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.operators.joins import broadcast_if_small


def ordered_prefix_sums(
    df: DataFrame, group: str, order: str, measures: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """For rows with distinct (``group``, ``order``) keys, add per measure ``m``: ``m_upto`` (sum of
    ``m`` over the rows of the group ordered at or before this row), ``m_total`` (sum over the
    group) and ``next_<order>`` (the group's next ``order`` value, null for the last row).

    A cumulative window over a whole group would sort the group in one task. Here the rows are
    range-partitioned by (group, order), so a group may span partitions: running sums are taken
    inside each partition, each (partition, group) piece contributes one summary row, and the
    summaries (partitions x groups rows) give every piece its offset and its successor's first
    value.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: Spark samples new range boundaries each time the partitioning runs.
    ranged = df.repartitionByRange(n_parts, group, order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_piece", group).orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_{m}_local": F.sum(m).over(upto) for m in measures}).withColumn(
        "_next_local", F.lead(order).over(inside)
    )
    pieces = ranged.groupBy("_piece", group).agg(
        F.min(order).alias("_first"), *[F.sum(m).alias(f"_{m}_piece") for m in measures]
    )
    across = Window.partitionBy(group).orderBy("_piece")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    summary = pieces.select(
        "_piece",
        group,
        F.lead("_first").over(across).alias("_next_piece_first"),
        *[F.coalesce(F.sum(f"_{m}_piece").over(before), F.lit(0)).alias(f"_{m}_offset") for m in measures],
        *[F.sum(f"_{m}_piece").over(whole).alias(f"{m}_total") for m in measures],
    )
    joined = local.join(broadcast_if_small(summary.checkpoint(eager=True)), ["_piece", group])
    return joined.select(
        *df.columns,
        *[(F.col(f"_{m}_offset") + F.col(f"_{m}_local")).alias(f"{m}_upto") for m in measures],
        *[f"{m}_total" for m in measures],
        F.coalesce(F.col("_next_local"), F.col("_next_piece_first")).alias(f"next_{order}"),
    )
