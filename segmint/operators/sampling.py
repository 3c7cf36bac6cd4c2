"""Repeatable class balancing: keep every positive, draw as many negatives with replacement.

The draws depend only on the seed and the rows: never on partitioning, row order or the number
of tasks. Identical rows are interchangeable, so negatives are first reduced to distinct rows
with their multiplicity; each distinct row owns a contiguous range of positions in a global
numbering of all negatives. Draw ``i`` takes position ``hash(seed, i) mod n0``.

Nothing gathers all rows of a group in one task: distinct rows are numbered inside hash buckets
of the whole row, as many as the class size asks for (a key with many different rows spreads over
buckets, a group of copies is one row), bucket sizes give bucket offsets, and positions are matched to draws through fixed-size
blocks of the numbering, so every join key covers at most ``block`` positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions import seeded_hash
from segmint.operators.rows import union_classes

BUCKET_ROWS = 1 << 13
BLOCK = 16


def class_sizes(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {r[label]: r["rows"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).collect()}


def balance_classes(
    df: DataFrame,
    label: str = "label",
    seed: int = spec.SEED,
    bucket_rows: int = BUCKET_ROWS,
    block: int = BLOCK,
) -> DataFrame:
    """Every label-1 row once (``draw`` null) plus exactly n1 label-0 rows drawn uniformly with
    replacement (``draw`` 1..n1), where n1 is the number of label-1 rows. An empty class is an
    error. Label 0 is expected to be the larger class, which the sample then reduces."""
    spark: SparkSession = df.sparkSession
    sizes = class_sizes(df, label)
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if n1 == 0 or n0 == 0:
        raise ValueError(f"cannot balance classes: {n1} positive and {n0} negative rows")
    cols = df.columns
    positives = df.where(F.col(label) == 1).withColumn("draw", F.lit(None).cast("bigint"))

    negatives = df.where(F.col(label) == 0)
    distinct = negatives.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    distinct = distinct.withColumn("_h", seeded_hash(seed, *cols)).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(n0 // bucket_rows + 1))
    )
    within = Window.partitionBy("_b").orderBy("_h", spec.KEY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct = distinct.withColumn("_end_in_bucket", F.sum("_m").over(within))
    totals = distinct.groupBy("_b").agg(F.sum("_m").alias("_size"))
    offsets = totals.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_b", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # The rows are partitioned by bucket already, so this join moves only the offsets.
    placed = distinct.join(offsets, "_b").withColumns(
        {
            "_start": F.col("_offset") + F.col("_end_in_bucket") - F.col("_m"),
            "_end": F.col("_offset") + F.col("_end_in_bucket"),
        }
    )
    entries = placed.withColumn(
        "_blk",
        F.explode(F.sequence(F.floor(F.col("_start") / block), F.floor((F.col("_end") - 1) / block))),
    ).select("_blk", "_start", "_end", *cols)

    draws = (
        spark.range(1, n1 + 1)
        .withColumnRenamed("id", "draw")
        .withColumn("_pos", F.pmod(seeded_hash(seed, F.lit("draw"), F.col("draw")), F.lit(n0)))
        .withColumn("_blk", F.floor(F.col("_pos") / block))
    )
    picked = draws.join(
        entries,
        (draws["_blk"] == entries["_blk"]) & (draws["_pos"] >= entries["_start"]) & (draws["_pos"] < entries["_end"]),
    ).select(*[entries[c] for c in cols], draws["draw"])
    return union_classes(positives, picked)
