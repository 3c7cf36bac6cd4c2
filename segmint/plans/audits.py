"""Audits of what later deliveries change: distributions, corrected columns, growth labels, package moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from segmint import spec
from segmint.functions import category_label
from segmint.operators.cumulative import ordered_prefix_sums
from segmint.operators.snapshot import latest_rows
from segmint.sources import Tables
from segmint.sources.schemas import subscriber_base

#: Monthly columns that hold keys, not measures.
_KEYS = ("main_package_id", "ontop_package_id")
#: Monthly measures that count as 0 where they are missing.
_ZERO_IF_MISSING = ("ontop_package_price", "distinct_out_number")
BASE_FAMILIES = tuple(
    f.name.removesuffix("_m1") for f in subscriber_base().fields
    if f.name.endswith("_m1") and isinstance(f.dataType, NumericType) and f.name.removesuffix("_m1") not in _KEYS
)
EXT_FAMILIES = ("distinct_out_number",)


def _monthly_values(df: DataFrame, families: tuple[str, ...]) -> DataFrame:
    """``feature``, ``before`` and ``after`` (1 for the side that the value belongs to, else 0) and ``v``."""
    cells = []
    for family in families:
        for i in (1, 2, 3):
            for month, side in ((i, "1L, 0L"), (i + 3, "0L, 1L")):
                value = f"double({family}_m{month})"
                cells.append(f"'{family}_p{i}', {side}, " + (f"coalesce({value}, 0D)" if family in _ZERO_IF_MISSING else value))
    stacked = F.expr(f"stack({len(cells)}, {', '.join(cells)})").alias("feature", "before", "after", "v")
    return df.select(stacked).where("v IS NOT NULL AND NOT isnan(v)")


def drift(values: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, how far the distribution of its ``before`` values lies from that of its ``after`` values: the
    greatest difference, over all x, between the shares of values up to x. Running shares are taken over ranges of
    (feature, value), so no feature is sorted in one task. A feature without values on a side has no distance."""
    sides = ("before", "after")
    counts = values.groupBy("feature", "v").agg(*[F.sum(s).alias(s) for s in sides])
    sums = ordered_prefix_sums(counts, "feature", "v", sides)
    share = {s: F.try_divide(F.col(f"{s}_upto"), F.col(f"{s}_total")) for s in sides}
    measured = sums.groupBy("feature").agg(
        *[F.sum(s).alias(f"n_{s}") for s in sides],
        *[F.try_divide(F.sum(F.when(F.col(s) > 0, F.col("v") * F.col(s))), F.sum(s)).alias(f"mean_{s}") for s in sides],
        F.max(F.abs(share["before"] - share["after"])).alias("distance"),
    )
    # One row per feature name.
    every = values.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(measured, "feature", "left").fillna(0, ["n_before", "n_after"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between months 1-3, which the tree learns from, and months 4-6, which it scores, for every monthly measure."""
    t = Tables(spark, data_dir)
    columns = [f"{family}_m{m}" for family in BASE_FAMILIES for m in spec.MONTHS]
    latest = latest_rows(t.subscriber_base, spec.KEY, spec.EXTRACT_TS, columns)
    values = _monthly_values(latest, BASE_FAMILIES).union(_monthly_values(t.subscriber_ext, EXT_FAMILIES))
    return drift(values, [f"{family}_p{i}" for family in BASE_FAMILIES + EXT_FAMILIES for i in (1, 2, 3)])


_LATEST_SQL = "(SELECT * FROM subscriber_base QUALIFY row_number() OVER (PARTITION BY analytic_id ORDER BY extract_ts DESC) = 1)"


def _drift_sql() -> str:
    parts = []
    for table, families in ((_LATEST_SQL, BASE_FAMILIES), ("subscriber_ext", EXT_FAMILIES)):
        for family in families:
            for i in (1, 2, 3):
                for month, side in ((i, "1 AS b, 0 AS a"), (i + 3, "0 AS b, 1 AS a")):
                    v = f"CAST({family}_m{month} AS DOUBLE)"
                    v = f"coalesce({v}, 0)" if family in _ZERO_IF_MISSING else v
                    parts.append(f"SELECT '{family}_p{i}' AS feature, {side}, {v} AS v FROM {'latest' if 'base' in table else table}")
    return (
        f"WITH latest AS {_LATEST_SQL}, cells AS (" + "\nUNION ALL ".join(parts) + """),
counts AS (SELECT feature, v, sum(b) AS b, sum(a) AS a FROM cells WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
shares AS (
    SELECT *, sum(b) OVER upto / nullif(sum(b) OVER whole, 0) AS share_b, sum(a) OVER upto / nullif(sum(a) OVER whole, 0) AS share_a
    FROM counts WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
),
measured AS (
    SELECT feature, sum(b) AS n_before, sum(a) AS n_after, sum(v * b) / nullif(sum(b), 0) AS mean_before,
           sum(v * a) / nullif(sum(a), 0) AS mean_after, max(abs(share_b - share_a)) AS distance
    FROM shares GROUP BY feature
)
SELECT feature, CAST(coalesce(n_before, 0) AS BIGINT) AS n_before, CAST(coalesce(n_after, 0) AS BIGINT) AS n_after,
       mean_before, mean_after, distance
FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN measured USING (feature)"""
    )


FEATURE_DRIFT_SQL = _drift_sql()


def corrections(df: DataFrame, key: str = spec.KEY, at: str = spec.EXTRACT_TS) -> DataFrame:
    """One row for each column that differs between two successive versions of a key: ``key``, ``at`` of the later
    version, ``column_name``, ``old_value`` and ``new_value`` as text. Rows equal in ``key`` and ``at`` are copies.
    Nulls equal each other, as do NaNs and zeros of either sign.

    Versions are put in order by their two narrow columns alone; only rows with a neighbour are then compared. A key
    with very many versions spreads over tasks, as rows meet by key and time."""
    versions = df.select(key, at).distinct().withColumn("one", F.lit(1).cast("long"))
    pairs = ordered_prefix_sums(versions, key, at, ["one"]).where(F.col(f"next_{at}").isNotNull())
    pairs = pairs.select(key, F.col(at).alias("old_at"), F.col(f"next_{at}").alias("new_at")).checkpoint()
    columns = [c for c in df.columns if c not in (key, at)]
    row = F.struct(*columns)
    side = lambda name: df.select(key, F.col(at).alias(f"{name}_at"), row.alias(name)).join(pairs, [key, f"{name}_at"]).dropDuplicates([key, f"{name}_at"])
    both = side("old").select(key, "new_at", "old").join(side("new").select(key, "new_at", "new"), [key, "new_at"])
    cells = [f"IF(old.`{c}` <=> new.`{c}`, NULL, struct('{c}' AS column_name, string(old.`{c}`) AS old_value, string(new.`{c}`) AS new_value))" for c in columns]
    changed = F.expr(f"inline(array_compact(array({', '.join(cells)})))")
    return both.select(key, F.col("new_at").alias(at), changed)


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each later delivery of a subscriber changed."""
    return corrections(Tables(spark, data_dir).subscriber_base)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose delivered revenue change does not fit their delivered averages, with both growth labels."""
    given = ["avg_arpu_before", "avg_arpu_after", spec.OUTCOME]
    latest = latest_rows(Tables(spark, data_dir).subscriber_base, spec.KEY, spec.EXTRACT_TS, [spec.KEY, *given])
    for c in given:  # null and NaN fail the comparison too
        latest = latest.where(~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf"))))
    before, after = F.col("avg_arpu_before"), F.col("avg_arpu_after")
    changes = latest.where(before > 0).select(
        spec.KEY, F.col(spec.OUTCOME).alias("delivered_change"), (100 * (after - before) / before).alias("recomputed_change")
    )
    label = lambda c: (F.col(c) >= spec.GROWTH_THRESHOLD).cast("int")
    return changes.where(F.abs(F.col("delivered_change") - F.col("recomputed_change")) > 0.01).select(
        "*", label("delivered_change").alias("delivered_label"), label("recomputed_change").alias("recomputed_label")
    )


LABEL_AUDIT_SQL = f"""
WITH changes AS (
    SELECT analytic_id, percent_change AS delivered_change,
           100 * (avg_arpu_after - avg_arpu_before) / avg_arpu_before AS recomputed_change
    FROM {_LATEST_SQL}
    WHERE isfinite(percent_change) AND isfinite(avg_arpu_after) AND isfinite(avg_arpu_before) AND avg_arpu_before > 0
)
SELECT *, CAST(delivered_change >= 20 AS INTEGER) AS delivered_label, CAST(recomputed_change >= 20 AS INTEGER) AS recomputed_label
FROM changes WHERE abs(delivered_change - recomputed_change) > 0.01
"""


def package_move_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each package that subscribers moved to between months 3 and 6: how many of them grew their revenue, and how
    many would have if they had grown as often as subscribers of their segment who kept the package they left."""
    source, target = "main_package_id_m3", "main_package_id_m6"
    latest = latest_rows(Tables(spark, data_dir).subscriber_base, spec.KEY, spec.EXTRACT_TS, [source, target, "mobile_segment", spec.OUTCOME])
    grew = (F.col(spec.OUTCOME) >= spec.GROWTH_THRESHOLD) & ~F.isnan(spec.OUTCOME)
    # Counts per package pair and segment: all that follows joins these, not subscribers.
    groups = (
        latest.where(F.col(source).isNotNull() & F.col(target).isNotNull())
        .groupBy(source, target, category_label("mobile_segment").alias("segment"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(grew).alias("growers"))
    )
    stayed = groups.where(F.col(source) == F.col(target)).select(source, "segment", (F.col("growers") / F.col("rows")).alias("share"))
    moved = groups.where(F.col(source) != F.col(target)).join(stayed, [source, "segment"], "left")
    with_peers = lambda value: F.coalesce(F.sum(F.when(F.col("share").isNotNull(), value)), F.lit(0))
    return (
        moved.groupBy(F.col(target).alias("to_package"))
        .agg(
            F.sum("rows").alias("movers"),
            with_peers(F.col("rows")).alias("compared"),
            with_peers(F.col("growers")).alias("growers"),
            with_peers(F.col("rows") * F.col("share")).cast("double").alias("expected_growers"),
        )
        .withColumn("ratio", F.try_divide("growers", "expected_growers"))
    )


PACKAGE_MOVE_EFFECT_SQL = f"""
WITH subscribers AS (
    SELECT main_package_id_m3 AS old, main_package_id_m6 AS new,
           coalesce(nullif(regexp_replace(mobile_segment, '^\\s+|\\s+$', '', 'g'), ''), 'NA') AS segment,
           CAST(coalesce(percent_change >= 20 AND NOT isnan(percent_change), false) AS INTEGER) AS grew
    FROM {_LATEST_SQL} WHERE main_package_id_m3 IS NOT NULL AND main_package_id_m6 IS NOT NULL
),
peers AS (SELECT old, segment, avg(grew) AS share FROM subscribers WHERE old = new GROUP BY ALL)
SELECT new AS to_package, count(*) AS movers, count(share) AS compared,
       CAST(coalesce(sum(grew) FILTER (share IS NOT NULL), 0) AS BIGINT) AS growers,
       coalesce(sum(share), 0) AS expected_growers,
       sum(grew) FILTER (share IS NOT NULL) / nullif(sum(share), 0) AS ratio
FROM subscribers LEFT JOIN peers USING (old, segment) WHERE old != new GROUP BY new
"""
