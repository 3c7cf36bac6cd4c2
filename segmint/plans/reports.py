"""Subscriber revenue reports over the current state of every subscriber.

Every report starts from the latest delivered row per subscriber (``current_subscribers``), carrying
only the columns it needs so the scan reads no more. Groupings use partial (map-side) aggregation,
so hot groups — the package most subscribers hold, the two large segments — are combined inside
each task before the shuffle. Each report's ``*_SQL`` constant states the same result in plain SQL
over the input tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions import category_label, nan_to_null, trimmed
from segmint.operators.joins import broadcast_if_small
from segmint.operators.snapshot import latest_rows
from segmint.sources import Tables

# Shared SQL pieces: the latest row per subscriber, and a trimmed category with 'NA' for gaps.
LATEST_SQL = """latest AS (
    SELECT * FROM subscriber_base
    QUALIFY row_number() OVER (PARTITION BY analytic_id ORDER BY extract_ts DESC) = 1
)"""


def _label_sql(column: str) -> str:
    return f"coalesce(nullif(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), ''), 'NA')"


def current_subscribers(base: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest delivered row per subscriber key, restricted to ``columns`` (plus the key)."""
    return latest_rows(base, spec.KEY, spec.EXTRACT_TS, columns)


def latest_subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every subscriber: its most recently delivered row, all columns."""
    base = Tables(spark, data_dir).subscriber_base
    return current_subscribers(base).select(*base.columns)


LATEST_SUBSCRIBER_SNAPSHOT_SQL = f"""
WITH {LATEST_SQL}
SELECT * FROM latest
"""


def _segment() -> F.Column:
    return category_label("mobile_segment").alias("segment")


def _grower(col: str = spec.OUTCOME, threshold: float = spec.GROWTH_THRESHOLD) -> F.Column:
    return F.when(nan_to_null(F.col(col)) >= threshold, 1).otherwise(0)


# --------------------------------------------------------------------------------------------
# Growth of revenue by segment and region


def segment_region_growth(base: DataFrame, profile: DataFrame) -> DataFrame:
    """Subscribers and revenue growers per segment and profile region, abnormal packages left out."""
    subs = current_subscribers(base, [spec.KEY, "mobile_segment", spec.OUTCOME, spec.ABNORMAL_FLAG])
    subs = subs.where(F.col(spec.ABNORMAL_FLAG) == 0)
    # One region per subscriber: the least trimmed non-null value when the snapshot repeats a key.
    region = profile.groupBy(spec.KEY).agg(F.min(trimmed("mobile_region")).alias("region"))
    joined = subs.join(region, spec.KEY, "left")
    out = joined.groupBy(_segment(), category_label("region").alias("region")).agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum(_grower()).cast("bigint").alias("growers")
    )
    return out.withColumn("growth_rate", F.col("growers") / F.col("subscribers"))


def growth_by_segment_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers grew revenue by 20% or more, per segment and earlier-profile region."""
    t = Tables(spark, data_dir)
    return segment_region_growth(t.subscriber_base, t.profile_before)


GROWTH_BY_SEGMENT_REGION_SQL = f"""
WITH {LATEST_SQL},
region AS (
    SELECT analytic_id, min(regexp_replace(mobile_region, '^\\s+|\\s+$', '', 'g')) AS region
    FROM profile_before GROUP BY analytic_id
)
SELECT {_label_sql('l.mobile_segment')} AS segment,
       coalesce(nullif(r.region, ''), 'NA') AS region,
       count(*) AS subscribers,
       CAST(sum(CASE WHEN l.percent_change >= 20 AND NOT isnan(l.percent_change) THEN 1 ELSE 0 END) AS BIGINT)
           AS growers,
       sum(CASE WHEN l.percent_change >= 20 AND NOT isnan(l.percent_change) THEN 1 ELSE 0 END) / count(*)
           AS growth_rate
FROM latest l LEFT JOIN region r USING (analytic_id)
WHERE l.mainpack_abnormal_flag = 0
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------------
# Package reports


def package_growth(base: DataFrame) -> DataFrame:
    subs = current_subscribers(
        base, [spec.KEY, "main_package_id_m3", "avg_arpu_before", "avg_arpu_after", spec.OUTCOME]
    )
    out = subs.groupBy("main_package_id_m3").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("avg_arpu_before").alias("arpu_before"),
        F.avg("avg_arpu_after").alias("arpu_after"),
        F.sum(_grower()).cast("bigint").alias("growers"),
    )
    return out.withColumn("growth_rate", F.col("growers") / F.col("subscribers"))


def arpu_growth_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue before and after and the share of growers per month-3 main package."""
    return package_growth(Tables(spark, data_dir).subscriber_base)


ARPU_GROWTH_BY_PACKAGE_SQL = f"""
WITH {LATEST_SQL}
SELECT main_package_id_m3, count(*) AS subscribers,
       avg(avg_arpu_before) AS arpu_before, avg(avg_arpu_after) AS arpu_after,
       CAST(sum(CASE WHEN percent_change >= 20 AND NOT isnan(percent_change) THEN 1 ELSE 0 END) AS BIGINT)
           AS growers,
       sum(CASE WHEN percent_change >= 20 AND NOT isnan(percent_change) THEN 1 ELSE 0 END) / count(*)
           AS growth_rate
FROM latest GROUP BY main_package_id_m3
"""


def package_moves(base: DataFrame) -> DataFrame:
    subs = current_subscribers(
        base, [spec.KEY, "main_package_id_m3", "main_package_id_m6", "avg_arpu_before", "avg_arpu_after"]
    )
    moved = subs.where(
        F.col("main_package_id_m3").isNotNull()
        & F.col("main_package_id_m6").isNotNull()
        & (F.col("main_package_id_m3") != F.col("main_package_id_m6"))
    )
    return moved.groupBy(
        F.col("main_package_id_m3").alias("from_package"), F.col("main_package_id_m6").alias("to_package")
    ).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg(F.col("avg_arpu_after") - F.col("avg_arpu_before")).alias("arpu_change"),
    )


def package_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who moved from one main package in month 3 to another in month 6."""
    return package_moves(Tables(spark, data_dir).subscriber_base)


PACKAGE_MIGRATION_SQL = f"""
WITH {LATEST_SQL}
SELECT main_package_id_m3 AS from_package, main_package_id_m6 AS to_package, count(*) AS subscribers,
       avg(avg_arpu_after - avg_arpu_before) AS arpu_change
FROM latest
WHERE main_package_id_m3 IS NOT NULL AND main_package_id_m6 IS NOT NULL
  AND main_package_id_m3 <> main_package_id_m6
GROUP BY 1, 2
"""


def abnormal_packages(base: DataFrame) -> DataFrame:
    subs = current_subscribers(base, [spec.KEY, "main_package_id_m3", spec.ABNORMAL_FLAG])
    flag = F.col(spec.ABNORMAL_FLAG)
    return subs.groupBy("main_package_id_m3").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(flag == 1).alias("abnormal"),
        F.count_if(flag.isNull()).alias("unknown"),
        F.count_if(flag == 0).alias("kept"),
    )


def abnormal_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month-3 main package, subscribers carrying the abnormal-package flag that training drops."""
    return abnormal_packages(Tables(spark, data_dir).subscriber_base)


ABNORMAL_BY_PACKAGE_SQL = f"""
WITH {LATEST_SQL}
SELECT main_package_id_m3, count(*) AS subscribers,
       count(*) FILTER (WHERE mainpack_abnormal_flag = 1) AS abnormal,
       count(*) FILTER (WHERE mainpack_abnormal_flag IS NULL) AS unknown,
       count(*) FILTER (WHERE mainpack_abnormal_flag = 0) AS kept
FROM latest GROUP BY main_package_id_m3
"""


def package_distinct_subscribers(base: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers (HyperLogLog++) and exact rows per month-6 package, over
    every delivered row. The sketch has a fixed size per group, so no group grows with its rows."""
    rows = base.where(F.col("main_package_id_m6").isNotNull())
    return rows.groupBy("main_package_id_m6").agg(
        F.approx_count_distinct(spec.KEY, relative_error).alias("subscribers"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct subscribers per month-6 main package over all delivered rows."""
    return package_distinct_subscribers(Tables(spark, data_dir).subscriber_base)


def network_mix(base: DataFrame, tariff: DataFrame) -> DataFrame:
    subs = current_subscribers(base, [spec.KEY, "mobile_segment", "main_package_id_m6", "avg_arpu_after"])
    networks = (
        tariff.select(
            F.col(spec.TARIFF_KEY).alias("main_package_id_m6"), category_label("data_network").alias("network")
        )
        .distinct()
    )
    joined = subs.join(networks, "main_package_id_m6", "left")
    return joined.groupBy(_segment(), F.coalesce(F.col("network"), F.lit("NA")).alias("network")).agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("avg_arpu_after").alias("arpu_after")
    )


def network_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per segment and data network of their month-6 tariff."""
    t = Tables(spark, data_dir)
    return network_mix(t.subscriber_base, t.tariff)


NETWORK_MIX_BY_SEGMENT_SQL = f"""
WITH {LATEST_SQL},
networks AS (
    SELECT DISTINCT promotion_id, {_label_sql('data_network')} AS network FROM tariff
)
SELECT {_label_sql('l.mobile_segment')} AS segment, coalesce(n.network, 'NA') AS network,
       count(*) AS subscribers, avg(l.avg_arpu_after) AS arpu_after
FROM latest l LEFT JOIN networks n ON n.promotion_id = l.main_package_id_m6
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------------
# Monthly reports: aggregate once over the wide row, then unpivot the six months.


def _unpivot_months(df: DataFrame, keep: Sequence[str], families: dict[str, str]) -> DataFrame:
    """Turn columns ``<family>_<month>`` (named by ``families[name] % month``) into one row per month."""
    months = F.array(
        *[
            F.struct(F.lit(m).alias("month"), *[F.col(pattern % m).alias(name) for name, pattern in families.items()])
            for m in spec.MONTHS
        ]
    )
    return df.select(*keep, F.inline(months))


def segment_monthly_revenue(base: DataFrame) -> DataFrame:
    cols = [spec.KEY, "mobile_segment"]
    cols += spec.monthly("total_main_rev_mth") + spec.monthly("total_ontop_rev_mth") + spec.monthly("main_package_id")
    subs = current_subscribers(base, cols)
    aggs = [F.count(F.lit(1)).alias("subscribers")]
    for m in spec.MONTHS:
        aggs += [
            F.sum(f"total_main_rev_mth_m{m}").alias(f"main_{m}"),
            F.sum(f"total_ontop_rev_mth_m{m}").alias(f"ontop_{m}"),
            F.count(f"main_package_id_m{m}").alias(f"active_{m}"),
        ]
    wide = subs.groupBy(_segment()).agg(*aggs)
    long = _unpivot_months(
        wide,
        ["segment", "subscribers"],
        {"main_revenue": "main_%d", "ontop_revenue": "ontop_%d", "active_subscribers": "active_%d"},
    )
    return long.select("segment", "month", "main_revenue", "ontop_revenue", "active_subscribers", "subscribers")


def monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and on-top revenue per segment and month across all six months."""
    return segment_monthly_revenue(Tables(spark, data_dir).subscriber_base)


MONTHLY_REVENUE_BY_SEGMENT_SQL = f"""
WITH {LATEST_SQL},
months AS (SELECT unnest(range(1, 7)) AS month),
seg AS (SELECT {_label_sql('mobile_segment')} AS segment, * FROM latest)
SELECT s.segment, CAST(m.month AS INTEGER) AS month,
       sum(CASE m.month WHEN 1 THEN total_main_rev_mth_m1 WHEN 2 THEN total_main_rev_mth_m2
           WHEN 3 THEN total_main_rev_mth_m3 WHEN 4 THEN total_main_rev_mth_m4
           WHEN 5 THEN total_main_rev_mth_m5 ELSE total_main_rev_mth_m6 END) AS main_revenue,
       sum(CASE m.month WHEN 1 THEN total_ontop_rev_mth_m1 WHEN 2 THEN total_ontop_rev_mth_m2
           WHEN 3 THEN total_ontop_rev_mth_m3 WHEN 4 THEN total_ontop_rev_mth_m4
           WHEN 5 THEN total_ontop_rev_mth_m5 ELSE total_ontop_rev_mth_m6 END) AS ontop_revenue,
       count(CASE m.month WHEN 1 THEN main_package_id_m1 WHEN 2 THEN main_package_id_m2
           WHEN 3 THEN main_package_id_m3 WHEN 4 THEN main_package_id_m4
           WHEN 5 THEN main_package_id_m5 ELSE main_package_id_m6 END) AS active_subscribers,
       count(*) AS subscribers
FROM seg s CROSS JOIN months m
GROUP BY 1, 2
"""


def segment_ontop_uptake(base: DataFrame) -> DataFrame:
    subs = current_subscribers(base, [spec.KEY, "mobile_segment"] + spec.monthly("ontop_package_flag"))
    aggs = [F.count(F.lit(1)).alias("subscribers")]
    for m in spec.MONTHS:
        flag = F.col(f"ontop_package_flag_m{m}")
        aggs += [F.count_if(flag == 1).alias(f"with_{m}"), F.count_if(flag.isNull()).alias(f"unknown_{m}")]
    wide = subs.groupBy(_segment()).agg(*aggs)
    long = _unpivot_months(wide, ["segment", "subscribers"], {"with_ontop": "with_%d", "unknown": "unknown_%d"})
    return long.select(
        "segment",
        "month",
        "subscribers",
        "with_ontop",
        "unknown",
        (F.col("with_ontop") / F.col("subscribers")).alias("ontop_rate"),
    )


def ontop_uptake_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers holding an on-top package in each month, per segment."""
    return segment_ontop_uptake(Tables(spark, data_dir).subscriber_base)


ONTOP_UPTAKE_BY_SEGMENT_SQL = f"""
WITH {LATEST_SQL},
months AS (SELECT unnest(range(1, 7)) AS month),
flags AS (
    SELECT {_label_sql('mobile_segment')} AS segment, m.month,
           CASE m.month WHEN 1 THEN ontop_package_flag_m1 WHEN 2 THEN ontop_package_flag_m2
                WHEN 3 THEN ontop_package_flag_m3 WHEN 4 THEN ontop_package_flag_m4
                WHEN 5 THEN ontop_package_flag_m5 ELSE ontop_package_flag_m6 END AS flag
    FROM latest CROSS JOIN months m
)
SELECT segment, CAST(month AS INTEGER) AS month, count(*) AS subscribers,
       count(*) FILTER (WHERE flag = 1) AS with_ontop,
       count(*) FILTER (WHERE flag IS NULL) AS unknown,
       count(*) FILTER (WHERE flag = 1) / count(*) AS ontop_rate
FROM flags GROUP BY 1, 2
"""


# Value columns of the long monthly usage table.
USAGE_FAMILIES = (
    "main_package_id",
    "main_package_price",
    "total_main_rev_mth",
    "total_ontop_rev_mth",
    "data_traffic_subs_mb",
    "mou_og_total",
    "sms_og_total",
    "num_of_days_data_used",
)


def usage_long(base: DataFrame) -> DataFrame:
    cols = [spec.KEY] + [c for fam in USAGE_FAMILIES for c in spec.monthly(fam)]
    subs = current_subscribers(base, cols)
    return _unpivot_months(subs, [spec.KEY], {fam: f"{fam}_m%d" for fam in USAGE_FAMILIES})


def monthly_usage_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber and month with the monthly usage values of that month."""
    return usage_long(Tables(spark, data_dir).subscriber_base)


MONTHLY_USAGE_LONG_SQL = f"""
WITH {LATEST_SQL}
SELECT analytic_id, CAST(m.month AS INTEGER) AS month,
""" + ",\n".join(
    "CASE m.month "
    + " ".join(f"WHEN {k} THEN {fam}_m{k}" for k in range(1, 6))
    + f" ELSE {fam}_m6 END AS {fam}"
    for fam in USAGE_FAMILIES
) + """
FROM latest CROSS JOIN (SELECT unnest(range(1, 7)) AS month) m
"""


# --------------------------------------------------------------------------------------------
# Distribution reports


def growth_bands(base: DataFrame) -> DataFrame:
    subs = current_subscribers(base, [spec.KEY, "mobile_segment", spec.OUTCOME])
    pc = nan_to_null(F.col(spec.OUTCOME))
    # Clamp before flooring so infinities stay finite; the final clamp fixes the band range.
    bounded = F.least(F.greatest(pc, F.lit(-1000.0)), F.lit(2000.0))
    # greatest/least skip nulls, so a missing change is kept null explicitly.
    band = F.when(
        pc.isNotNull(), F.least(F.greatest(F.floor(bounded / 10) * 10, F.lit(-100)), F.lit(200)).cast("int")
    )
    return subs.groupBy(_segment(), band.alias("band")).agg(F.count(F.lit(1)).alias("subscribers"))


def growth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of revenue change in ten-point bands per segment."""
    return growth_bands(Tables(spark, data_dir).subscriber_base)


GROWTH_HISTOGRAM_SQL = f"""
WITH {LATEST_SQL}
SELECT {_label_sql('mobile_segment')} AS segment,
       CASE WHEN percent_change IS NULL OR isnan(percent_change) THEN NULL
            ELSE CAST(least(greatest(floor(least(greatest(percent_change, -1000), 2000) / 10) * 10, -100), 200)
                      AS INTEGER) END AS band,
       count(*) AS subscribers
FROM latest GROUP BY 1, 2
"""


def top_growers(base: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` subscribers with the largest revenue change per segment (ties: smaller key first).

    Two-level top-k: rank inside (segment, salt) groups, keep ``k`` per group, then rank those
    few per segment. A segment holding most subscribers is spread over ``salt_buckets`` tasks
    instead of one.
    """
    subs = current_subscribers(base, [spec.KEY, "mobile_segment", spec.OUTCOME, "avg_arpu_after"])
    subs = subs.where(nan_to_null(F.col(spec.OUTCOME)).isNotNull()).select(
        _segment(), spec.KEY, spec.OUTCOME, "avg_arpu_after"
    )
    order = [F.col(spec.OUTCOME).desc(), F.col(spec.KEY).asc()]
    salted = subs.withColumn("_salt", F.pmod(F.xxhash64(spec.KEY), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("segment", "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "segment", F.col("rank").cast("int"), spec.KEY, spec.OUTCOME, "avg_arpu_after"
    )


def top_growers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten subscribers with the largest revenue change in each segment."""
    return top_growers(Tables(spark, data_dir).subscriber_base)


TOP_GROWERS_BY_SEGMENT_SQL = f"""
WITH {LATEST_SQL},
ranked AS (
    SELECT {_label_sql('mobile_segment')} AS segment, analytic_id, percent_change, avg_arpu_after,
           row_number() OVER (PARTITION BY {_label_sql('mobile_segment')}
                              ORDER BY percent_change DESC, analytic_id ASC) AS rank
    FROM latest WHERE percent_change IS NOT NULL AND NOT isnan(percent_change)
)
SELECT segment, CAST(rank AS INTEGER) AS rank, analytic_id, percent_change, avg_arpu_after
FROM ranked WHERE rank <= 10
"""


def _segment_values(base: DataFrame, value: str) -> DataFrame:
    subs = current_subscribers(base, [spec.KEY, "mobile_segment", value])
    return subs.select(_segment(), nan_to_null(F.col(value)).alias("v"))


def exact_segment_quantiles(
    base: DataFrame, value: str = "avg_arpu_before", quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Exact nearest-rank quantiles per segment without sorting a whole segment in one task.

    A fixed-size sketch (``percentile_approx``) first brackets each target rank between two
    values whose ranks lie below and above it. Exact counts below the bracket and the distinct
    values inside it (a small share of the segment) then give the exact answer. Every bracket is
    checked to contain its target rank; one that does not is widened (in the end to the whole
    segment), so the result never depends on the sketch's error bound.
    """
    # Two columns of the latest rows, stored once: the sketch, the bracket check and the final
    # count all read them instead of recomputing the latest row per subscriber.
    vals = _segment_values(base, value).checkpoint(eager=True)
    for widen in (3.0, 30.0, 300.0, None):
        picked, ok = _bracketed_quantiles(vals, quantiles, accuracy, widen)
        if ok:
            break
    wide = picked.groupBy("segment").pivot("qi", list(range(len(quantiles)))).agg(F.first("q"))
    counts = vals.groupBy("segment").agg(F.count("v").alias("n"))
    names = [f"p{round(q * 100)}" for q in quantiles]
    # Both sides of this join hold one row per segment.
    return counts.join(wide, "segment", "left").select(
        "segment", "n", *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )


def _bracketed_quantiles(vals: DataFrame, quantiles: Sequence[float], accuracy: int, widen: float | None):
    """Quantiles from brackets of ``widen / accuracy`` around each target (``None``: the whole
    segment); also reports whether every bracket held its target rank."""
    eps = 2.0 if widen is None else widen / accuracy
    probes: list[float] = []
    for q in quantiles:
        probes += [max(q - eps, 0.0), min(q + eps, 1.0)]
    sketch = vals.groupBy("segment").agg(
        F.count("v").alias("n"), F.percentile_approx("v", probes, accuracy).alias("probe")
    )
    brackets = sketch.select(
        "segment",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.ceil(F.lit(q) * F.col("n")).alias("target"),
                        F.col("probe")[2 * i].alias("lo"),
                        F.col("probe")[2 * i + 1].alias("hi"),
                    )
                    for i, q in enumerate(quantiles)
                ]
            )
        ).alias("b"),
    ).select("segment", "n", "b.*")
    if widen is None:
        brackets = brackets.withColumns({"lo": F.lit(float("-inf")), "hi": F.lit(float("inf"))})
    # Two rows per segment: stored once (the sketch pass runs once) and shipped to every task after
    # a size check, so the value rows are never shuffled by segment and a hot segment stays spread.
    brackets = broadcast_if_small(brackets.checkpoint(eager=True))
    tagged = vals.where(F.col("v").isNotNull()).join(brackets, "segment")
    below = tagged.groupBy("segment", "qi").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    inside = (
        tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("segment", "qi", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    coverage = (
        brackets.select("segment", "qi", "target")
        .join(below, ["segment", "qi"], "left")
        .join(inside.groupBy("segment", "qi").agg(F.sum("c").alias("inside")), ["segment", "qi"], "left")
        .where(F.col("target") > 0)
    )
    held = F.coalesce("below", F.lit(0)) < F.col("target")
    reached = F.coalesce("below", F.lit(0)) + F.coalesce("inside", F.lit(0)) >= F.col("target")
    ok = coverage.where(~(held & reached)).limit(1).count() == 0
    w = Window.partitionBy("segment", "qi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.join(below, ["segment", "qi"]).withColumn("cum", F.col("below") + F.sum("c").over(w))
    picked = (
        ranked.join(brackets.select("segment", "qi", "target"), ["segment", "qi"])
        .where(F.col("cum") >= F.col("target"))
        .groupBy("segment", "qi")
        .agg(F.min("v").alias("q"))
    )
    return picked, ok


def revenue_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of earlier average revenue per segment."""
    return exact_segment_quantiles(Tables(spark, data_dir).subscriber_base)


REVENUE_QUANTILES_BY_SEGMENT_SQL = f"""
WITH {LATEST_SQL},
vals AS (
    SELECT {_label_sql('mobile_segment')} AS segment,
           CASE WHEN isnan(avg_arpu_before) THEN NULL ELSE avg_arpu_before END AS v
    FROM latest
),
ranked AS (
    SELECT segment, v, row_number() OVER (PARTITION BY segment ORDER BY v) AS rn,
           count(v) OVER (PARTITION BY segment) AS n
    FROM vals WHERE v IS NOT NULL
),
segs AS (SELECT segment, count(v) AS n FROM vals GROUP BY segment)
SELECT s.segment, s.n,
       (SELECT min(v) FROM ranked r WHERE r.segment = s.segment AND r.rn >= ceil(0.5 * r.n)) AS p50,
       (SELECT min(v) FROM ranked r WHERE r.segment = s.segment AND r.rn >= ceil(0.9 * r.n)) AS p90
FROM segs s
"""


def approx_segment_quantiles(
    base: DataFrame, value: str = "avg_arpu_before", quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per segment from a fixed-size sketch; each value is one of the inputs
    and its rank is within ``n / accuracy`` of the exact rank."""
    vals = _segment_values(base, value)
    out = vals.groupBy("segment").agg(
        F.count("v").alias("n"), F.percentile_approx("v", list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return out.select("segment", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_arpu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of earlier average revenue per segment."""
    return approx_segment_quantiles(Tables(spark, data_dir).subscriber_base)


# --------------------------------------------------------------------------------------------
# Extension and profile reports


def handset_changes(ext: DataFrame) -> DataFrame:
    m1, m6 = F.col("hs_model_m1"), F.col("hs_model_m6")
    both = m1.isNotNull() & m6.isNotNull()
    return ext.groupBy(category_label("hs_brand_name_m6").alias("brand")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("compared"),
        F.count_if(both & (m1 != m6)).alias("changed"),
        F.avg("hs_release_price_baht_m6").alias("avg_price_m6"),
    )


def handset_change_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month-6 handset brand, how many extension rows show a different model than in month 1."""
    return handset_changes(Tables(spark, data_dir).subscriber_ext)


HANDSET_CHANGE_BY_BRAND_SQL = f"""
SELECT {_label_sql('hs_brand_name_m6')} AS brand, count(*) AS rows,
       count(*) FILTER (WHERE hs_model_m1 IS NOT NULL AND hs_model_m6 IS NOT NULL) AS compared,
       count(*) FILTER (WHERE hs_model_m1 IS NOT NULL AND hs_model_m6 IS NOT NULL AND hs_model_m1 <> hs_model_m6)
           AS changed,
       avg(hs_release_price_baht_m6) AS avg_price_m6
FROM subscriber_ext GROUP BY 1
"""


def region_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    def single(df: DataFrame, name: str) -> DataFrame:
        per_key = df.groupBy(spec.KEY).agg(F.count(F.lit(1)).alias("_n"), F.max("mobile_region").alias("_r"))
        return per_key.where(F.col("_n") == 1).select(spec.KEY, category_label("_r").alias(name))

    joined = single(before, "region_before").join(single(after, "region_after"), spec.KEY)
    return joined.groupBy("region_before", "region_after").agg(
        F.count(F.lit(1)).alias("subscribers")
    ).withColumn("changed", F.col("region_before") != F.col("region_after"))


def region_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers by region in the earlier and the later profile snapshot."""
    t = Tables(spark, data_dir)
    return region_changes(t.profile_before, t.profile_after)


REGION_CHANGE_MATRIX_SQL = f"""
WITH b AS (SELECT analytic_id, max(mobile_region) AS r FROM profile_before GROUP BY 1 HAVING count(*) = 1),
     a AS (SELECT analytic_id, max(mobile_region) AS r FROM profile_after GROUP BY 1 HAVING count(*) = 1)
SELECT {_label_sql('b.r')} AS region_before, {_label_sql('a.r')} AS region_after, count(*) AS subscribers,
       {_label_sql('b.r')} <> {_label_sql('a.r')} AS changed
FROM b JOIN a USING (analytic_id)
GROUP BY 1, 2, 4
"""
