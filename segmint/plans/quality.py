"""Data-quality checks on the inputs: repeated keys, key coverage, unknown packages and missing values.

These find the defects that silently change the pipeline's results: a repeated dimension key
multiplies subscriber rows in a lookup, an orphan or missing key leaves a row unfilled, and a
package absent from the catalogue gets only default attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.sources import INPUT_TABLES, Tables


def repeated_keys(df: DataFrame, key: str, extra_aggs: list[F.Column] | None = None) -> DataFrame:
    """Keys occurring in more than one row, with their row count and number of distinct full rows.

    Full rows are counted first (copies combine map-side and spread over tasks by the whole
    row's hash), then per key over the far fewer distinct rows, so neither a key delivered very
    often nor a large group of copies lands whole in one task.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")]
    out = per_row.groupBy(key).agg(*aggs, *(extra_aggs or []))
    return out.where(F.col("row_count") > 1)


def subscriber_conflicts(base: DataFrame) -> DataFrame:
    ts = F.col(spec.EXTRACT_TS)
    out = repeated_keys(
        base,
        spec.KEY,
        [
            F.count_distinct(ts).alias("versions"),
            F.min(ts).alias("first_extract_ts"),
            F.max(ts).alias("last_extract_ts"),
        ],
    )
    return out.select(
        spec.KEY, "row_count", "distinct_rows", "versions", "first_extract_ts", "last_extract_ts"
    )


def subscriber_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber keys delivered more than once, with how many copies and versions each has."""
    return subscriber_conflicts(Tables(spark, data_dir).subscriber_base)


SUBSCRIBER_KEY_CONFLICTS_SQL = """
WITH rows_ AS (SELECT *, count(*) AS copies FROM subscriber_base GROUP BY ALL)
SELECT analytic_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT extract_ts) AS versions, min(extract_ts) AS first_extract_ts,
       max(extract_ts) AS last_extract_ts
FROM rows_ GROUP BY analytic_id HAVING sum(copies) > 1
"""


def tariff_conflicts(tariff: DataFrame) -> DataFrame:
    out = repeated_keys(
        tariff, spec.TARIFF_KEY, [F.count_distinct("promotion_price_discount").alias("distinct_discounts")]
    )
    return out.select(spec.TARIFF_KEY, "row_count", "distinct_rows", "distinct_discounts")


def tariff_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions listed more than once in the tariff catalogue."""
    return tariff_conflicts(Tables(spark, data_dir).tariff)


TARIFF_KEY_CONFLICTS_SQL = """
WITH rows_ AS (SELECT *, count(*) AS copies FROM tariff GROUP BY ALL)
SELECT promotion_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT promotion_price_discount) AS distinct_discounts
FROM rows_ GROUP BY promotion_id HAVING sum(copies) > 1
"""


def profile_conflicts(before: DataFrame, after: DataFrame) -> DataFrame:
    def one(df: DataFrame, name: str) -> DataFrame:
        per_key = (
            df.where(F.col(spec.KEY).isNotNull())
            .groupBy(spec.KEY)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("mobile_region").alias("distinct_regions"))
        )
        return per_key.where(F.col("row_count") > 1).select(
            F.lit(name).alias("snapshot"), spec.KEY, "row_count", "distinct_regions"
        )

    return one(before, "before").unionByName(one(after, "after"))


def profile_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with more than one row in either profile snapshot."""
    t = Tables(spark, data_dir)
    return profile_conflicts(t.profile_before, t.profile_after)


PROFILE_KEY_CONFLICTS_SQL = """
SELECT 'before' AS snapshot, analytic_id, count(*) AS row_count, count(DISTINCT mobile_region) AS distinct_regions
FROM profile_before WHERE analytic_id IS NOT NULL GROUP BY analytic_id HAVING count(*) > 1
UNION ALL
SELECT 'after' AS snapshot, analytic_id, count(*) AS row_count, count(DISTINCT mobile_region) AS distinct_regions
FROM profile_after WHERE analytic_id IS NOT NULL GROUP BY analytic_id HAVING count(*) > 1
"""


COVERED_SOURCES = ("subscriber_ext", "profile_before", "profile_after")


def coverage(base: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Rows, null keys, distinct keys, orphan keys and missing keys of each source against the base.

    Each source is reduced to one row per key first; a full outer join with the distinct base keys
    then yields every count in one aggregation.
    """
    base_keys = base.select(spec.KEY).distinct().withColumn("_in_base", F.lit(True))
    parts = []
    for name, src in sources.items():
        per_key = src.groupBy(spec.KEY).agg(F.count(F.lit(1)).alias("_rows"))
        joined = per_key.join(base_keys, spec.KEY, "full")
        in_src, in_base = F.col("_rows").isNotNull(), F.col("_in_base").isNotNull()
        key_ok = F.col(spec.KEY).isNotNull()
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(~key_ok, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count_if(in_src & key_ok).alias("distinct_keys"),
                F.count_if(in_src & key_ok & ~in_base).alias("orphan_keys"),
                F.count_if(in_base & ~in_src).alias("missing_keys"),
            ).select(F.lit(name).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the extension and profile tables cover the subscriber base, and their orphan keys."""
    t = Tables(spark, data_dir)
    return coverage(t.subscriber_base, {name: getattr(t, name) for name in COVERED_SOURCES})


KEY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source,
       (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM {name} WHERE analytic_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT analytic_id) FROM {name}) AS distinct_keys,
       (SELECT count(DISTINCT analytic_id) FROM {name}
         WHERE analytic_id NOT IN (SELECT analytic_id FROM subscriber_base)) AS orphan_keys,
       (SELECT count(DISTINCT analytic_id) FROM subscriber_base
         WHERE analytic_id NOT IN (SELECT analytic_id FROM {name} WHERE analytic_id IS NOT NULL)) AS missing_keys"""
    for name in COVERED_SOURCES
)


def package_gaps(base: DataFrame, tariff: DataFrame) -> DataFrame:
    """Per month: rows with no main package and rows whose package the catalogue lacks.

    The six monthly ids are unpivoted (a narrow step), matched against the catalogue's distinct
    ids (which Spark broadcasts while the catalogue is small) and counted per month.
    """
    months = F.array(
        *[F.struct(F.lit(m).alias("month"), F.col(f"main_package_id_m{m}").alias("package")) for m in spec.MONTHS]
    )
    long = base.select(F.inline(months))
    known = tariff.select(F.col(spec.TARIFF_KEY).alias("package")).distinct().withColumn("_known", F.lit(True))
    tagged = long.join(known, "package", "left")
    unknown = F.col("package").isNotNull() & F.col("_known").isNull()
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("package").isNull()).alias("null_package_rows"),
        F.count_if(unknown).alias("unknown_package_rows"),
        F.count_distinct(F.when(unknown, F.col("package"))).alias("unknown_packages"),
    ).select("month", "rows", "null_package_rows", "unknown_package_rows", "unknown_packages")


def unknown_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, subscriber rows whose main package is missing or absent from the catalogue."""
    t = Tables(spark, data_dir)
    return package_gaps(t.subscriber_base, t.tariff)


UNKNOWN_PACKAGES_SQL = """
WITH long AS (
    SELECT CAST(m.month AS INTEGER) AS month,
           CASE m.month WHEN 1 THEN main_package_id_m1 WHEN 2 THEN main_package_id_m2
                WHEN 3 THEN main_package_id_m3 WHEN 4 THEN main_package_id_m4
                WHEN 5 THEN main_package_id_m5 ELSE main_package_id_m6 END AS package
    FROM subscriber_base CROSS JOIN (SELECT unnest(range(1, 7)) AS month) m
),
tagged AS (
    SELECT month, package,
           package IS NOT NULL AND package NOT IN (SELECT promotion_id FROM tariff) AS unknown
    FROM long
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE package IS NULL) AS null_package_rows,
       count(*) FILTER (WHERE unknown) AS unknown_package_rows,
       count(DISTINCT package) FILTER (WHERE unknown) AS unknown_packages
FROM tagged GROUP BY month
"""


def column_nulls(name: str, df: DataFrame) -> DataFrame:
    """Rows and nulls of every column of one table, from a single aggregation pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(per_column)
    ).select(
        "table_name", "column_name", "rows", "nulls", F.try_divide(F.col("nulls"), F.col("rows")).alias("null_fraction")
    )


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every column of every input table."""
    t = Tables(spark, data_dir)
    out = None
    for name in INPUT_TABLES:
        part = column_nulls(name, getattr(t, name))
        out = part if out is None else out.unionByName(part)
    return out


NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, column_name, __rows AS rows, nulls, nulls / __rows AS null_fraction
FROM (UNPIVOT (SELECT count(*) AS __rows, count(*) - count(COLUMNS(*)) FROM {name})
      ON COLUMNS(* EXCLUDE __rows) INTO NAME column_name VALUE nulls)"""
    for name in INPUT_TABLES
)
