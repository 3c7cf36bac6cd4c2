"""Preprocessing: from the raw exports to encoded training and scoring feature tables.

Stages, in dependency order::

    base + extension ─ clean ─ tariffs ─┬─ + earlier profile ─ history master ─ training view ─ training features
                                        └─ + later profile ── present master ── scoring view ── scoring features

Every stage is a lazy ``DataFrame -> DataFrame`` function; the ``(spark, data_dir)`` functions read
the inputs and compose them. Joins keep the exports' grain: a key repeated on the right-hand side
repeats the left row, exactly as a plain left join does (``segmint.plans.quality`` reports such
keys). Spark broadcasts the tariff catalogue while it is small by its bytes; all
subscriber-sized joins are shuffled on ``analytic_id``, where adaptive execution splits hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions import seeded_fraction, trimmed
from segmint.operators.columns import align_periods, period_averages, period_sources
from segmint.operators.encode import category_vocabulary, one_hot
from segmint.operators.rows import preview
from segmint.operators.fill import (
    absolute_span,
    cap_unlimited,
    column_means,
    encode_yes_no,
    fill_constants,
    fill_means,
    replace_token,
    replace_token_with_mean,
)
from segmint.operators.flags import exclude_flagged, label_at_least, label_at_most, positive_flag
from segmint.operators.joins import (
    consolidate,
    join_extension,
    join_profile,
    suffix_dimension,
)
from segmint.session import work_path
from segmint.sources import Tables, input_state
from segmint.sources.delimited import publish

EXT_EXTRACT_TS = "ext_extract_ts"


# --------------------------------------------------------------------------------------------
# Subscribers and tariffs


def merge_subscribers(base: DataFrame, ext: DataFrame) -> DataFrame:
    """Base export left-joined to the extension export on the subscriber key, before any fill.
    The extension's own export time is kept as ``ext_extract_ts``."""
    return join_extension(base, ext, spec.KEY, {spec.EXTRACT_TS: EXT_EXTRACT_TS})


def clean_subscriber_table(base: DataFrame, ext: DataFrame) -> DataFrame:
    """Merged subscriber table with gaps filled: handset prices with their mean over the merged
    rows, a missing segment with ``NA``, missing distinct-number counts with 0."""
    merged = merge_subscribers(base, ext)
    filled = fill_means(merged, spec.SUBSCRIBER_MEAN_FILLED)
    return fill_constants(filled, spec.SUBSCRIBER_DEFAULTS)


def fill_value_means(base: DataFrame, ext: DataFrame) -> DataFrame:
    """Means used as fill values: handset prices over the merged rows, and the numeric age."""
    merged = merge_subscribers(base, ext)
    cols = [*spec.SUBSCRIBER_MEAN_FILLED, "ma_age"]
    wide = column_means(merged, cols)
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__n").alias("n")) for c in cols]
    )
    return wide.select(F.inline(per_column))


def prepare_tariff(tariff: DataFrame) -> DataFrame:
    """Tariff catalogue ready for lookups: unused columns dropped, an ``Unlimited`` quota turned into
    a number, and in-package call hours derived from the start and end hour."""
    t = tariff.drop(*spec.TARIFF_UNUSED)
    t = cap_unlimited(t, "data_quota_volume_mb", spec.UNLIMITED_QUOTA)
    t = absolute_span(t, "call_inpack_start_hour", "call_inpack_end_hour", "call_inpack_hours")
    return t.withColumn("call_inpack_hours", F.col("call_inpack_hours").cast("int"))


def join_tariff_roles(subscribers: DataFrame, tariff: DataFrame, months=spec.TARIFF_ROLE_MONTHS) -> DataFrame:
    """Look the catalogue up once per role month on ``main_package_id_m<month>``; every attribute
    gets the ``_m<month>`` suffix. Unknown or missing packages leave the attributes null.

    Spark broadcasts the catalogue while its files are below ``spark.sql.autoBroadcastJoinThreshold``: then
    no subscriber row is shuffled for the lookups, and a package held by many subscribers costs nothing
    extra. A larger catalogue is joined by a shuffle, where adaptive execution splits such packages."""
    prepared = prepare_tariff(tariff)
    out = subscribers
    for m in months:
        role = suffix_dimension(prepared, spec.TARIFF_KEY, f"main_package_id_m{m}", f"_m{m}", spec.TARIFF_ROLE_ATTRIBUTES)
        out = out.join(role, f"main_package_id_m{m}", "left")
    added = [f"{a}_m{m}" for m in months for a in spec.TARIFF_ROLE_ATTRIBUTES]
    return out.select(*subscribers.columns, *added)


def fill_tariff_gaps(enriched_raw: DataFrame, months=spec.TARIFF_ROLE_MONTHS) -> DataFrame:
    """Add the month-3 discount flag, drop the unused rate columns and fill tariff gaps."""
    out = positive_flag(enriched_raw, "promotion_price_discount_m3", "promotion_price_discount_flag_m3")
    out = out.drop(*[f"{c}_m{m}" for c in spec.TARIFF_UNUSED_AFTER_JOIN for m in months])
    defaults: dict[str, object] = {}
    for m in months:
        defaults.update({f"{c}_m{m}": spec.TARIFF_TEXT_DEFAULT for c in spec.TARIFF_TEXT_FILLED})
        defaults.update({f"{c}_m{m}": 0 for c in spec.TARIFF_ZERO_FILLED})
    return fill_constants(out, defaults)


def attach_profile(enriched: DataFrame, profile: DataFrame) -> DataFrame:
    """Subscribers with the five profile attributes of one snapshot, gaps filled."""
    return fill_constants(join_profile(enriched, profile, spec.KEY, spec.PROFILE_COLUMNS), spec.PROFILE_DEFAULTS)


# --------------------------------------------------------------------------------------------
# Period views and features


#: A whole master row beside its features, while they are made.
MASTER = "_master"


def with_master(master: DataFrame) -> DataFrame:
    """``master`` with all its columns but the key once more, as one struct that feature stages pass on."""
    return master.withColumn(MASTER, F.struct(*[c for c in master.columns if c != spec.KEY]))


def period_view(master: DataFrame, period: spec.Period, with_outcome: bool) -> DataFrame:
    """The master cut down to the columns one period's features read; on-top prices of the
    period's months default to 0."""
    needed = list(dict.fromkeys(period_sources(period).values()))
    if with_outcome:
        needed += [spec.OUTCOME, spec.ABNORMAL_FLAG]
    view = master.select(*needed, *[c for c in master.columns if c == MASTER])
    return fill_constants(view, {f"ontop_package_price_m{m}": 0.0 for m in period.months})


def _features(view: DataFrame, period: spec.Period, label: str | None) -> DataFrame:
    """Align a period view onto the feature schema and recode it.

    The age gap (``NA`` or null) takes the mean numeric age of the whole view, computed before
    any row is filtered. Numbers held as text are parsed, with ``NA`` replaced per column; Y/N
    flags become 1/0; categories are trimmed of surrounding white space.
    """
    v = replace_token_with_mean(view, "ma_age", spec.TOKEN)
    extra = ([spec.OUTCOME, spec.ABNORMAL_FLAG] if label else []) + [c for c in view.columns if c == MASTER]
    aligned = align_periods(v, period, extra)
    aligned = replace_token(aligned, spec.TOKEN_REPLACEMENTS, spec.TOKEN)
    aligned = encode_yes_no(aligned, spec.YES_NO_FEATURES)
    aligned = aligned.withColumns({c: trimmed(F.col(c)) for c in spec.ENCODED_COLUMNS})
    if label == "growth":
        aligned = label_at_least(aligned, spec.OUTCOME, spec.GROWTH_THRESHOLD)
    elif label == "low_growth":
        aligned = label_at_most(aligned, spec.OUTCOME, spec.LOW_GROWTH_THRESHOLD)
    if label:
        aligned = aligned.drop(spec.OUTCOME)
    out = period_averages(aligned)
    if label:
        out = exclude_flagged(out, spec.ABNORMAL_FLAG)
    return out


def training_feature_table(training_view: DataFrame, label: str = "growth") -> DataFrame:
    """Labelled history features: aligned months 1-3, label, averages; abnormal packages removed."""
    return _features(training_view, spec.HISTORY, label)


def scoring_feature_table(scoring_view: DataFrame) -> DataFrame:
    """Present features: aligned months 4-6 and averages, every subscriber row kept."""
    return _features(scoring_view, spec.PRESENT, None)


def split_dataset(df: DataFrame, key: str = spec.KEY, train: float = spec.TRAIN_FRACTION, seed: int = spec.SEED):
    """Add ``split`` ('train' or 'validation') from a seeded hash of the key: every row of a key
    lands in the same part, and the choice does not depend on partitioning or row order."""
    return df.withColumn(
        "split", F.when(seeded_fraction(seed, F.col(key)) < train, F.lit("train")).otherwise(F.lit("validation"))
    )


# --------------------------------------------------------------------------------------------
# Jobs over a data folder


def _stage(method):
    """Build a stage once per ``Stages`` object; later calls reuse the same DataFrame."""

    def wrapper(self, *args):
        key = (method.__name__, *args)
        if key not in self._built:
            self._built[key] = method(self, *args)
        return self._built[key]

    wrapper.__name__ = method.__name__
    wrapper.__doc__ = method.__doc__
    return wrapper


_SHARED_STAGES: dict[tuple, Stages] = {}


@dataclass
class Stages:
    """The lazy stages of one preprocessing run over a folder of input tables."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self):
        self.t = Tables(self.spark, self.data_dir)
        self._built: dict = {}

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str) -> Stages:
        """The stages of one folder, shared by every job of the session while its tables stay the same:
        each stage's plan is made once."""
        key = (spark.sparkContext.applicationId, input_state(spark, data_dir))
        if key not in _SHARED_STAGES:
            _SHARED_STAGES[key] = cls(spark, data_dir)
        return _SHARED_STAGES[key]

    @_stage
    def clean(self) -> DataFrame:
        return clean_subscriber_table(self.t.subscriber_base, self.t.subscriber_ext)

    @_stage
    def enriched_raw(self) -> DataFrame:
        return join_tariff_roles(self.clean(), self.t.tariff)

    @_stage
    def enriched(self) -> DataFrame:
        return fill_tariff_gaps(self.enriched_raw())

    @_stage
    def history_master(self) -> DataFrame:
        return attach_profile(self.enriched(), self.t.profile_before)

    @_stage
    def present_master(self) -> DataFrame:
        return attach_profile(self.enriched(), self.t.profile_after)

    @_stage
    def training_view(self) -> DataFrame:
        return period_view(self.history_master(), spec.HISTORY, with_outcome=True)

    @_stage
    def scoring_view(self) -> DataFrame:
        return period_view(self.present_master(), spec.PRESENT, with_outcome=False)

    @_stage
    def training_features(self, label: str = "growth") -> DataFrame:
        return training_feature_table(self.training_view(), label)

    @_stage
    def scoring_features(self) -> DataFrame:
        return scoring_feature_table(self.scoring_view())


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and extension exports merged into one wide table, with the gaps filled."""
    return Stages.for_folder(spark, data_dir).clean()


def column_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global means used as fill values: handset prices over the merged rows and the numeric age."""
    t = Tables(spark, data_dir)
    return fill_value_means(t.subscriber_base, t.subscriber_ext)


COLUMN_MEANS_SQL = """
WITH merged AS (
    SELECT b.ma_age, e.hs_release_price_baht_m3, e.hs_release_price_baht_m6
    FROM subscriber_base b LEFT JOIN subscriber_ext e ON b.analytic_id = e.analytic_id
)
SELECT 'hs_release_price_baht_m3' AS column_name, avg(hs_release_price_baht_m3) AS mean,
       count(hs_release_price_baht_m3) AS n FROM merged
UNION ALL
SELECT 'hs_release_price_baht_m6', avg(hs_release_price_baht_m6), count(hs_release_price_baht_m6) FROM merged
UNION ALL
SELECT 'ma_age', avg(TRY_CAST(trim(ma_age) AS DOUBLE)), count(TRY_CAST(trim(ma_age) AS DOUBLE)) FROM merged
"""


def tariff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tariff catalogue prepared for lookups, one row per catalogue row."""
    return prepare_tariff(Tables(spark, data_dir).tariff)


TARIFF_FEATURES_SQL = """
SELECT promotion_id, bundle_handset_yn, onnet_offnet_yn, bundle_service_yn, voice_yn, data_yn, sms_yn, mms_yn,
       awifi_yn, swifi_yn, other_app_yn, data_unlimited_yn, data_throttling_yn, charge_by_second_yn,
       data_network, voice_charging_type, promotion_type,
       CASE WHEN data_quota_volume_mb = 'Unlimited' THEN '999999' ELSE data_quota_volume_mb END
           AS data_quota_volume_mb,
       voice_quota_minute, voice_pay_per_use, promotion_price_discount, data_throttling_speed_kbps,
       voice_first_minute_rate, voice_other_minute_rate, data_speed_mb, data_quota_minute,
       CAST(abs(call_inpack_start_hour - call_inpack_end_hour) AS INTEGER) AS call_inpack_hours
FROM tariff
"""


# The merged, filled subscriber table in plain SQL.
CLEAN_SUBSCRIBERS_SQL = """
WITH merged AS (
    SELECT b.*, e.extract_ts AS ext_extract_ts, e.* EXCLUDE (analytic_id, extract_ts)
    FROM subscriber_base b LEFT JOIN subscriber_ext e ON e.analytic_id = b.analytic_id
)
SELECT * REPLACE (
    coalesce(mobile_segment, 'NA') AS mobile_segment,
    coalesce(hs_release_price_baht_m3, (SELECT avg(hs_release_price_baht_m3) FROM merged)) AS hs_release_price_baht_m3,
    coalesce(hs_release_price_baht_m6, (SELECT avg(hs_release_price_baht_m6) FROM merged)) AS hs_release_price_baht_m6,
""" + ",\n".join(f"    coalesce(distinct_out_number_m{m}, 0) AS distinct_out_number_m{m}" for m in spec.MONTHS) + """
)
FROM merged
"""

_PREPARED_TARIFF_SQL = """
    SELECT * EXCLUDE (call_inpack_start_hour, call_inpack_end_hour) REPLACE (
               CASE WHEN data_quota_volume_mb = 'Unlimited' THEN '999999' ELSE data_quota_volume_mb END
                   AS data_quota_volume_mb),
           CAST(abs(call_inpack_start_hour - call_inpack_end_hour) AS INTEGER) AS call_inpack_hours
    FROM tariff
"""

ENRICH_TARIFFS_RAW_SQL = (
    "WITH clean AS (" + CLEAN_SUBSCRIBERS_SQL + "), prepared AS (" + _PREPARED_TARIFF_SQL + ")\nSELECT c.*, "
    + ", ".join(f"t{m}.{a} AS {a}_m{m}" for m in spec.TARIFF_ROLE_MONTHS for a in spec.TARIFF_ROLE_ATTRIBUTES)
    + "\nFROM clean c"
    + "".join(
        f"\nLEFT JOIN prepared t{m} ON t{m}.promotion_id = c.main_package_id_m{m}" for m in spec.TARIFF_ROLE_MONTHS
    )
)


def enrich_tariffs_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-3 and month-6 tariff attributes beside every merged subscriber row, unfilled."""
    return Stages.for_folder(spark, data_dir).enriched_raw()


def discount_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` month-3 promotion discounts after the tariff lookup, in a repeatable order
    (key, then discount with nulls first). A top-n report: each task keeps its own first ``n``."""
    raw = Stages.for_folder(spark, data_dir).enriched_raw()
    order = [F.col(spec.KEY).asc(), F.col("promotion_price_discount_m3").asc_nulls_first()]
    first = preview(raw, [spec.KEY, "promotion_price_discount_m3"], order, n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        spec.KEY,
        "promotion_price_discount_m3",
    )


DISCOUNT_PREVIEW_SQL = """
WITH raw AS (
    SELECT b.analytic_id, t.promotion_price_discount AS promotion_price_discount_m3
    FROM subscriber_base b
    LEFT JOIN subscriber_ext e ON b.analytic_id = e.analytic_id
    LEFT JOIN tariff t ON t.promotion_id = b.main_package_id_m3
    LEFT JOIN tariff t6 ON t6.promotion_id = b.main_package_id_m6
)
SELECT CAST(row_number() OVER (ORDER BY analytic_id, promotion_price_discount_m3 ASC NULLS FIRST) AS INTEGER) AS rank,
       analytic_id, promotion_price_discount_m3
FROM raw ORDER BY analytic_id, promotion_price_discount_m3 ASC NULLS FIRST LIMIT 20
"""


def _enriched_sql() -> str:
    dropped = [f"{c}_m{m}" for c in spec.TARIFF_UNUSED_AFTER_JOIN for m in spec.TARIFF_ROLE_MONTHS]
    fills = []
    for m in spec.TARIFF_ROLE_MONTHS:
        fills += [f"coalesce({c}_m{m}, 'NA') AS {c}_m{m}" for c in spec.TARIFF_TEXT_FILLED]
        fills += [f"coalesce({c}_m{m}, 0) AS {c}_m{m}" for c in spec.TARIFF_ZERO_FILLED]
    return (
        "WITH raw AS (" + ENRICH_TARIFFS_RAW_SQL + ")\nSELECT * EXCLUDE (" + ", ".join(dropped) + ") REPLACE ("
        + ", ".join(fills)
        + "),\n  CAST(CASE WHEN promotion_price_discount_m3 > 0 THEN 1 ELSE 0 END AS INTEGER)"
        " AS promotion_price_discount_flag_m3\nFROM raw"
    )


ENRICH_TARIFFS_SQL = _enriched_sql()


def _master_sql(profile: str) -> str:
    fills = {
        "foreigner_flag": "'N'",
        "mobile_region": "'NA'",
        "service_month": "12",
        "urbanflag": "'Y'",
        "billing_region": "'NA'",
    }
    cols = ", ".join(f"coalesce(p.{c}, {fills[c]}) AS {c}" for c in spec.PROFILE_COLUMNS)
    return (
        "WITH enriched AS (" + ENRICH_TARIFFS_SQL + ")\nSELECT e.*, " + cols
        + f"\nFROM enriched e LEFT JOIN {profile} p ON p.analytic_id = e.analytic_id"
    )


HISTORY_MASTER_SQL = _master_sql("profile_before")
PRESENT_MASTER_SQL = _master_sql("profile_after")


def _view_sql(master_sql: str, period: spec.Period, with_outcome: bool) -> str:
    needed = list(dict.fromkeys(period_sources(period).values()))
    if with_outcome:
        needed += [spec.OUTCOME, spec.ABNORMAL_FLAG]
    ontop = {f"ontop_package_price_m{m}" for m in period.months}
    cols = ", ".join(f"coalesce({c}, 0.0) AS {c}" if c in ontop else c for c in needed)
    return "WITH master AS (" + master_sql + ")\nSELECT " + cols + "\nFROM master"


TRAINING_COLUMNS_SQL = _view_sql(HISTORY_MASTER_SQL, spec.HISTORY, True)
SCORING_COLUMNS_SQL = _view_sql(PRESENT_MASTER_SQL, spec.PRESENT, False)


def _features_sql(view_sql: str, period: spec.Period, label: str | None) -> str:
    trim = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
    src = period_sources(period)
    exprs = []
    for name, source in src.items():
        if name == "age_p":
            t = trim.format(f"CAST({source} AS VARCHAR)")
            e = f"CASE WHEN {t} IS NULL OR {t} = 'NA' THEN (SELECT avg(TRY_CAST({t} AS DOUBLE)) FROM v) ELSE TRY_CAST({t} AS DOUBLE) END"
        elif name in spec.TOKEN_REPLACEMENTS:
            t = trim.format(f"CAST({source} AS VARCHAR)")
            e = f"CASE WHEN {t} IS NULL OR {t} = 'NA' THEN {float(spec.TOKEN_REPLACEMENTS[name])} ELSE TRY_CAST({t} AS DOUBLE) END"
        elif name in spec.YES_NO_FEATURES:
            t = "upper(" + trim.format(source) + ")"
            e = f"CAST(CASE WHEN {t} = 'Y' THEN 1 WHEN {t} = 'N' THEN 0 END AS INTEGER)"
        elif name in spec.ENCODED_COLUMNS:
            e = trim.format(source)
        else:
            e = source
        exprs.append(f"{e} AS {name}")
    if label == "growth":
        exprs.append("CAST(CASE WHEN percent_change >= 20 AND NOT isnan(percent_change) THEN 1 ELSE 0 END AS INTEGER) AS label")
    elif label == "low_growth":
        exprs.append("CAST(CASE WHEN percent_change <= 15 AND NOT isnan(percent_change) THEN 1 ELSE 0 END AS INTEGER) AS label")
    avgs = [
        f"(CAST({f}_p1 AS DOUBLE) + CAST({f}_p2 AS DOUBLE) + CAST({f}_p3 AS DOUBLE)) / 3.0 AS avg_{f}_p"
        for f in spec.AVERAGED_FAMILIES
    ]
    where = "\nWHERE mainpack_abnormal_flag = 0" if label else ""
    flag = ", mainpack_abnormal_flag" if label else ""
    return (
        "WITH v AS (" + view_sql + "),\naligned AS (SELECT " + ", ".join(exprs) + flag + " FROM v" + where + ")\n"
        "SELECT * EXCLUDE (mainpack_abnormal_flag), " if label else
        "WITH v AS (" + view_sql + "),\naligned AS (SELECT " + ", ".join(exprs) + " FROM v)\nSELECT *, "
    ) + ", ".join(avgs) + "\nFROM aligned"


TRAINING_FEATURES_SQL = _features_sql(TRAINING_COLUMNS_SQL, spec.HISTORY, "growth")
LOW_GROWTH_FEATURES_SQL = _features_sql(TRAINING_COLUMNS_SQL, spec.HISTORY, "low_growth")
SCORING_FEATURES_SQL = _features_sql(SCORING_COLUMNS_SQL, spec.PRESENT, None)


def enrich_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff-enriched subscribers: unused rate columns removed, discount flag added, gaps filled."""
    return Stages.for_folder(spark, data_dir).enriched()


def history_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff-enriched subscribers with the earlier profile snapshot: the training master."""
    return Stages.for_folder(spark, data_dir).history_master()


def present_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff-enriched subscribers with the later profile snapshot: the scoring master."""
    return Stages.for_folder(spark, data_dir).present_master()


def scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring master cut down to the months 4-6 view."""
    return Stages.for_folder(spark, data_dir).scoring_view()


def training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training master cut down to the months 1-3 view, the outcome and the abnormal flag."""
    return Stages.for_folder(spark, data_dir).training_view()


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months 4-6 of every subscriber on the shared feature schema, recoded, with averages."""
    return Stages.for_folder(spark, data_dir).scoring_features()


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months 1-3 on the shared feature schema with the growth label; abnormal packages removed."""
    return Stages.for_folder(spark, data_dir).training_features()


def low_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features labelled for low growth (revenue change at most 15 percent)."""
    return Stages.for_folder(spark, data_dir).training_features("low_growth")


def category_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary of the 20 encoded columns, fitted on the training features."""
    return category_vocabulary(Stages.for_folder(spark, data_dir).training_features(), spec.ENCODED_COLUMNS)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per growth label; the positive count sets the balanced sample's size."""
    feats = Stages.for_folder(spark, data_dir).training_features()
    return feats.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


# Training rows in plain SQL: the lookups and profile join of the pipeline, abnormal packages removed.
TRAINING_ROWS_SQL = """
    FROM subscriber_base b
    LEFT JOIN subscriber_ext e ON e.analytic_id = b.analytic_id
    LEFT JOIN tariff t3 ON t3.promotion_id = b.main_package_id_m3
    LEFT JOIN tariff t6 ON t6.promotion_id = b.main_package_id_m6
    LEFT JOIN profile_before p ON p.analytic_id = b.analytic_id
    WHERE b.mainpack_abnormal_flag = 0
"""

CLASS_COUNTS_SQL = f"""
SELECT CAST(CASE WHEN b.percent_change >= 20 AND NOT isnan(b.percent_change) THEN 1 ELSE 0 END AS INTEGER) AS label,
       count(*) AS rows
{TRAINING_ROWS_SQL}
GROUP BY 1
"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


_VOCAB_SOURCES = {
    "mobile_segment_p": "coalesce(b.mobile_segment, 'NA')",
    "gender_p": "b.ma_gender",
    "most_region_usage_p3": "e.most_region_usage_m3",
    "most_province_usage_p3": "e.most_province_usage_m3",
    **{f"{flag}_p3": f"coalesce(t3.{flag}, 'NA')" for flag in spec.TARIFF_FLAGS[:12]},
    "data_network_p3": "coalesce(t3.data_network, 'NA')",
    "charge_by_second_yn_p3": "coalesce(t3.charge_by_second_yn, 'NA')",
    "mobile_region_p": "coalesce(p.mobile_region, 'NA')",
    "billing_region_p": "coalesce(p.billing_region, 'NA')",
}
assert tuple(_VOCAB_SOURCES) == spec.ENCODED_COLUMNS

CATEGORY_VOCABULARY_SQL = (
    "WITH rows_ AS (SELECT "
    + ", ".join(f"{_trim_sql(src)} AS {name}" for name, src in _VOCAB_SOURCES.items())
    + TRAINING_ROWS_SQL
    + "), pairs AS (SELECT DISTINCT column_name, position, value FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {i} AS position, {name} AS value FROM rows_"
        for i, name in enumerate(_VOCAB_SOURCES, start=1)
    )
    + """)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) AS ordinal FROM pairs
),
named AS (
    SELECT *, column_name || '_' || CASE WHEN value IS NULL THEN 'None'
                                         ELSE regexp_replace(value, '[^A-Za-z0-9_]', '_', 'g') END AS base
    FROM ranked
)
SELECT column_name, CAST(position AS INTEGER) AS position, value, CAST(ordinal AS INTEGER) AS ordinal,
       CASE WHEN count(*) OVER (PARTITION BY column_name, lower(base)) > 1 THEN base || '_' || CAST(ordinal AS VARCHAR)
            ELSE base END AS output_name
FROM named
"""
)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training features with the 20 categories one-hot encoded on their own vocabulary."""
    feats = Stages.for_folder(spark, data_dir).training_features()
    return one_hot(feats, spec.ENCODED_COLUMNS)


def scoring_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features with the 20 categories one-hot encoded on the scoring vocabulary."""
    feats = Stages.for_folder(spark, data_dir).scoring_features()
    return one_hot(feats, spec.ENCODED_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features encoded with the vocabulary fitted on the training features, so both share
    their indicator columns; a value unseen in training gives all zeros."""
    stages = Stages.for_folder(spark, data_dir)
    vocab = category_vocabulary(stages.training_features(), spec.ENCODED_COLUMNS)
    return one_hot(stages.scoring_features(), spec.ENCODED_COLUMNS, vocab)


def consolidated_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring-master row with the encoded scoring features beside it (left join on key),
    published to two new folders under the session's checkpoint folder and read from the first."""
    stages = Stages.for_folder(spark, data_dir)
    encoded = one_hot(stages.scoring_features(), spec.ENCODED_COLUMNS)
    first, second = (work_path(spark, f"consolidated-scoring-{copy}") for copy in ("first", "second"))
    publish(consolidate(stages.present_master(), encoded, spec.KEY), [first, second])
    return spark.read.parquet(first)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's key, label and part: 'train' (about 30% of keys) or 'validation'. Both parts
    and a record of the seed are written to a new folder and read back."""
    feats = Stages.for_folder(spark, data_dir).training_features()
    return write_parts(split_dataset(feats.select(spec.KEY, "label")), work_path(spark, "training-split"))


def write_parts(split: DataFrame, path: str, seed: int = spec.SEED, fraction: float = spec.TRAIN_FRACTION) -> DataFrame:
    """Write the rows of each ``split`` and the seed that made it below the new folder ``path``."""
    spark, parts = split.sparkSession, ("train", "validation")
    for part in parts:
        split.where(F.col("split") == part).write.parquet(f"{path}/{part}")
    spark.createDataFrame([(seed, fraction)], "seed int, train_fraction double").write.parquet(f"{path}/run_record")
    train, validation = (spark.read.schema(split.schema).parquet(f"{path}/{part}") for part in parts)
    return train.union(validation)


def features_beside_master(stages: Stages, label: str) -> DataFrame:
    """Encoded, split training features, each row beside the master row that it was made from. The
    master row travels along, so a repeated key multiplies nothing and no join is needed."""
    view = period_view(with_master(stages.history_master()), spec.HISTORY, with_outcome=True)
    rows = split_dataset(one_hot(training_feature_table(view, label), spec.ENCODED_COLUMNS))
    return rows.select(*[c for c in rows.columns if c != MASTER], f"{MASTER}.*")


def fitted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training part with the earlier-profile master columns beside each row."""
    rows = features_beside_master(Stages.for_folder(spark, data_dir), "growth")
    return rows.where(F.col("split") == "train").drop("split")


def low_growth_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-growth training features encoded on their own vocabularies, with the split part and the
    earlier-profile master columns beside each row."""
    return features_beside_master(Stages.for_folder(spark, data_dir), "low_growth")
