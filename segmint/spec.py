"""Column layout of the subscriber revenue data and the business constants of the pipeline.

Month numbers live in column names (``<family>_m1`` .. ``<family>_m6``). Months 1-3 are the
history period used for training, months 4-6 the present period used for scoring. Both periods
are mapped onto one feature schema whose period suffixes are ``_p1``, ``_p2``, ``_p3`` (the three
months in order), ``_p3`` alone (attributes of the period's last month) and ``_p`` (attributes of
the whole period). Everything here is data, so training and scoring share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "analytic_id"
EXTRACT_TS = "extract_ts"
TARIFF_KEY = "promotion_id"
MONTHS = (1, 2, 3, 4, 5, 6)

# Monthly families whose three-month average becomes a feature (21 families).
AVERAGED_FAMILIES = (
    "ontop_package_price",
    "vou_payperuse",
    "mou_offnet",
    "no_of_ontop_active",
    "streaming_level",
    "total_volumn_mb_wifi",
    "data_3g_usage_mb",
    "data_4g_usage_mb",
    "total_voice_main_package_rev",
    "total_gprs_main_package_rev",
    "total_voice_ontop_package_rev",
    "total_gprs_ontop_package_rev",
    "total_main_rev_mth",
    "total_ontop_rev_mth",
    "data_traffic_subs_mb",
    "mou_ic_total",
    "mou_og_intl",
    "mou_og_total",
    "num_of_days_data_used",
    "sms_og_total",
    "distinct_out_number",
)

# Monthly families kept per month as features but not averaged.
UNAVERAGED_FAMILIES = ("main_package_price", "ontop_package_flag", "mou_og_roaming")

# Order of the monthly families in the aligned feature schema.
ALIGNED_FAMILIES = (
    "main_package_price",
    "ontop_package_flag",
    "ontop_package_price",
    "vou_payperuse",
    "mou_offnet",
    "no_of_ontop_active",
    "streaming_level",
    "total_volumn_mb_wifi",
    "data_3g_usage_mb",
    "data_4g_usage_mb",
    "total_voice_main_package_rev",
    "total_gprs_main_package_rev",
    "total_voice_ontop_package_rev",
    "total_gprs_ontop_package_rev",
    "total_main_rev_mth",
    "total_ontop_rev_mth",
    "data_traffic_subs_mb",
    "mou_ic_total",
    "mou_og_intl",
    "mou_og_roaming",
    "mou_og_total",
    "num_of_days_data_used",
    "sms_og_total",
    "distinct_out_number",
)

# Monthly package columns that describe the product, not usage; never features.
PACKAGE_FAMILIES = ("main_package_id", "main_package", "main_package_service", "ontop_package_id", "ontop_package")

# Handset and location columns exist for months 1, 3 and 6 only.
HANDSET_MONTHS = (1, 3, 6)
HANDSET_FEATURES = ("hs_support_3g2100_flag", "hs_support_lte_flag", "hs_release_price_baht", "hs_early_adopt")
LOCATION_FEATURES = ("most_region_usage", "most_province_usage")
HANDSET_DETAIL = (
    "hs_brand_name",
    "hs_model",
    "hs_release_date",
    "hs_first_eff_date",
    "most_region_usage_voice",
    "most_region_usage_data",
    "most_province_usage_voice",
    "most_province_usage_data",
)

# Tariff catalogue columns that no job uses; dropped when the catalogue is loaded (29 columns).
TARIFF_UNUSED = (
    "promotion_cd",
    "source_type",
    "operator_name",
    "charge_type",
    "billing_system",
    "promotion_name",
    "promotion_description",
    "promotion_sale_start_data",
    "promotion_sale_end_date",
    "promotion_duration",
    "promotion_duration_type",
    "promotion_price_amount",
    "promotion_discount_start_bill",
    "promotion_discount_end_bill",
    "promotion_price_type_code",
    "promotion_location_yn",
    "promotion_location_area",
    "peak_offpeak_yn",
    "sms_quota_trans",
    "mms_quota_trans",
    "voice_rate_in_pack",
    "data_volume_rate_in_pack",
    "data_minute_rate_in_pack",
    "sms_trans_rate_in_pack",
    "mms_trans_rate_in_pack",
    "mms_pay_per_use",
    "data_volume_pay_per_use",
    "data_minute_pay_per_use",
    "sms_pay_per_use",
)

# The 13 Y/N product flags of the catalogue, in catalogue order.
TARIFF_FLAGS = (
    "bundle_handset_yn",
    "onnet_offnet_yn",
    "bundle_service_yn",
    "voice_yn",
    "data_yn",
    "sms_yn",
    "mms_yn",
    "awifi_yn",
    "swifi_yn",
    "other_app_yn",
    "data_unlimited_yn",
    "data_throttling_yn",
    "charge_by_second_yn",
)

# Tariff attributes attached to a subscriber once per role month (26 attributes).
TARIFF_ROLE_ATTRIBUTES = (
    "promotion_price_discount",
    *TARIFF_FLAGS,
    "voice_charging_type",
    "voice_first_minute_rate",
    "voice_other_minute_rate",
    "data_throttling_speed_kbps",
    "data_speed_mb",
    "data_network",
    "voice_quota_minute",
    "data_quota_volume_mb",
    "data_quota_minute",
    "voice_pay_per_use",
    "call_inpack_hours",
    "promotion_type",
)
TARIFF_ROLE_MONTHS = (3, 6)

# Rate columns removed from the enriched table after the lookup.
TARIFF_UNUSED_AFTER_JOIN = ("voice_first_minute_rate", "voice_other_minute_rate", "data_speed_mb", "data_quota_minute")

# Value that stands for an unlimited data quota.
UNLIMITED_QUOTA = "999999"

# Tariff attributes of the period's last month that become features (19 attributes).
TARIFF_FEATURES = (
    *TARIFF_FLAGS[:12],
    "data_throttling_speed_kbps",
    "data_network",
    "charge_by_second_yn",
    "voice_quota_minute",
    "data_quota_volume_mb",
    "voice_pay_per_use",
    "call_inpack_hours",
)

PROFILE_COLUMNS = ("foreigner_flag", "mobile_region", "service_month", "urbanflag", "billing_region")

# Defaults applied where a value is missing, per pipeline step.
SUBSCRIBER_DEFAULTS = {"mobile_segment": "NA", **{f"distinct_out_number_m{m}": 0 for m in MONTHS}}
SUBSCRIBER_MEAN_FILLED = ("hs_release_price_baht_m3", "hs_release_price_baht_m6")
TARIFF_TEXT_DEFAULT = "NA"
TARIFF_TEXT_FILLED = (
    *TARIFF_FLAGS,
    "voice_charging_type",
    "data_network",
    "voice_quota_minute",
    "data_quota_volume_mb",
    "voice_pay_per_use",
)
TARIFF_ZERO_FILLED = ("data_throttling_speed_kbps", "call_inpack_hours")
PROFILE_DEFAULTS = {
    "foreigner_flag": "N",
    "mobile_region": "NA",
    "urbanflag": "Y",
    "billing_region": "NA",
    "service_month": 12,
}

# Replacements for the text token NA (and for null) in last-month features.
TOKEN = "NA"
TOKEN_REPLACEMENTS = {
    "hs_early_adopt_p3": 0.0,
    "voice_pay_per_use_p3": 1.5,
    "data_quota_volume_mb_p3": -1.0,
    "voice_quota_minute_p3": -1.0,
}
YES_NO_FEATURES = ("foreigner_flag_p", "urbanflag_p")

# The 20 categorical features that are one-hot encoded, in encoding order.
ENCODED_COLUMNS = (
    "mobile_segment_p",
    "gender_p",
    "most_region_usage_p3",
    "most_province_usage_p3",
    *(f"{flag}_p3" for flag in TARIFF_FLAGS[:12]),
    "data_network_p3",
    "charge_by_second_yn_p3",
    "mobile_region_p",
    "billing_region_p",
)

# Labels: growth of 20% or more, and the second label of growth at most 15%.
GROWTH_THRESHOLD = 20.0
LOW_GROWTH_THRESHOLD = 15.0
ABNORMAL_FLAG = "mainpack_abnormal_flag"
OUTCOME = "percent_change"

# Features left out of the model: text-derived quotas and the identifiers.
MODEL_EXCLUDED = ("analytic_id", "label", "voice_pay_per_use_p3", "voice_quota_minute_p3")

# Sampling, tree and rule defaults.
SEED = 123
TRAIN_FRACTION = 0.3
MAX_LEAVES = 80
MAX_DEPTH = 14
MIN_RULE_PROBABILITY = 0.60


@dataclass(frozen=True)
class Period:
    """One side of the time split: the three months and the suffix of period-wide columns."""

    name: str
    months: tuple[int, int, int]
    side: str  # "before" or "after"

    @property
    def last(self) -> int:
        return self.months[-1]


HISTORY = Period("history", (1, 2, 3), "before")
PRESENT = Period("present", (4, 5, 6), "after")


def monthly(family: str, months=MONTHS) -> list[str]:
    return [f"{family}_m{m}" for m in months]


def aligned_feature_columns() -> list[str]:
    """The 108 aligned columns shared by training and scoring, in schema order."""
    cols = [KEY, "mobile_segment_p", "avg_arpu_p", "gender_p", "age_p"]
    cols += [f"{c}_p3" for c in LOCATION_FEATURES]
    cols += [f"{c}_p3" for c in HANDSET_FEATURES]
    cols += ["no_of_device_p"]
    cols += [f"{fam}_p{i}" for fam in ALIGNED_FAMILIES for i in (1, 2, 3)]
    cols += [f"{c}_p3" for c in TARIFF_FEATURES]
    cols += [f"{c}_p" for c in PROFILE_COLUMNS]
    return cols


def average_columns() -> list[str]:
    return [f"avg_{fam}_p" for fam in AVERAGED_FAMILIES]
