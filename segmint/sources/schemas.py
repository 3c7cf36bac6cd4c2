"""Declared schemas of the five input tables, generated from the column layout in ``segmint.spec``."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from segmint import spec

D, I, L, S = DoubleType(), IntegerType(), LongType(), StringType()

# Type of each monthly family of the base export, in the order the export writes them per month.
_BASE_MONTHLY: tuple[tuple[str, DataType], ...] = (
    ("ontop_package_price", D),
    ("vou_payperuse", D),
    ("mou_offnet", D),
    ("no_of_ontop_active", I),
    ("streaming_level", I),
    ("total_volumn_mb_wifi", D),
    ("data_3g_usage_mb", D),
    ("data_4g_usage_mb", D),
    ("total_voice_main_package_rev", D),
    ("total_gprs_main_package_rev", D),
    ("total_voice_ontop_package_rev", D),
    ("total_gprs_ontop_package_rev", D),
    ("total_main_rev_mth", D),
    ("total_ontop_rev_mth", D),
    ("data_traffic_subs_mb", D),
    ("mou_ic_total", D),
    ("mou_og_intl", D),
    ("mou_og_total", D),
    ("num_of_days_data_used", I),
    ("sms_og_total", I),
    ("main_package_price", D),
    ("ontop_package_flag", I),
    ("mou_og_roaming", D),
    ("main_package_id", L),
    ("main_package", S),
    ("main_package_service", S),
    ("ontop_package_id", L),
    ("ontop_package", S),
)

_EXT_HANDSET: tuple[tuple[str, DataType], ...] = (
    ("hs_support_3g2100_flag", I),
    ("hs_support_lte_flag", I),
    ("hs_release_price_baht", D),
    ("hs_early_adopt", S),
    ("most_region_usage", S),
    ("most_province_usage", S),
    ("hs_brand_name", S),
    ("hs_model", S),
    ("hs_release_date", S),
    ("hs_first_eff_date", S),
    ("most_region_usage_voice", S),
    ("most_province_usage_voice", S),
    ("most_region_usage_data", S),
    ("most_province_usage_data", S),
)


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def subscriber_base() -> StructType:
    fields: list[tuple[str, DataType]] = [
        (spec.KEY, L),
        ("sub_id", L),
        (spec.EXTRACT_TS, TimestampNTZType()),
        ("mobile_segment", S),
        ("ma_gender", S),
        ("ma_age", S),
        ("register_date", S),
        ("multisim_user_flag_before", S),
    ]
    for m in spec.MONTHS:
        fields += [(f"{name}_m{m}", t) for name, t in _BASE_MONTHLY]
    fields += [
        ("avg_arpu_before", D),
        ("avg_arpu_after", D),
        ("percent_change", D),
        ("bill_discount_before", D),
        ("bill_discount_after", D),
        ("no_of_device_before", I),
        ("no_of_device_after", I),
        (spec.ABNORMAL_FLAG, I),
    ]
    return _struct(fields)


def subscriber_ext() -> StructType:
    fields: list[tuple[str, DataType]] = [(spec.KEY, L), (spec.EXTRACT_TS, TimestampNTZType())]
    fields += [(f"distinct_out_number_m{m}", I) for m in spec.MONTHS]
    for m in spec.HANDSET_MONTHS:
        fields += [(f"{name}_m{m}", t) for name, t in _EXT_HANDSET]
    return _struct(fields)


def tariff() -> StructType:
    fields: list[tuple[str, DataType]] = [(spec.TARIFF_KEY, L)]
    text_unused = {
        "promotion_duration": I,
        "promotion_price_amount": D,
        "promotion_discount_start_bill": I,
        "promotion_discount_end_bill": I,
        "sms_quota_trans": I,
        "mms_quota_trans": I,
    }
    for name in spec.TARIFF_UNUSED:
        if name in text_unused:
            t = text_unused[name]
        elif name.endswith("_in_pack") or name.endswith("_pay_per_use"):
            t = D
        else:
            t = S
        fields.append((name, t))
    fields += [(f, S) for f in spec.TARIFF_FLAGS]
    fields += [
        ("data_network", S),
        ("voice_charging_type", S),
        ("promotion_type", S),
        ("data_quota_volume_mb", S),
        ("voice_quota_minute", S),
        ("voice_pay_per_use", S),
        ("promotion_price_discount", D),
        ("data_throttling_speed_kbps", D),
        ("call_inpack_start_hour", I),
        ("call_inpack_end_hour", I),
        ("voice_first_minute_rate", D),
        ("voice_other_minute_rate", D),
        ("data_speed_mb", D),
        ("data_quota_minute", I),
    ]
    return _struct(fields)


def profile() -> StructType:
    return _struct(
        [
            (spec.KEY, L),
            ("foreigner_flag", S),
            ("mobile_region", S),
            ("service_month", I),
            ("urbanflag", S),
            ("billing_region", S),
        ]
    )


DECLARED = {
    "subscriber_base": subscriber_base,
    "subscriber_ext": subscriber_ext,
    "tariff": tariff,
    "profile_before": profile,
    "profile_after": profile,
}
