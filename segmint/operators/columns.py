"""Projections: dropping columns, aligning monthly column families onto period features, averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec


def period_sources(period: spec.Period) -> dict[str, str]:
    """Source column of each aligned feature column of one period, in schema order.

    ``_p1``..``_p3`` are the period's three months in order; ``_p3`` alone is the period's last
    month (handset, location and the tariff of that month); ``_p`` columns describe the period as
    a whole (revenue average, device count) or the subscriber (segment, gender, age, profile).
    """
    last = period.last
    src: dict[str, str] = {
        spec.KEY: spec.KEY,
        "mobile_segment_p": "mobile_segment",
        "avg_arpu_p": f"avg_arpu_{period.side}",
        "gender_p": "ma_gender",
        "age_p": "ma_age",
    }
    for c in spec.LOCATION_FEATURES:
        src[f"{c}_p3"] = f"{c}_m{last}"
    for c in spec.HANDSET_FEATURES:
        src[f"{c}_p3"] = f"{c}_m{last}"
    src["no_of_device_p"] = f"no_of_device_{period.side}"
    for fam in spec.ALIGNED_FAMILIES:
        for i, m in enumerate(period.months, start=1):
            src[f"{fam}_p{i}"] = f"{fam}_m{m}"
    for c in spec.TARIFF_FEATURES:
        src[f"{c}_p3"] = f"{c}_m{last}"
    for c in spec.PROFILE_COLUMNS:
        src[f"{c}_p"] = c
    assert list(src) == spec.aligned_feature_columns()
    return src


def align_periods(df: DataFrame, period: spec.Period, extra: Sequence[str] = ()) -> DataFrame:
    """One ``select`` mapping the period's monthly columns onto the shared feature schema."""
    src = period_sources(period)
    return df.select(*[F.col(source).alias(name) for name, source in src.items()], *extra)


def period_averages(df: DataFrame, families: Sequence[str] = spec.AVERAGED_FAMILIES) -> DataFrame:
    """Add ``avg_<family>_p`` = (p1 + p2 + p3) / 3 in double arithmetic; null if any month is null."""
    return df.withColumns(
        {
            f"avg_{fam}_p": (
                F.col(f"{fam}_p1").cast("double") + F.col(f"{fam}_p2").cast("double") + F.col(f"{fam}_p3").cast("double")
            )
            / 3.0
            for fam in families
        }
    )
