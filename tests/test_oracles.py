"""Each query that has a plain-SQL statement of its result equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from segmint.plans import audits, preprocess, quality, reports, runs
from segmint.streaming import jobs as streams
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    (reports.growth_by_segment_region, reports.GROWTH_BY_SEGMENT_REGION_SQL),
    (reports.arpu_growth_by_package, reports.ARPU_GROWTH_BY_PACKAGE_SQL),
    (reports.package_migration, reports.PACKAGE_MIGRATION_SQL),
    (reports.monthly_revenue_by_segment, reports.MONTHLY_REVENUE_BY_SEGMENT_SQL),
    (reports.monthly_usage_long, reports.MONTHLY_USAGE_LONG_SQL),
    (reports.region_change_matrix, reports.REGION_CHANGE_MATRIX_SQL),
    (reports.top_growers_by_segment, reports.TOP_GROWERS_BY_SEGMENT_SQL),
    (reports.revenue_quantiles_by_segment, reports.REVENUE_QUANTILES_BY_SEGMENT_SQL),
    (reports.growth_histogram, reports.GROWTH_HISTOGRAM_SQL),
    (reports.handset_change_by_brand, reports.HANDSET_CHANGE_BY_BRAND_SQL),
    (reports.ontop_uptake_by_segment, reports.ONTOP_UPTAKE_BY_SEGMENT_SQL),
    (reports.abnormal_by_package, reports.ABNORMAL_BY_PACKAGE_SQL),
    (reports.network_mix_by_segment, reports.NETWORK_MIX_BY_SEGMENT_SQL),
    (quality.subscriber_key_conflicts, quality.SUBSCRIBER_KEY_CONFLICTS_SQL),
    (quality.tariff_key_conflicts, quality.TARIFF_KEY_CONFLICTS_SQL),
    (quality.profile_key_conflicts, quality.PROFILE_KEY_CONFLICTS_SQL),
    (quality.key_coverage, quality.KEY_COVERAGE_SQL),
    (quality.unknown_packages, quality.UNKNOWN_PACKAGES_SQL),
    (quality.null_fractions, quality.NULL_FRACTIONS_SQL),
    (preprocess.column_means_job, preprocess.COLUMN_MEANS_SQL),
    (preprocess.tariff_features, preprocess.TARIFF_FEATURES_SQL),
    (preprocess.discount_preview, preprocess.DISCOUNT_PREVIEW_SQL),
    (preprocess.class_counts, preprocess.CLASS_COUNTS_SQL),
    (preprocess.category_vocabulary_job, preprocess.CATEGORY_VOCABULARY_SQL),
    (streams.stream_package_revenue, streams.STREAM_PACKAGE_REVENUE_SQL),
    (streams.stream_growth_counts, streams.STREAM_GROWTH_COUNTS_SQL),
    (streams.stream_subscriber_snapshot, streams.STREAM_SUBSCRIBER_SNAPSHOT_SQL),
    (reports.latest_subscriber_snapshot, reports.LATEST_SUBSCRIBER_SNAPSHOT_SQL),
    (runs.ingest_subscriber_base, runs.INGEST_SUBSCRIBER_BASE_SQL),
    (preprocess.clean_subscribers, preprocess.CLEAN_SUBSCRIBERS_SQL),
    (preprocess.enrich_tariffs_raw, preprocess.ENRICH_TARIFFS_RAW_SQL),
    (preprocess.enrich_tariffs, preprocess.ENRICH_TARIFFS_SQL),
    (preprocess.history_master, preprocess.HISTORY_MASTER_SQL),
    (preprocess.present_master, preprocess.PRESENT_MASTER_SQL),
    (preprocess.training_columns, preprocess.TRAINING_COLUMNS_SQL),
    (preprocess.scoring_columns, preprocess.SCORING_COLUMNS_SQL),
    (preprocess.training_features, preprocess.TRAINING_FEATURES_SQL),
    (preprocess.low_growth_features, preprocess.LOW_GROWTH_FEATURES_SQL),
    (preprocess.scoring_features, preprocess.SCORING_FEATURES_SQL),
    (audits.feature_drift, audits.FEATURE_DRIFT_SQL),
    (audits.label_audit, audits.LABEL_AUDIT_SQL),
    (audits.package_move_effect, audits.PACKAGE_MOVE_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_plain_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck_views(data_dir).execute(sql).df()
    assert_same_rows(spark_rows(job(spark, data_dir)), expected)
