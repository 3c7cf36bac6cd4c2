"""Physical plans: no Python evaluation on data paths, scans read only what a job needs, and the
tariff lookups never shuffle subscriber rows."""

from __future__ import annotations

import re

import pytest

from segmint.plans import preprocess, quality, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.growth_by_segment_region,
        reports.top_growers_by_segment,
        reports.revenue_quantiles_by_segment,
        quality.subscriber_key_conflicts,
        preprocess.training_features,
        preprocess.training_dataset,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    text = reports.package_migration(spark, small_dir)._jdf.queryExecution().simpleString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    fields = {f.split("#")[0] for s in scans for f in s.split(",")}
    assert fields == {"analytic_id", "extract_ts", "main_package_id_m3", "main_package_id_m6", "avg_arpu_before", "avg_arpu_after"}


def test_tariff_lookups_are_broadcast(spark, small_dir):
    text = plan_text(preprocess.enrich_tariffs_raw(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 2
