"""Streaming jobs over the subscriber table of a data folder, each with its own checkpoint and sink
under the session's checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segmint.session import work_path
from segmint.sources import table_path
from segmint.streaming.deliveries import growth_counts_stream, package_revenue_stream, snapshot_stream


def subscriber_deliveries(data_dir: str) -> str:
    """Stream source for the subscriber table: a glob, so a table stored as one file is accepted."""
    return table_path(data_dir, "subscriber_base") + "*"


def stream_package_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-6 revenue per main package, kept current while deliveries stream in."""
    work = work_path(spark, "stream_package_revenue")
    return package_revenue_stream(
        spark, subscriber_deliveries(data_dir), os.path.join(work, "checkpoint"), os.path.join(work, "output")
    )


def stream_growth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct subscribers and growers per segment over streamed deliveries."""
    work = work_path(spark, "stream_growth_counts")
    return growth_counts_stream(
        spark, subscriber_deliveries(data_dir), os.path.join(work, "checkpoint"), os.path.join(work, "output")
    )


def stream_subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per subscriber, maintained while delivery files stream in."""
    work = work_path(spark, "stream_subscriber_snapshot")
    return snapshot_stream(
        spark, subscriber_deliveries(data_dir), os.path.join(work, "checkpoint"), os.path.join(work, "output")
    )


STREAM_PACKAGE_REVENUE_SQL = """
WITH latest AS (
    SELECT * FROM subscriber_base
    QUALIFY row_number() OVER (PARTITION BY analytic_id ORDER BY extract_ts DESC) = 1
)
SELECT main_package_id_m6, count(*) AS subscribers,
       CASE WHEN count(total_main_rev_mth_m6) + count(total_ontop_rev_mth_m6) = 0 THEN NULL
            ELSE coalesce(sum(total_main_rev_mth_m6), 0) + coalesce(sum(total_ontop_rev_mth_m6), 0) END AS revenue_m6
FROM latest GROUP BY main_package_id_m6
"""

STREAM_GROWTH_COUNTS_SQL = """
SELECT segment, count(DISTINCT analytic_id) AS subscribers,
       count(DISTINCT analytic_id) FILTER (WHERE percent_change >= 20 AND NOT isnan(percent_change)) AS growers
FROM (
    SELECT coalesce(nullif(regexp_replace(mobile_segment, '^\\s+|\\s+$', '', 'g'), ''), 'NA') AS segment,
           analytic_id, percent_change
    FROM subscriber_base
) GROUP BY segment
"""

STREAM_SUBSCRIBER_SNAPSHOT_SQL = """
SELECT * FROM subscriber_base
QUALIFY row_number() OVER (PARTITION BY analytic_id ORDER BY extract_ts DESC) = 1
"""
