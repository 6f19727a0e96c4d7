"""Plans preconfigured with the settings of the published study (July to November 2025)."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtone.plans import dashboard, loading

PERIOD_END = datetime(2025, 12, 1, tzinfo=UTC)
FEATURED_CATEGORY = "teardowns"


def ingest_at_period_end(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run ``ingest_documents`` with the run time fixed at ``PERIOD_END`` for reproducibility."""
    return loading.ingest_documents(spark, data_dir, state_dir, PERIOD_END)


def featured_snapshot(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run ``dashboard_snapshot`` for the featured category."""
    return dashboard.dashboard_snapshot(spark, data_dir, state_dir, FEATURED_CATEGORY)


def featured_criticism(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run ``filtered_comments`` for negative comments in the featured category."""
    return dashboard.filtered_comments(
        spark, data_dir, state_dir, FEATURED_CATEGORY, "negative"
    )
