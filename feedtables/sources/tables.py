"""Landed extract tables, one Parquet dataset per API extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = ("purchases", "commission_lists", "participant_lists", "price_details")
SOCIAL_TABLES = ("media_items", "media_details", "account_metrics", "follower_counts", "audience_breakdowns")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
