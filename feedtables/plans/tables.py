"""Keyed and fully refreshed tables kept as Parquet folders under the shared folder.

A publish never writes over the folder it reads: the merged table goes to a fresh run folder, and the
caller passes the previous folder as the target of the next run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtables.operators.merge import full_refresh, replace_groups, upsert, upsert_keep_non_null
from feedtables.session import run_dir


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def publish_keyed(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str],
                  target_path: str | None = None, quarantine: DataFrame | None = None,
                  keep_non_null: bool = False) -> DataFrame:
    """Upsert ``batch`` (one row per key) into the table stored at ``target_path`` (empty when None), write
    the result to a fresh folder, write quarantined rows beside it, and return the written table."""
    target = spark.read.parquet(target_path) if target_path else _empty_like(spark, batch)
    if keep_non_null:
        merged = upsert_keep_non_null(target, batch, keys, order_by=list(keys))
    else:
        merged = upsert(target, batch, keys)
    out = run_dir(spark, f"tables/{name}")
    merged.write.parquet(f"{out}/table")
    if quarantine is not None:
        quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


def publish_groups(spark: SparkSession, name: str, rows: DataFrame, groups: DataFrame, keys: Sequence[str],
                   target_path: str | None = None) -> DataFrame:
    """Replace the rows of the groups named in ``groups`` in the table stored at ``target_path`` (empty when None),
    write the result to a fresh folder and return the written table."""
    merged = replace_groups(spark.read.parquet(target_path), rows, groups, keys) if target_path else rows
    out = run_dir(spark, f"tables/{name}")
    merged.write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def publish_full_refresh(spark: SparkSession, name: str, batch: DataFrame) -> DataFrame:
    """Replace the table's content with ``batch``; an empty batch leaves an empty table."""
    out = run_dir(spark, f"tables/{name}")
    full_refresh(batch).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")
