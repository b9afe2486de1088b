"""Media metric answers as rows: unwrap each answer's data list (rejecting bad pages) or flatten any answer
to leaf paths without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.operators.nested import flatten_paths
from feedtables.plans.social import parse_detail
from feedtables.session import run_dir, use_utc
from feedtables.sources.tables import read_table


def unwrap_pages(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects). A good page is a JSON object holding a ``data`` array; it gives one row per element
    with its 1-based position. Every other answer goes to the rejects with a reason."""
    body = F.col("body")
    staged = details.select("media_id", "fetched_at", "error", body.alias("body"),
                            F.ltrim(body).startswith("{").alias("is_object"), parse_detail(body).alias("data"))
    reason = (F.when(F.col("error").isNotNull(), F.lit("request failed"))
              .when(F.col("body").isNull(), F.lit("empty body"))
              .when(~F.col("is_object"), F.lit("not a JSON object"))
              .when(F.col("data").isNull(), F.lit("no data array")))
    staged = staged.withColumn("reason", reason)
    rejects = staged.filter(F.col("reason").isNotNull()).select("media_id", "fetched_at", "reason")
    good = staged.filter(F.col("reason").isNull())
    rows = good.select("media_id", "fetched_at", F.posexplode("data").alias("pos", "e")).select(
        "media_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), F.col("e.name").alias("name"),
        F.col("e.period").alias("period"), F.get("e.values", 0)["value"].alias("value"))
    return rows, rejects


def unwrap_detail_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unwrap every answer; write the rejects table to a fresh run folder and return the rows."""
    use_utc(spark)
    rows, rejects = unwrap_pages(read_table(spark, base_dir, "media_details"))
    rejects.write.parquet(f"{run_dir(spark, 'media_detail_rejects')}/rejects")
    return rows


def flatten_detail_paths(details: DataFrame) -> DataFrame:
    return flatten_paths(details, ["media_id", "fetched_at"], "body")


def flatten_detail_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_detail_paths(read_table(spark, base_dir, "media_details"))
