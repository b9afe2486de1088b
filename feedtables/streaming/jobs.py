"""The streaming jobs: each reads a landing folder of extract files as a stream and keeps its table current.

Every ``start_*`` function returns the running query; ``*_result`` functions read the table (or the aggregate over it)
as it stands after the last micro-batch. The table rules are the batch ones (``plans.sales``, ``plans.ads``,
``plans.social``); the streams keep records and type them when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedtables.plans import ads, sales, social
from feedtables.streaming.upsert import keep_newest, keep_newest_values, read_newest, read_newest_values


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream (new files only, each read once)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# --- sales history -----------------------------------------------------------------------------------

HISTORY_KEYS = ["transaction", "rejected"]


def start_sales_history(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the newest extract of each transaction. Extracts without a transaction are each kept under a key of
    their own, apart from the history."""
    rows = sales.with_transaction(file_stream(spark, landing, schema, max_files))
    rejected = F.when(F.col("transaction").isNull(), F.xxhash64(*schema.names))
    return keep_newest(rows.withColumn("rejected", rejected), HISTORY_KEYS, sales.ORDER, table, checkpoint, trigger)


def sales_history_result(spark: SparkSession, table: str) -> DataFrame:
    newest = read_newest(spark, table, HISTORY_KEYS, sales.ORDER).filter(F.col("transaction").isNotNull())
    return sales.history_rows(newest).select(*sales.HISTORY_COLUMNS)


def rejected_sales(spark: SparkSession, table: str) -> DataFrame:
    """The different extracts without a transaction that a history stream has met."""
    return read_newest(spark, table, HISTORY_KEYS, sales.ORDER).filter(F.col("transaction").isNull()).drop(*HISTORY_KEYS)


# --- sales status counts -----------------------------------------------------------------------------

def start_sales_status(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                       max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    rows = (sales.with_transaction(file_stream(spark, landing, schema, max_files))
            .filter(F.col("transaction").isNotNull()).select("transaction", *sales.ORDER))
    return keep_newest(rows, ["transaction"], sales.ORDER, table, checkpoint, trigger)


def sales_status_counts_result(spark: SparkSession, table: str) -> DataFrame:
    return (read_newest(spark, table, ["transaction"], sales.ORDER).groupBy(F.col("request_status").alias("purchase_status"))
            .agg(F.count(F.lit(1)).alias("sales")))


# --- ads -----------------------------------------------------------------------------------------------

def start_ad_performance(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    rows = ads.ad_performance_rows(file_stream(spark, landing, schema, max_files))
    return keep_newest(rows, ["unique_identifier"], ["fetched_at"], table, checkpoint, trigger)


def ad_performance_result(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, ["unique_identifier"], ["fetched_at"]).select(*ads.PERFORMANCE_COLUMNS)


def start_ad_spend(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                   max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    raw = file_stream(spark, landing, schema, max_files)
    rows = raw.select("ad_id", "date_start", "fetched_at", "campaign_id",
                      F.col("spend").try_cast("decimal(18,4)").alias("spend"),
                      ads.action_count("actions", "lead").alias("leads"))
    return keep_newest(rows, ["ad_id", "date_start"], ["fetched_at"], table, checkpoint, trigger)


def ad_spend_running_totals_result(spark: SparkSession, table: str) -> DataFrame:
    return (read_newest(spark, table, ["ad_id", "date_start"], ["fetched_at"]).groupBy("campaign_id")
            .agg(F.sum("spend").alias("spend"), F.sum("leads").alias("leads"),
                 F.count(F.lit(1)).alias("ad_days")))


# --- social account ------------------------------------------------------------------------------------

ACCOUNT_VALUES = [*social.ACCOUNT_METRICS, "followers_count"]


def start_social_account(spark: SparkSession, metrics_landing: str, metrics_schema: StructType,
                         followers_landing: str, followers_schema: StructType, table: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    metric_rows = social.account_metric_rows(file_stream(spark, metrics_landing, metrics_schema, max_files))
    follower_rows = social.follower_rows(file_stream(spark, followers_landing, followers_schema, max_files))
    rows = metric_rows.unionByName(follower_rows, allowMissingColumns=True)
    staged = rows.select("account_id", "date", *ACCOUNT_VALUES,
                         *[F.when(F.col(c).isNotNull(), F.col("fetched_at")).alias(f"{c}__at") for c in ACCOUNT_VALUES])
    return keep_newest_values(staged, ["account_id", "date"], ACCOUNT_VALUES, table, checkpoint, trigger)


def social_account_result(spark: SparkSession, table: str) -> DataFrame:
    return read_newest_values(spark, table, ["account_id", "date"], ACCOUNT_VALUES).select(*social.ACCOUNT_COLUMNS)


# --- social content ------------------------------------------------------------------------------------

CONTENT_KEYS = ["account_id", "unique_identifier", "media_id"]


def start_social_content(spark: SparkSession, items_landing: str, items_schema: StructType,
                         details_landing: str, details_schema: StructType, table: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """One query over listings and metric answers: the newest listing of each item, and the newest usable answer of
    each media (which has no account). They meet when the table is read, so metrics may land after their listing."""
    items = file_stream(spark, items_landing, items_schema, max_files).withColumn(
        "unique_identifier", social.C.composite_key("timestamp", "id"))
    answers = social.detail_metrics(file_stream(spark, details_landing, details_schema, max_files))
    return keep_newest(items.unionByName(answers, allowMissingColumns=True), CONTENT_KEYS, ["fetched_at"], table, checkpoint, trigger)


def social_content_result(spark: SparkSession, table: str) -> DataFrame:
    newest = read_newest(spark, table, CONTENT_KEYS, ["fetched_at"])
    listings = newest.filter(F.col("media_id").isNull()).drop("media_id", *social.MEDIA_METRICS)
    metrics = newest.filter(F.col("media_id").isNotNull()).select("media_id", "fetched_at", *social.MEDIA_METRICS)
    return social.content_table(listings, metrics).select(*social.CONTENT_COLUMNS)
