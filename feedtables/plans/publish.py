"""Publishing one run's tables to a relational database in one transaction.

``publish_loads`` lists the loads of a run: keyed upserts, an upsert that keeps stored values over NULLs,
and full refreshes. ``publish_plan`` stages each load (a parallel write) and returns, per target table, the
staged row count and the set-based statements that ``operators.sinks.jdbc_publish`` runs on one connection
in one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.operators.sinks import Load, load_statements
from feedtables.plans import ads, landing, sales, sales_reports, social
from feedtables.session import run_dir, use_utc
from feedtables.sources.tables import read_table


def publish_loads(spark: SparkSession, base_dir: str, year: int = 2026) -> list[Load]:
    """Every table of the three feeds as a run leaves it: seven of sales and ads, four of the social accounts.
    The newest sales extracts are chosen and stored once, for the five tables made of them."""
    def r(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    path = f"{run_dir(spark, 'publish')}/newest"
    sales.newest_extracts(*[r(name) for name in sales.EXTRACTS]).write.parquet(path)
    purchases, participants, commissions, prices = (sales.extracts_of(spark.read.parquet(path), name) for name in sales.EXTRACTS)
    return [
        Load("sales_history", sales.history_rows(purchases).select(*sales.HISTORY_COLUMNS), ["purchase_transaction"]),
        Load("sales_summary", sales.sales_summary(r("purchases"), year), mode="full_refresh"),
        Load("sales_commissions", sales_reports.commissions_wide(commissions, with_status=True), ["transaction"]),
        Load("sales_participants", sales_reports.participants_wide(participants, with_status=True), ["transaction"]),
        Load("sales_price_details", sales.price_table(prices, commissions),
             ["transaction", "product_id", "product_name"]),
        Load("sales_report", sales.report_table(purchases, participants, commissions, prices, r("country_codes")), ["transaction"]),
        Load("ad_performance", ads.ad_performance(r("ad_insights")), ["unique_identifier"]),
        Load("social_content", social.social_content(r("media_items"), r("media_details")),
             ["account_id", "unique_identifier"]),
        Load("social_account", social.social_account(r("account_metrics"), r("follower_counts")),
             ["account_id", "date"], mode="keep_non_null"),
        Load("social_demographics", social.social_demographics(r("audience_breakdowns")), ["account_id", "unique_identifier"]),
        Load("calendar", landing.calendar(r("account_metrics")), mode="full_refresh"),
    ]


def publish_plan(spark: SparkSession, loads: list[Load], staging_root: str, run_id: str) -> DataFrame:
    """Stage every load under ``staging_root`` and describe how each is applied."""
    parts = []
    for load in loads:
        path = f"{staging_root}/{load.table}"
        load.rows.write.parquet(path)
        staged = spark.read.parquet(path)
        stmts = load_statements(load, f"stage_{load.table}_{run_id}")
        parts.append(staged.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(load.table).alias("table_name"), F.lit(load.mode).alias("mode"),
            F.array(*[F.lit(k) for k in load.keys]).cast("array<string>").alias("keys"), "rows",
            F.array(*[F.lit(s) for s in stmts]).alias("statements")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage all loads of one run and return the publish plan (the database step needs a live connection,
    see ``operators.sinks.jdbc_publish``)."""
    use_utc(spark)
    root = run_dir(spark, "publish")
    return publish_plan(spark, publish_loads(spark, base_dir), f"{root}/staging", "run")
