"""Landings: the extracts as headed UTF-8 CSV datasets in a fresh run folder, read back to prove the round
trip. Earlier runs stay readable in their own folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.operators.latest import latest_per_key, newest_by_transaction
from feedtables.operators.nested import flatten_wide
from feedtables.operators.relational import join_chain
from feedtables.operators.sinks import csv_snapshot
from feedtables.plans import sales, sales_reports, social
from feedtables.session import run_dir, use_utc
from feedtables.sources.files import csv_scan
from feedtables.sources.tables import read_table

ACTION_SLOTS = 10
CONTENT_METRIC_SLOTS = 7


def landing_manifest(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per landed dataset: its name, column count and row count, read back from the CSV."""
    parts = []
    for name, path in paths.items():
        back = csv_scan(spark, path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(len(back.columns)).alias("columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- ads -----------------------------------------------------------------------------------------------

def ads_landing(insights: DataFrame) -> DataFrame:
    """Insight rows with action lists in numbered slots and the composite identifier, sorted by start and
    stop date, campaign, ad set and ad name."""
    keyed = insights.withColumn("unique_identifier", C.composite_key(
        "campaign_name", "adset_name", "ad_name", "date_start", "date_stop"))
    lists = ["actions", "cost_per_action_type", "purchase_roas", "video_play_curve_actions"]
    flat = flatten_wide(keyed, [c for c in keyed.columns if c != "unique_identifier"],
                        caps={c: ACTION_SLOTS for c in lists}, keep=["unique_identifier"])
    return flat.orderBy("date_start", "date_stop", "campaign_name", "adset_name", "ad_name", "unique_identifier",
                        "fetched_at")


def ads_landing_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the ad insights and return them as read back from the CSV."""
    use_utc(spark)
    path = csv_snapshot(ads_landing(read_table(spark, base_dir, "ad_insights")), f"{run_dir(spark, 'landing/ads')}/insights")
    return csv_scan(spark, path)


# --- sales ---------------------------------------------------------------------------------------------

def sales_landing(purchases: DataFrame, commission_lists: DataFrame, participant_lists: DataFrame,
                  price_details: DataFrame) -> dict[str, DataFrame]:
    """The four flat sales datasets, each the newest extract per transaction with the status of the
    request that returned it as ``purchase_status``: history (30 columns), participants (``users``, 204),
    commissions (65) and price details (15). The commissions have ten numbered slots; ``commission_lines`` has
    every commission as a row, those past the tenth included."""
    cur = sales.current_sales(purchases).drop("transaction", "fetched_at")
    history = flatten_wide(cur.withColumnRenamed("request_status", "purchase_status_request"),
                           ["purchase", "buyer", "producer", "product"], keep=["purchase_status_request"])
    history = history.withColumn("purchase_status", F.col("purchase_status_request")).drop("purchase_status_request")
    commissions = sales_reports.sales_commissions_flat(commission_lists, with_status=True)
    users = sales_reports.sales_participants_flat(participant_lists, with_status=True)
    prices = flatten_wide(newest_by_transaction(price_details).drop("fetched_at"),
                          ["product", "real_conversion_rate", "coupon", "base", "total", "fee", "vat"],
                          keep=["transaction", "request_status"])
    prices = prices.select(*[c for c in prices.columns if c != "request_status"],
                           F.col("request_status").alias("purchase_status"))
    return {"history": history, "users": users, "commissions": commissions, "price_details": prices,
            "commission_lines": sales_reports.sales_commission_lines(commission_lists)}


def sales_landing_derived(landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The two datasets derived from the landed ones (as read back, all text): the summary per status and
    price currency, and the inner join of history with participants, commissions and price details on
    the transaction. The join keeps every column of every dataset (314 in all), the right-hand
    ``transaction`` keys included; a name already taken is suffixed ``_<DATASET>_DUPLICATE``. Built from
    the landing, so no extract table is aggregated twice."""
    history = landed["history"]
    summary = (history.groupBy(F.col("purchase_status"),
                               F.col("purchase_price_currency_code").alias("total_value_currency_code"))
               .agg(F.sum(F.col("purchase_price_value").cast("decimal(18,4)")).alias("total_value_value"),
                    F.count(F.lit(1)).alias("total_items")))
    joined = join_chain(history, {name: landed[name] for name in ("users", "commissions", "price_details")},
                        "purchase_transaction", right_key="transaction")
    return {"summary": summary, "joined": joined}


def sales_landing_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the sales extracts, their summary and their join as gzipped CSV: most fields of the numbered slots are empty, and
    the join repeats every other dataset."""
    use_utc(spark)
    names = ("purchases", "commission_lists", "participant_lists", "price_details")
    datasets = sales_landing(*[read_table(spark, base_dir, n) for n in names])
    root = run_dir(spark, "landing/sales")
    paths = {name: csv_snapshot(df, f"{root}/{name}", "gzip") for name, df in datasets.items()}
    derived = sales_landing_derived({name: csv_scan(spark, path) for name, path in paths.items()})
    paths.update({name: csv_snapshot(df, f"{root}/{name}", "gzip") for name, df in derived.items()})
    return landing_manifest(spark, paths)


# --- social --------------------------------------------------------------------------------------------

def content_landing(items: DataFrame, details: DataFrame) -> DataFrame:
    """Newest listing per account and identifier with its newest usable metrics answer in numbered slots."""
    listed = items.withColumn("unique_identifier", C.composite_key("timestamp", "id"))
    newest = latest_per_key(listed, ["account_id", "unique_identifier"], ["fetched_at"])
    answers = social.detail_pages(details).filter("usable").select(
        "media_id", "fetched_at", F.transform("data", lambda e: F.struct(
            e["name"].alias("name"), F.get(e["values"], 0)["value"].alias("values_1_value"))).alias("m"))
    answers = latest_per_key(answers, ["media_id"], ["fetched_at"]).drop("fetched_at")
    flat = flatten_wide(answers, ["m"], caps={"m": CONTENT_METRIC_SLOTS}, keep=["media_id"])
    flat = flat.select("media_id", *[F.col(c).alias(c[2:]) for c in flat.columns if c.startswith("m_")])
    j = newest.join(flat, newest["id"] == flat["media_id"], "left").drop("media_id")
    media = ["account_id", "id", "timestamp", "media_type", "permalink", "thumbnail_url", "media_url", "caption"]
    slots = [f"{i}_{f}" for i in range(1, CONTENT_METRIC_SLOTS + 1) for f in ("name", "values_1_value")]
    return j.select(*media, *slots, "unique_identifier", "content_type")


def calendar(anchor: DataFrame, ts_col: str = "fetched_at", start: str = "1970-01-01") -> DataFrame:
    """Every day at midnight from ``start`` to the last day seen in ``anchor`` (both included). The end comes
    from the data, never from the wall clock."""
    last = anchor.agg(F.max(F.to_date(ts_col)).alias("last"))
    return last.select(F.explode(F.sequence(F.lit(start).cast("date"), F.col("last"))).alias("d")).select(
        F.col("d").cast("timestamp_ntz").alias("date"))


def social_landing(items: DataFrame, details: DataFrame, metrics: DataFrame, followers: DataFrame,
                   breakdowns: DataFrame) -> dict[str, DataFrame]:
    return {
        "content": content_landing(items, details),
        "account": social.social_account(metrics, followers),
        "demographics": social.social_demographics(breakdowns),
        "calendar": calendar(metrics),
    }


def social_landing_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    names = ("media_items", "media_details", "account_metrics", "follower_counts", "audience_breakdowns")
    datasets = social_landing(*[read_table(spark, base_dir, n) for n in names])
    root = run_dir(spark, "landing/social")
    paths = {name: csv_snapshot(df, f"{root}/{name}") for name, df in datasets.items()}
    return landing_manifest(spark, paths)


def calendar_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the calendar table: every day from 1970-01-01 to the last day the account metrics reach."""
    from feedtables.plans.tables import publish_full_refresh
    use_utc(spark)
    return publish_full_refresh(spark, "calendar", calendar(read_table(spark, base_dir, "account_metrics")))
