"""Ads: the keyed ad performance table and campaign reports over ad insight fetches.

A day of an ad is fetched again and again with growing counts, so reports work on "ad-days": per ad and
``date_start``, the row of the newest fetch. Numbers arrive as text and are cast with ``try_cast`` (bad
text is NULL); action metrics are name/value lists searched in full, the first element of a name winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.operators.latest import latest_per_key
from feedtables.operators.nested import pivot_metrics
from feedtables.operators.relational import top_k_per_group
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

# action_type of each action metric, by output column
ACTION_COUNTS = {"leads": "lead", "landing_page_views": "landing_page_view", "link_clicks": "link_click",
                 "purchases": "omni_purchase"}
ACTION_COSTS = {"cost_per_leads": "lead", "cost_per_landing_page_views": "landing_page_view",
                "cost_per_link_clicks": "link_click", "cost_per_purchase": "omni_purchase"}
COUNT_FIELDS = ("clicks", "impressions", "reach", "full_view_impressions", "full_view_reach")
MONEY_FIELDS = ("spend", "social_spend")
RATIO_FIELDS = ("cpc", "cpm", "cpp", "ctr", "frequency")

PERFORMANCE_COLUMNS = [
    "unique_identifier", "campaign_name", "adset_name", "ad_name", "date_start", "date_stop",
    "leads", "landing_page_views", "link_clicks", "purchases", "clicks", "impressions", "reach",
    "full_view_impressions", "full_view_reach", "spend", "social_spend", "cost_per_leads",
    "cost_per_landing_page_views", "cost_per_link_clicks", "cost_per_purchase", "purchase_roas",
    "cpc", "cpm", "cpp", "ctr", "frequency",
]


def action_count(array: str, action_type: str) -> Column:
    """Count of the first ``action_type`` element as bigint; 0 when absent or when the list is NULL."""
    return C.first_match_field(array, lambda x: x["action_type"] == F.lit(action_type),
                               lambda x: x["value"].try_cast("bigint"), 0)


def unique_identifier() -> Column:
    """Campaign, ad set and ad names and both dates concatenated as stored, with no separator."""
    return C.composite_key("campaign_name", "adset_name", "ad_name", "date_start", "date_stop")


def ad_days(insights: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The newest fetch of each ad and day, with typed counts, spend, leads and purchases (and ``extra``
    columns). Values are computed before the newest-row aggregation, so only these few scalars are read
    from the files and shuffled, not the whole fetch."""
    rows = insights.select(
        "ad_id", "date_start", "campaign_id", "fetched_at",
        *[F.col(c).try_cast("bigint").alias(c) for c in ("impressions", "clicks", "reach")],
        F.col("spend").try_cast("decimal(18,4)").alias("spend"),
        action_count("actions", "lead").alias("leads"),
        action_count("actions", "omni_purchase").alias("purchases"),
        *[c.alias(n) for n, c in (extra or {}).items()])
    newest = latest_per_key(rows, ["ad_id", "date_start"], ["fetched_at"])
    return newest.withColumn("day", F.to_date("date_start"))


def ad_performance_rows(insights: DataFrame) -> DataFrame:
    """Type every fetch as a row of the ad performance table, plus ``fetched_at`` for ordering."""
    counts = pivot_metrics("actions", ACTION_COUNTS, "action_type", lambda x: x["value"].try_cast("bigint"), 0)
    costs = pivot_metrics("cost_per_action_type", ACTION_COSTS, "action_type",
                          lambda x: x["value"].try_cast("double"), 0.0)
    roas = pivot_metrics("purchase_roas", {"purchase_roas": "omni_purchase"}, "action_type",
                         lambda x: x["value"].try_cast("double"), 0.0)
    typed = {c: F.col(c).try_cast("bigint").alias(c) for c in COUNT_FIELDS}
    typed |= {c: F.col(c).try_cast("decimal(18,4)").alias(c) for c in MONEY_FIELDS}
    typed |= {c: F.col(c).try_cast("double").alias(c) for c in RATIO_FIELDS}
    rows = insights.select(
        "fetched_at", unique_identifier().alias("unique_identifier"), "campaign_name", "adset_name", "ad_name",
        F.col("date_start").try_cast("timestamp_ntz").alias("date_start"),
        F.col("date_stop").try_cast("timestamp_ntz").alias("date_stop"),
        *counts, *costs, *roas, *typed.values())
    return rows.select("fetched_at", *PERFORMANCE_COLUMNS)


def ad_performance(insights: DataFrame) -> DataFrame:
    """One row per ``unique_identifier`` from its newest fetch."""
    rows = ad_performance_rows(insights)
    return latest_per_key(rows, ["unique_identifier"], ["fetched_at"]).select(*PERFORMANCE_COLUMNS)


def campaign_daily_totals(insights: DataFrame) -> DataFrame:
    days = ad_days(insights)
    return (days.groupBy("campaign_id", "day")
            .agg(F.count_distinct("ad_id").alias("ads"), F.sum("spend").alias("spend"),
                 F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("reach").alias("reach"), F.sum("leads").alias("leads"),
                 F.sum("purchases").alias("purchases")))


def campaign_cost_per_lead(insights: DataFrame) -> DataFrame:
    out = ad_days(insights).groupBy("campaign_id").agg(F.sum("spend").alias("spend"), F.sum("leads").alias("leads"))
    return out.withColumn("cost_per_lead", C.safe_ratio("spend", "leads"))


def ad_funnel_rates(insights: DataFrame) -> DataFrame:
    steps = insights.select("ad_id", "date_start", "fetched_at",
                            F.col("impressions").try_cast("bigint").alias("impressions"),
                            *[action_count("actions", t).alias(n) for n, t in ACTION_COUNTS.items()])
    steps = latest_per_key(steps, ["ad_id", "date_start"], ["fetched_at"])
    out = steps.groupBy("ad_id").agg(*[F.sum(c).alias(c) for c in
                                       ("impressions", "link_clicks", "landing_page_views", "leads", "purchases")])
    return out.withColumns({
        "click_rate": C.safe_ratio("link_clicks", "impressions"),
        "view_rate": C.safe_ratio("landing_page_views", "link_clicks"),
        "lead_rate": C.safe_ratio("leads", "landing_page_views"),
        "purchase_rate": C.safe_ratio("purchases", "landing_page_views"),
    })


def top_ads_by_roas(insights: DataFrame, k: int = 5) -> DataFrame:
    roas = C.first_match_field("purchase_roas", lambda x: x["action_type"] == F.lit("omni_purchase"),
                               lambda x: x["value"].try_cast("double"), 0.0)
    days = ad_days(insights, {"roas": roas})
    per = (days.groupBy("campaign_id", "ad_id")
           .agg(F.sum("spend").cast("double").alias("spend"),
                F.sum(F.col("spend").cast("double") * F.col("roas")).alias("revenue"))
           .filter(F.col("spend") != 0)
           .withColumn("roas", F.col("revenue") / F.col("spend")))
    ranked = top_k_per_group(per, ["campaign_id"], [F.col("roas").desc(), F.col("ad_id").asc()], k,
                             salt=F.xxhash64("ad_id"), salt_buckets=16)
    return ranked.select("campaign_id", "rank", "ad_id", "spend", "revenue", "roas")


def campaign_daily_spend(insights: DataFrame) -> DataFrame:
    return ad_days(insights).groupBy("campaign_id", "day").agg(F.sum("spend").alias("spend"))


def spend_anomalies(insights: DataFrame, days: int = 7, factor: float = 3.0) -> DataFrame:
    """Campaign days spending more than ``factor`` times the mean of the ``days`` calendar days before."""
    daily = campaign_daily_spend(insights).withColumn("__d", F.unix_date("day"))
    w = Window.partitionBy("campaign_id").orderBy("__d").rangeBetween(-days, -1)
    out = daily.withColumn("trailing_mean",
                           F.coalesce(F.sum("spend").over(w), F.lit(0)).cast("double") / F.lit(float(days)))
    out = out.filter((F.col("trailing_mean") > 0) & (F.col("spend").cast("double") > factor * F.col("trailing_mean")))
    return out.select("campaign_id", "day", "spend", "trailing_mean",
                      (F.col("spend").cast("double") / F.col("trailing_mean")).alias("ratio"))


def ad_restatement_audit(insights: DataFrame) -> DataFrame:
    rows = insights.select("ad_id", "date_start", "fetched_at",
                           F.struct(F.col("spend").try_cast("decimal(18,4)").alias("spend"),
                                    action_count("actions", "lead").alias("leads")).alias("v"))
    out = (rows.groupBy("ad_id", "date_start")
           .agg(F.count_distinct("fetched_at").alias("fetches"), F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
                # copies fetched at the same instant: the least row is first, the greatest last (NULL lowest)
                F.min(F.struct("fetched_at", "v"))["v"].alias("first"),
                F.max(F.struct("fetched_at", "v"))["v"].alias("last"))
           .filter(F.col("fetches") >= 2))
    return out.select("ad_id", F.to_date("date_start").alias("day"), "fetches",
                      C.utc_ntz("first_at").alias("first_fetched_at"), C.utc_ntz("last_at").alias("last_fetched_at"),
                      F.col("first.spend").alias("spend_first"), F.col("last.spend").alias("spend_last"),
                      F.col("first.leads").alias("leads_first"), F.col("last.leads").alias("leads_last"))


def campaign_weekly_rollup(insights: DataFrame) -> DataFrame:
    days = ad_days(insights).withColumn("week", F.date_trunc("week", "day").cast("date"))
    return (days.groupBy("campaign_id", "week")
            .agg(F.count_distinct("date_start").alias("days"), F.sum("spend").alias("spend"),
                 F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("leads").alias("leads")))


def video_retention_curve(insights: DataFrame) -> DataFrame:
    curve = C.first_match_field("video_play_curve_actions", lambda x: x["action_type"] == F.lit("video_view"),
                                lambda x: x["value"])
    days = ad_days(insights, {"curve": curve})
    points = (days.select("ad_id", "curve").filter(F.col("curve").isNotNull())
              .select("ad_id", F.posexplode("curve").alias("pos", "pct")))
    return (points.groupBy("ad_id", (F.col("pos") + 1).alias("position"))
            .agg(F.count("pct").alias("days"), F.avg(F.col("pct").cast("double")).alias("mean_pct")))


def campaign_list(insights: DataFrame) -> DataFrame:
    day = F.to_date("date_start")
    return (insights.groupBy("campaign_id")
            .agg(F.max_by("campaign_name", F.struct("fetched_at", "campaign_name")).alias("campaign_name"),
                 F.count_distinct("ad_id").alias("n_ads"), F.min(day).alias("first_day"),
                 F.max(day).alias("last_day")))


def campaign_slice(insights: DataFrame, offset: int = 50, limit: int = 50) -> DataFrame:
    """Positions ``offset+1 .. offset+limit`` of the campaign ids in code-point order. Spark takes the top
    ``offset+limit`` per partition and merges them, so the slice never gathers the whole list."""
    ids = insights.select("campaign_id").distinct()
    head = ids.orderBy("campaign_id").limit(offset + limit)
    w = Window.orderBy("campaign_id")
    return (head.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") > offset).select("position", "campaign_id"))


def extract_counts_per_campaign(insights: DataFrame) -> DataFrame:
    per_day = (insights.groupBy("campaign_id", "ad_id", "date_start")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fetched_at").alias("f")))
    per = (per_day.groupBy("campaign_id")
           .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ad_days"),
                F.count(F.when(F.col("f") > 1, 1)).alias("refetched_ad_days")))
    total = per.agg(F.lit(None).cast("string").alias("campaign_id"), F.sum("rows").alias("rows"),
                    F.sum("ad_days").alias("ad_days"), F.sum("refetched_ad_days").alias("refetched_ad_days"))
    return per.unionByName(total)


def ad_name_changes(insights: DataFrame) -> DataFrame:
    out = (insights.groupBy("ad_id")
           .agg(F.count_distinct("campaign_name", "adset_name", "ad_name").alias("versions"),
                F.min_by("campaign_name", F.struct("fetched_at", "campaign_name")).alias("first_campaign_name"),
                F.max_by("campaign_name", F.struct("fetched_at", "campaign_name")).alias("last_campaign_name")))
    return out.filter(F.col("versions") > 1)


# --- jobs --------------------------------------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(read_table(spark, base_dir, "ad_insights"))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the landed ad_insights table under ``base_dir``."
    return run


campaign_daily_totals_job = _job(campaign_daily_totals)
campaign_cost_per_lead_job = _job(campaign_cost_per_lead)
ad_funnel_rates_job = _job(ad_funnel_rates)
top_ads_by_roas_job = _job(top_ads_by_roas)
spend_anomalies_job = _job(spend_anomalies)
ad_restatement_audit_job = _job(ad_restatement_audit)
campaign_weekly_rollup_job = _job(campaign_weekly_rollup)
video_retention_curve_job = _job(video_retention_curve)
campaign_list_job = _job(campaign_list)
campaign_slice_job = _job(campaign_slice)
extract_counts_per_campaign_job = _job(extract_counts_per_campaign)
ad_name_changes_job = _job(ad_name_changes)


def ad_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = ad_performance(read_table(spark, base_dir, "ad_insights"))
    return publish_keyed(spark, "ad_performance", table, ["unique_identifier"])
