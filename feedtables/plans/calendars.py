"""Day by day: the figures of the whole business on one calendar, and the days that the social extracts missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.operators.latest import latest_per_key, newest_by_transaction
from feedtables.operators.relational import union_aligned
from feedtables.plans.ads import campaign_daily_totals
from feedtables.plans.sales import with_transaction
from feedtables.plans.sales_reports import owner_income_daily
from feedtables.plans.social import ACCOUNT_METRICS, follower_growth_daily
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

AUDIENCE_SERIES = ("age", "city", "country", "gender")
SERIES = (*ACCOUNT_METRICS, "followers", *AUDIENCE_SERIES)


def daily_business_overview(ad_insights: DataFrame, purchases: DataFrame, commission_lists: DataFrame,
                            follower_counts: DataFrame) -> DataFrame:
    """Ad spend and leads, paid sales, the account owner's income in BRL and followers of all accounts, one row per day from
    the first to the last day with any figure. Days without a figure show 0, or null for followers.

    Extracts are reduced to their newest whole rows first, so every figure comes from the same copy of a record.
    """
    ad_days = latest_per_key(ad_insights, ["ad_id", "date_start"], ["fetched_at"])
    ads = campaign_daily_totals(ad_days).groupBy("day").agg(F.sum("spend").alias("ad_spend"), F.sum("leads").alias("leads"))
    current = newest_by_transaction(with_transaction(purchases)).select(*purchases.columns)
    income = owner_income_daily(current, commission_lists).groupBy("day").agg(
        F.sum("sales").alias("sales"), F.sum(F.when(F.col("currency_code") == "BRL", F.col("owner_income"))).alias("owner_income"))
    followers = follower_growth_daily(follower_counts).groupBy("day").agg(F.sum("followers").alias("followers"))
    figures = union_aligned(ads, income, followers).checkpoint()         # a few rows per day; read twice below
    calendar = figures.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))

    def total(name: str, dtype: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)

    return union_aligned(figures, calendar).filter("day IS NOT NULL").groupBy("day").agg(
        total("ad_spend", "decimal(28,4)"), total("leads", "bigint"), total("sales", "bigint"), total("owner_income", "decimal(28,4)"),
        F.sum("followers").alias("followers"))


def series_days(account_metrics: DataFrame, follower_counts: DataFrame, audience_breakdowns: DataFrame) -> DataFrame:
    """Distinct ``(account_id, series, day)`` with a value."""
    values = (account_metrics.select("account_id", F.explode("data").alias("metric"))
              .select("account_id", F.col("metric.name").alias("series"), F.explode("metric.values").alias("value"))
              .filter(F.col("series").isin(*ACCOUNT_METRICS) & F.col("value.value").isNotNull())
              .select("account_id", "series", F.to_date(C.iso_instant("value.end_time")).alias("day")))
    followers = follower_counts.filter("followers_count IS NOT NULL").select(
        "account_id", F.lit("followers").alias("series"), F.to_date("fetched_at").alias("day"))
    audience = audience_breakdowns.filter(F.col("dimension").isin(*AUDIENCE_SERIES)).select(
        "account_id", F.col("dimension").alias("series"), F.to_date("fetched_at").alias("day"))
    return values.union(followers).union(audience).filter("day IS NOT NULL").distinct()


def social_series_gaps(account_metrics: DataFrame, follower_counts: DataFrame, audience_breakdowns: DataFrame) -> DataFrame:
    """The longest unbroken stretches of days without a value in each of an account's eight series, within the days from
    the account's first to its last extract of any kind. A series without any value is one stretch."""
    fetched = union_aligned(*[t.select("account_id", F.to_date("fetched_at").alias("day"))
                              for t in (account_metrics, follower_counts, audience_breakdowns)])
    spans = fetched.groupBy("account_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    within = (series_days(account_metrics, follower_counts, audience_breakdowns).join(spans, "account_id")
              .filter(F.col("day").between(F.col("first"), F.col("last"))).select("account_id", "series", "day"))
    # the days just outside the span close the stretches at its ends
    edges = (spans.select("account_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
             .select("account_id", F.explode(F.array(*[F.lit(s) for s in SERIES])).alias("series"), "day"))
    following = F.lead("day").over(Window.partitionBy("account_id", "series").orderBy("day"))
    missing = within.union(edges).withColumn("following", following).filter(F.date_diff("following", "day") > 1)
    return missing.select("account_id", "series", F.date_add("day", 1).alias("first_day"), F.date_sub("following", 1).alias("last_day"),
                          (F.date_diff("following", "day") - 1).alias("days"))


# --- jobs --------------------------------------------------------------------------------------------

def daily_business_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One calendar of ad spend, sales, the account owner's income and followers."""
    use_utc(spark)
    names = ("ad_insights", "purchases", "commission_lists", "follower_counts")
    return daily_business_overview(*[read_table(spark, base_dir, n) for n in names])


def social_series_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days that the social extracts missed, to request them again or mark them in charts."""
    use_utc(spark)
    names = ("account_metrics", "follower_counts", "audience_breakdowns")
    return social_series_gaps(*[read_table(spark, base_dir, n) for n in names])
