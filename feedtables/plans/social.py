"""Social analytics: the keyed content, daily account and audience tables, and reports on them.

Inputs are raw API answers: media listings, per-media metric answers (JSON text, sometimes an error),
account metric series, follower counts and audience breakdowns, each fetched many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtables.functions import columns as C
from feedtables.operators.latest import latest_non_null, latest_per_key
from feedtables.operators.nested import breakdown_results, pivot_metrics
from feedtables.operators.relational import top_k_per_group
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

MEDIA_METRICS = ("impressions", "reach", "shares", "saved", "comments", "video_views", "likes")
ACCOUNT_METRICS = ("impressions", "profile_views", "reach")
DIMENSIONS = ("country", "state", "city", "gender", "age")

# One element of a metrics answer's data list: {"name", "period", "values": [{"value"}], "id"}
DETAIL_ELEMENT = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("values", T.ArrayType(T.StructType([T.StructField("value", T.LongType())]))),
    T.StructField("id", T.StringType())])
# The answer's envelope with each data element kept as its JSON text, so that one element of another shape
# (a number, a string) cannot turn the whole list NULL; elements are parsed one by one afterwards.
DETAIL_ENVELOPE = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])

CONTENT_COLUMNS = ["account_id", "unique_identifier", "id", "content_type", "media_type", "permalink",
                   "image_url", "thumbnail_url", "media_url", "caption", "date", *MEDIA_METRICS]
ACCOUNT_COLUMNS = ["account_id", "date", *ACCOUNT_METRICS, "followers_count"]
DEMOGRAPHIC_COLUMNS = ["account_id", "unique_identifier", "date", *DIMENSIONS, *[f"{d}_value" for d in DIMENSIONS]]


# --- metric answers ----------------------------------------------------------------------------------

def parse_detail(body: str | Column = "body") -> Column:
    """The answer's ``data`` list, or NULL when the body is not a JSON object holding a data array."""
    b = C.col_of(body)
    items = F.from_json(b, DETAIL_ENVELOPE)["data"]
    is_object = F.ltrim(b).startswith("{")
    return F.when(is_object, F.transform(items, lambda e: F.from_json(e, DETAIL_ELEMENT)))


def detail_pages(details: DataFrame) -> DataFrame:
    """Each metrics answer with its parsed ``data`` and whether it is usable (no error, a data array)."""
    data = parse_detail("body")
    return details.withColumn("data", data).withColumn(
        "usable", F.col("error").isNull() & F.col("data").isNotNull())


def detail_metrics(details: DataFrame, metrics=MEDIA_METRICS) -> DataFrame:
    """Per answer: each metric's first value from the first element of that name (NULL when absent)."""
    pages = detail_pages(details).filter("usable")
    cols = pivot_metrics("data", {m: m for m in metrics}, "name", lambda x: F.get(x["values"], 0)["value"])
    return pages.select("media_id", "fetched_at", *cols)


def latest_media_metrics(details: DataFrame) -> DataFrame:
    """Metrics of each media from its newest usable answer."""
    return latest_per_key(detail_metrics(details), ["media_id"], ["fetched_at"])


# --- content -------------------------------------------------------------------------------------

def content_rows(items: DataFrame, details: DataFrame, key: str = "unique_identifier") -> DataFrame:
    """Newest listing per account and ``key`` with its newest metrics, image URL and parsed time."""
    listed = items.withColumn("unique_identifier", C.composite_key("timestamp", "id"))
    newest = latest_per_key(listed, ["account_id", key], ["fetched_at"])
    return content_table(newest, latest_media_metrics(details))


def content_table(listings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Listings (one row per item) with the metrics of their media, image URL and parsed time."""
    j = listings.join(metrics.drop("fetched_at"), listings["id"] == metrics["media_id"], "left")
    return j.select(
        "account_id", "unique_identifier", "id", "content_type", "media_type", "permalink",
        C.first_non_empty("thumbnail_url", "media_url").alias("image_url"), "thumbnail_url", "media_url",
        "caption", C.iso_instant("timestamp").alias("date"), *MEDIA_METRICS)


def social_content(items: DataFrame, details: DataFrame) -> DataFrame:
    return content_rows(items, details).select(*CONTENT_COLUMNS)


REPORT_ITEM_COLUMNS = ("account_id", "id", "content_type", "media_type", "timestamp", "thumbnail_url", "media_url",
                       "permalink", "caption", "fetched_at")


def report_items(items: DataFrame) -> DataFrame:
    """Listings without their caption and links (not needed by the reports, and the largest fields)."""
    return items.select(*[F.col(c) if c in ("account_id", "id", "content_type", "media_type", "timestamp", "fetched_at")
                          else F.lit(None).cast("string").alias(c) for c in REPORT_ITEM_COLUMNS])


def posts(items: DataFrame, details: DataFrame) -> DataFrame:
    """Content rows per account and media id, posts only, with engagement and month."""
    rows = content_rows(report_items(items), details, key="id").filter(F.col("content_type") == "POST")
    return rows.withColumns({
        "engagement": sum((F.coalesce(F.col(m), F.lit(0)) for m in ("likes", "comments", "shares", "saved")),
                          F.lit(0)).cast("bigint"),
        "month": F.trunc(F.to_date("date"), "month"),
    })


def content_engagement_ranking(items: DataFrame, details: DataFrame, k: int = 10) -> DataFrame:
    p = posts(items, details)
    ranked = top_k_per_group(p, ["account_id", "month"], [F.col("engagement").desc(), F.col("id").asc()], k)
    return ranked.select("account_id", "month", "rank", "id", "engagement", "reach")


def engagement_rate_by_media_type(items: DataFrame, details: DataFrame) -> DataFrame:
    out = (posts(items, details).groupBy("account_id", "media_type")
           .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
                F.sum("reach").alias("reach")))
    return out.withColumn("rate", C.safe_ratio("engagement", "reach"))


def post_vs_story_performance(items: DataFrame, details: DataFrame) -> DataFrame:
    rows = content_rows(report_items(items), details, key="id").withColumn("month", F.trunc(F.to_date("date"), "month"))
    return (rows.groupBy("account_id", "month", "content_type")
            .agg(F.count(F.lit(1)).alias("items"), F.count("reach").alias("with_metrics"),
                 F.avg(F.col("reach").cast("double")).alias("avg_reach"),
                 F.avg(F.col("impressions").cast("double")).alias("avg_impressions")))


HASHTAG = r"#([\p{L}\p{Nd}_]+)"


def caption_hashtag_counts(items: DataFrame) -> DataFrame:
    newest = latest_per_key(items, ["account_id", "id"], ["fetched_at"])
    tagged = (newest.filter((F.col("content_type") == "POST") & F.col("caption").isNotNull())
              .select("account_id", "id", F.explode(F.regexp_extract_all("caption", F.lit(HASHTAG), 1)).alias("t")))
    return (tagged.groupBy("account_id", F.lower("t").alias("hashtag"))
            .agg(F.count_distinct("id").alias("posts"), F.count(F.lit(1)).alias("uses")))


def media_metric_growth(details: DataFrame) -> DataFrame:
    m = detail_metrics(details, ("reach", "impressions"))
    v = F.struct("reach", "impressions")
    out = (m.groupBy("media_id")
           .agg(F.count_distinct("fetched_at").alias("answers"), F.min("fetched_at").alias("t0"),
                F.max("fetched_at").alias("t1"), F.min_by(v, "fetched_at").alias("first"),
                F.max_by(v, "fetched_at").alias("last"))
           .filter(F.col("answers") >= 2))
    return out.select("media_id", "answers", F.col("first.reach").alias("reach_first"),
                      F.col("last.reach").alias("reach_last"), F.col("first.impressions").alias("impressions_first"),
                      F.col("last.impressions").alias("impressions_last"),
                      ((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(3_600_000_000.0)).alias("hours_between"))


def media_detail_failures(items: DataFrame, details: DataFrame) -> DataFrame:
    owner = latest_per_key(items.select("id", "fetched_at", "account_id", "content_type"), ["id"], ["fetched_at"])
    owner = owner.select(F.col("id").alias("media_id"), "account_id", "content_type")
    pages = detail_pages(details).select("media_id", "fetched_at", "usable")
    j = pages.join(owner, "media_id", "left")
    return (j.groupBy("account_id", "content_type", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(~F.col("usable"), 1)).alias("failures")))


# --- daily account -------------------------------------------------------------------------------

def account_metric_rows(metrics: DataFrame) -> DataFrame:
    """One row per account, fetch, end time and metric (first element of each name), as a wide row with
    only that metric set."""
    elems = F.array(*[F.struct(F.lit(n).alias("name"),
                               C.first_match(F.col("data"), (lambda n: lambda x: x["name"] == F.lit(n))(n))["values"]
                               .alias("values")) for n in ACCOUNT_METRICS])
    per = metrics.select("account_id", "fetched_at", F.explode(elems).alias("m"))
    vals = per.select("account_id", "fetched_at", F.col("m.name").alias("name"),
                      F.explode_outer("m.values").alias("v")).filter(F.col("v").isNotNull())
    vals = vals.select("account_id", "fetched_at", "name", C.iso_instant("v.end_time").alias("date"),
                       F.col("v.value").alias("value")).filter(F.col("date").isNotNull())
    return vals.select("account_id", "date", "fetched_at",
                       *[F.when(F.col("name") == n, F.col("value")).alias(n) for n in ACCOUNT_METRICS])


def follower_rows(followers: DataFrame, hour: int = 7) -> DataFrame:
    return followers.select("account_id", C.day_stamp("fetched_at", hour).alias("date"), "fetched_at",
                            "followers_count")


def social_account(metrics: DataFrame, followers: DataFrame) -> DataFrame:
    """Per account and exact timestamp: each metric and the follower count from the latest fetch reporting a
    non-NULL value. Metrics ending 08:00 do not meet followers stamped 07:00."""
    rows = account_metric_rows(metrics).unionByName(follower_rows(followers), allowMissingColumns=True)
    return latest_non_null(rows, ["account_id", "date"], ["fetched_at"],
                           [*ACCOUNT_METRICS, "followers_count"]).select(*ACCOUNT_COLUMNS)


def account_reach_rolling_7d(metrics: DataFrame, days: int = 7) -> DataFrame:
    rows = account_metric_rows(metrics).select("account_id", "date", "fetched_at", "reach")
    reach = latest_non_null(rows, ["account_id", "date"], ["fetched_at"], ["reach"]).filter(F.col("reach").isNotNull())
    span = days * 86_400_000_000
    w = (Window.partitionBy("account_id").orderBy(F.unix_micros(F.col("date").cast("timestamp")))
         .rangeBetween(-span + 1, 0))
    return reach.select("account_id", "date", "reach", F.sum("reach").over(w).alias("reach_7d"),
                        F.count("reach").over(w).alias("days_7d"))


def follower_growth_daily(followers: DataFrame) -> DataFrame:
    rows = followers.select("account_id", F.to_date("fetched_at").alias("day"), "fetched_at", "followers_count")
    daily = (latest_non_null(rows, ["account_id", "day"], ["fetched_at"], ["followers_count"])
             .filter(F.col("followers_count").isNotNull()).withColumnRenamed("followers_count", "followers"))
    w = Window.partitionBy("account_id").orderBy("day")
    return daily.select("account_id", "day", "followers",
                        (F.col("followers") - F.lag("followers").over(w)).alias("change"),
                        F.date_diff("day", F.lag("day").over(w)).alias("days_since_previous"))


# --- audience -----------------------------------------------------------------------------------

def audience_labels(breakdowns: DataFrame, response: Sequence[str] = ("account_id", "dimension", "fetched_at")) -> DataFrame:
    """One row per response and distinct label (the first occurrence in the response counts)."""
    exploded = breakdowns.select(*response, F.posexplode(breakdown_results("data")).alias("pos", "r"))
    exploded = exploded.select(*response, "pos", F.get(F.col("r.dimension_values"), 0).alias("label"), F.col("r.value").alias("value"))
    return exploded.groupBy(*response, "label").agg(F.min_by("value", "pos").alias("value"), F.min("pos").alias("pos"))


def audience_rows(breakdowns: DataFrame, hour: int = 7) -> DataFrame:
    """Labels of every response plus derived state totals (summed over the city labels of one response),
    then the latest response per account, day stamp, dimension and label.

    Responses are dealt out by account and day while they are still lists. All later steps group by these two and
    more, so the far larger rows made of the lists aren't shuffled.
    """
    by_day = breakdowns.withColumn("date", C.day_stamp("fetched_at", hour)).repartition("account_id", "date")
    labels = audience_labels(by_day, ["account_id", "date", "dimension", "fetched_at"])
    state = F.when(F.col("dimension") == "city", C.region_of("label"))
    both = F.array(F.struct(F.lit(False).alias("derived"), "dimension", "label"),
                   F.struct(F.lit(True).alias("derived"), F.lit("state").alias("dimension"), state.alias("label")))
    counted = labels.select("account_id", "date", "fetched_at", F.explode(both).alias("of"), "value").filter("NOT of.derived OR of.label IS NOT NULL")
    totals = counted.groupBy("account_id", "date", "fetched_at", "of.derived", "of.dimension", "of.label").agg(F.sum("value").alias("value"))
    return latest_per_key(totals.drop("derived"), ["account_id", "date", "dimension", "label"], ["fetched_at"])


def social_demographics(breakdowns: DataFrame, hour: int = 7) -> DataFrame:
    return audience_table(audience_rows(breakdowns, hour))


def audience_table(rows: DataFrame) -> DataFrame:
    """One row per label, which fills the column of its dimension."""
    uid = C.composite_key(C.iso_text("date"), "dimension", "label")
    return rows.select(
        "account_id", uid.alias("unique_identifier"), "date",
        *[F.when(F.col("dimension") == d, F.col("label")).alias(d) for d in DIMENSIONS],
        *[F.when(F.col("dimension") == d, F.col("value")).alias(f"{d}_value") for d in DIMENSIONS])


def audience_share_by_label(breakdowns: DataFrame) -> DataFrame:
    rows = audience_rows(breakdowns).filter(F.col("value").isNotNull())
    total = F.sum("value").over(Window.partitionBy("account_id", "date", "dimension"))
    return rows.select("account_id", "date", "dimension", "label", "value",
                       C.safe_ratio(F.col("value"), total).alias("share"))


def audience_top_cities(breakdowns: DataFrame, k: int = 10) -> DataFrame:
    newest = latest_per_key(breakdowns.filter(F.col("dimension") == "city"), ["account_id"], ["fetched_at"])
    labels = audience_labels(newest)
    ranked = top_k_per_group(labels, ["account_id"], [F.col("value").desc(), F.col("label").asc()], k)
    return ranked.select("account_id", "rank", F.col("label").alias("city"), "value", "fetched_at")


# --- jobs --------------------------------------------------------------------------------------------

def _job(fn, *tables):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(*[read_table(spark, base_dir, t) for t in tables])
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the landed {', '.join(tables)} tables under ``base_dir``."
    return run


content_engagement_ranking_job = _job(content_engagement_ranking, "media_items", "media_details")
engagement_rate_by_media_type_job = _job(engagement_rate_by_media_type, "media_items", "media_details")
post_vs_story_performance_job = _job(post_vs_story_performance, "media_items", "media_details")
caption_hashtag_counts_job = _job(caption_hashtag_counts, "media_items")
media_metric_growth_job = _job(media_metric_growth, "media_details")
media_detail_failures_job = _job(media_detail_failures, "media_items", "media_details")
account_reach_rolling_7d_job = _job(account_reach_rolling_7d, "account_metrics")
follower_growth_daily_job = _job(follower_growth_daily, "follower_counts")
audience_share_by_label_job = _job(audience_share_by_label, "audience_breakdowns")
audience_top_cities_job = _job(audience_top_cities, "audience_breakdowns")


def social_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = social_content(read_table(spark, base_dir, "media_items"), read_table(spark, base_dir, "media_details"))
    return publish_keyed(spark, "social_content", table, ["account_id", "unique_identifier"])


def social_account_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = social_account(read_table(spark, base_dir, "account_metrics"),
                           read_table(spark, base_dir, "follower_counts"))
    return publish_keyed(spark, "social_account", table, ["account_id", "date"], keep_non_null=True)


def social_demographics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = social_demographics(read_table(spark, base_dir, "audience_breakdowns"))
    return publish_keyed(spark, "social_demographics", table, ["account_id", "unique_identifier"])
