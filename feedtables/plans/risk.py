"""Refund and chargeback risk of approved sales, learned from earlier sales with Spark ML.

Eligible sales are current sales that were approved or completed at some extract and have an order date;
the label is whether the current status is a refund, partial refund or chargeback. Features come only from
what was known at the first extract of the sale (its earliest purchases row) and from its participant and
commission lists, never from later statuses. A logistic regression is trained on sales ordered before the
cutoff and scores those ordered on or after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.functions import labels as L
from feedtables.operators.latest import newest_by_transaction
from feedtables.plans.sales import with_transaction
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

CATEGORICAL = ("payment_type", "payment_mode", "currency", "commission_as", "tracking_source", "product_id",
               "country")
NUMERIC = ("log_price", "installments", "is_subscription", "n_commissions", "has_affiliate", "has_addon",
           "n_users", "order_hour", "has_email", "approved_fast")


def risk_features(purchases: DataFrame, participant_lists: DataFrame, commission_lists: DataFrame) -> DataFrame:
    """One row per eligible sale: label, order time and features from its first extract and lists."""
    rows = with_transaction(purchases).filter(F.col("transaction").isNotNull())
    order = F.struct("fetched_at", "request_status")
    per = rows.groupBy("transaction").agg(
        F.min_by(F.struct("purchase", "buyer", "product"), order).alias("first"),
        F.max_by("request_status", order).alias("status"),
        F.max(F.col("request_status").isin(*L.PAID_STATUSES)).alias("ever_paid"))
    p = F.col("first.purchase")
    per = per.filter(F.col("ever_paid") & p["order_date"].isNotNull() & (p["order_date"] != 0))
    per = per.select(
        "transaction", F.timestamp_millis(p["order_date"]).alias("order_time"),
        F.col("status").isin(*L.REFUND_STATUSES, L.CHARGEBACK_STATUS).cast("double").alias("label"),
        F.coalesce(p["payment"]["type"], F.lit("?")).alias("payment_type"),
        F.coalesce(p["offer"]["payment_mode"], F.lit("?")).alias("payment_mode"),
        F.coalesce(p["price"]["currency_code"], F.lit("?")).alias("currency"),
        F.coalesce(p["commission_as"], F.lit("?")).alias("commission_as"),
        F.coalesce(p["tracking"]["source"], F.lit("?")).alias("tracking_source"),
        F.coalesce(F.col("first.product.id"), F.lit("?")).alias("product_id"),
        F.log1p(F.coalesce(p["price"]["value"], F.lit(0)).cast("double")).alias("log_price"),
        F.coalesce(p["payment"]["installments_number"], F.lit(1)).cast("double").alias("installments"),
        F.coalesce(p["is_subscription"], F.lit(False)).cast("double").alias("is_subscription"),
        F.hour(F.timestamp_millis(p["order_date"])).cast("double").alias("order_hour"),
        F.col("first.buyer.email").isNotNull().cast("double").alias("has_email"),
        F.when((p["approved_date"] != 0) & ((p["approved_date"] - p["order_date"]) < 3_600_000), 1.0)
        .otherwise(0.0).alias("approved_fast"))
    comms = newest_by_transaction(commission_lists).select(
        "transaction", F.size(F.coalesce("commissions", F.array())).cast("double").alias("n_commissions"),
        F.exists(F.coalesce("commissions", F.array()), lambda x: x["source"] == "AFFILIATE").cast("double")
        .alias("has_affiliate"),
        F.exists(F.coalesce("commissions", F.array()), lambda x: x["source"] == "ADDON").cast("double")
        .alias("has_addon"))
    users = newest_by_transaction(participant_lists).select(
        "transaction", F.size(F.coalesce("users", F.array())).cast("double").alias("n_users"),
        F.coalesce(F.get("users", 1)["user"]["address"]["country"], F.lit("?")).alias("country"))
    out = per.join(comms, "transaction", "left").join(users, "transaction", "left")
    return out.fillna(0.0, ["n_commissions", "has_affiliate", "has_addon", "n_users"]).fillna("?", ["country"])


def risk_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=list(NUMERIC), outputCol="num")
    scale = StandardScaler(inputCol="num", outputCol="num_s")
    feats = VectorAssembler(inputCols=["num_s", *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=100)
    return Pipeline(stages=[*idx, enc, num, scale, feats, lr])


def refund_risk_model(purchases: DataFrame, participant_lists: DataFrame, commission_lists: DataFrame,
                      cutoff: str = "2026-10-01 00:00:00") -> DataFrame:
    feats = risk_features(purchases, participant_lists, commission_lists).checkpoint()
    cut = F.lit(cutoff).cast("timestamp")
    model = risk_pipeline().fit(feats.filter(F.col("order_time") < cut))
    scored = model.transform(feats.filter(F.col("order_time") >= cut))
    return scored.select("transaction", vector_to_array("probability")[1].alias("risk"))


def refund_risk_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    names = ("purchases", "participant_lists", "commission_lists")
    return refund_risk_model(*[read_table(spark, base_dir, n) for n in names])
