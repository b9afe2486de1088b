"""What buyers own together, and which of them are likely to buy again."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.operators.latest import newest_by_transaction
from feedtables.plans.sales import is_paid, with_transaction
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

#: Products of one buyer that are paired in one task; larger baskets are divided into blocks of about this size.
BASKET_BLOCK = 1_000


# --- products bought together ------------------------------------------------------------------------

def owned_products(purchases: DataFrame) -> DataFrame:
    """Distinct ``(buyer, product)`` of the sales that are paid now."""
    paid = newest_by_transaction(with_transaction(purchases)).filter(is_paid())
    return (paid.select(F.col("buyer.ucode").alias("buyer"), F.col("product.id").alias("product"))
            .filter("buyer IS NOT NULL AND product IS NOT NULL").distinct())


def basket_pairs(owned: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """``(product_a, product_b)`` for each buyer who owns both, ``product_a`` first by code point.

    A basket of n products has n²/2 pairs. Its products are dealt to blocks, and each pair of blocks meets under a key of
    its own, so that a buyer with very many products is spread over many tasks. Most baskets are a single block.
    """
    baskets = owned.groupBy("buyer").agg(F.count(F.lit(1)).alias("products")).filter("products > 1")
    blocks = F.ceil(F.col("products") / block).cast("int")
    dealt = owned.join(baskets, "buyer").select("buyer", "product", blocks.alias("blocks"),
                                                F.pmod(F.xxhash64("product"), blocks).cast("int").alias("own"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("buyer", F.col("product").alias("product_a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("buyer", F.col("product").alias("product_b"), others.alias("i"), F.col("own").alias("j"))
    return left.join(right, ["buyer", "i", "j"]).filter("product_a < product_b").select("product_a", "product_b")


def product_affinity(purchases: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Each pair of products with a common owner: owners of each, owners of both, and the lift, which tells how much more
    often both are owned together than if buyers chose products independently."""
    owned = owned_products(purchases).checkpoint()
    owners = owned.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = basket_pairs(owned, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    buyers = owned.agg(F.count_distinct("buyer")).scalar()
    return (pairs.join(owners.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a")
            .join(owners.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b")
            .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
                    (F.col("buyers_both").cast("double") * buyers / (F.col("buyers_a").cast("double") * F.col("buyers_b")))
                    .alias("lift")))


# --- buyers who buy again ----------------------------------------------------------------------------

CUTOFF = datetime(2026, 10, 1)
#: Earlier cutoffs to learn from. What buyers did in the three months after each is known by CUTOFF.
LEARN_FROM = (datetime(2026, 3, 1), datetime(2026, 5, 1), datetime(2026, 7, 1))
HABITS = ("log_orders", "log_products", "log_days_since", "log_days_known", "orders_a_month", "subscribes", "log_spent")


def _instant(moment: datetime):
    return F.lit(f"{moment:%Y-%m-%d %H:%M:%S}+00:00").cast("timestamp")


def _paid_orders(purchases: DataFrame, before: datetime) -> DataFrame:
    """One row per buyer and transaction with a paid extract before ``before``, as its first paid extract showed it."""
    rows = purchases.filter((F.col("fetched_at") < _instant(before)) & is_paid() & F.col("buyer.ucode").isNotNull())
    order_date = F.when(F.col("purchase.order_date") != 0, F.timestamp_millis("purchase.order_date"))
    first = F.min(F.struct("fetched_at", F.coalesce(order_date, "fetched_at").alias("ordered_at"), F.col("product.id").alias("product"),
                           F.coalesce("purchase.is_subscription", F.lit(False)).alias("subscribes"),
                           F.col("purchase.price.value").cast("double").alias("value")))
    orders = rows.groupBy(F.col("buyer.ucode").alias("buyer"), F.col("purchase.transaction").alias("transaction")).agg(first.alias("first"))
    return orders.select("buyer", "first.*")


def buyer_habits(orders: DataFrame, cutoffs: Sequence[datetime], months: int = 3) -> DataFrame:
    """What was known of each buyer at each cutoff, and whether an order of the ``months`` after it is among ``orders``."""
    at = F.explode(F.array(*[_instant(c) for c in cutoffs]))
    rows = orders.select("*", at.alias("cutoff"))
    known = F.col("fetched_at") < F.col("cutoff")
    again = (F.col("ordered_at") >= F.col("cutoff")) & (F.col("ordered_at") < F.add_months("cutoff", months).cast("timestamp"))
    per = rows.groupBy("buyer", "cutoff").agg(
        F.count(F.when(known, 1)).alias("orders"), F.count_distinct(F.when(known, F.col("product"))).alias("products"),
        F.min(F.when(known, F.col("ordered_at"))).alias("first_order"), F.max(F.when(known, F.col("ordered_at"))).alias("last_order"),
        F.coalesce(F.max(F.when(known, F.col("subscribes").cast("double"))), F.lit(0.0)).alias("subscribes"),
        F.coalesce(F.sum(F.when(known, F.col("value"))), F.lit(0.0)).alias("spent"), F.max(again.cast("double")).alias("label"))

    def days_since(c: str):
        return F.greatest((F.unix_seconds("cutoff") - F.unix_seconds(c)) / 86_400, F.lit(0.0))

    return per.filter("orders > 0").select(
        "buyer", "cutoff", "label", "subscribes", F.log1p("orders").alias("log_orders"), F.log1p("products").alias("log_products"),
        F.log1p(days_since("last_order")).alias("log_days_since"), F.log1p(days_since("first_order")).alias("log_days_known"),
        (F.col("orders") / (1 + days_since("first_order") / 30)).alias("orders_a_month"),
        F.log1p(F.greatest("spent", F.lit(0.0))).alias("log_spent"))


def repeat_purchase_model(purchases: DataFrame, cutoff: datetime = CUTOFF, learn_from: Sequence[datetime] = LEARN_FROM) -> DataFrame:
    """Score each buyer known at ``cutoff`` for the chance of another order after it.

    A logistic regression learns from the same buyers as they were known at earlier cutoffs, where the months that
    followed have passed. Nothing fetched from ``cutoff`` on is read, so later rows can't change a score. Where no earlier
    cutoff shows both outcomes, there is nothing to learn and every buyer scores 0.5.
    """
    habits = buyer_habits(_paid_orders(purchases, cutoff), [*learn_from, cutoff]).checkpoint()
    now = F.col("cutoff") == _instant(cutoff)
    past, present = habits.filter(~now), habits.filter(now)
    if past.select("label").distinct().count() < 2:
        return present.select(F.col("buyer").alias("buyer_ucode"), F.lit(0.5).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(HABITS), outputCol="habits"), StandardScaler(inputCol="habits", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)]).fit(past)
    return model.transform(present).select(F.col("buyer").alias("buyer_ucode"), vector_to_array("probability")[1].alias("score"))


# --- jobs --------------------------------------------------------------------------------------------

def product_affinity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products are bought by the same buyers, to choose what to offer next."""
    use_utc(spark)
    return product_affinity(read_table(spark, base_dir, "purchases"))


def repeat_purchase_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score known buyers for the chance that they buy again, to aim campaigns at them."""
    use_utc(spark)
    return repeat_purchase_model(read_table(spark, base_dir, "purchases"))
