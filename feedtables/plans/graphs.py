"""Entity graphs: buyers sharing an e-mail are one person; partners sharing sales form a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.operators.graph import connected_components
from feedtables.operators.latest import newest_by_transaction
from feedtables.session import use_utc
from feedtables.sources.tables import read_table


def buyer_identity_resolution(purchases: DataFrame) -> DataFrame:
    """Merge buyer ucodes that share a normalized e-mail (trimmed, lower-cased), transitively."""
    buyers = purchases.select(F.col("buyer.ucode").alias("node"),
                              C.normalized_text("buyer.email").alias("hub")).filter(F.col("node").isNotNull())
    links = buyers.filter(F.col("hub").isNotNull()).distinct()
    comp = connected_components(buyers.select("node"), links)
    per = comp.join(links, "node", "left")
    stats = per.groupBy("component").agg(F.count_distinct("node").alias("ucodes"),
                                         F.count_distinct("hub").alias("emails"))
    return comp.join(stats, "component").select(F.col("node").alias("buyer_ucode"),
                                                F.col("component").alias("person_id"), "ucodes", "emails")


def affiliate_network_components(commission_lists: DataFrame) -> DataFrame:
    """Partners (producers, co-producers, affiliates, add-ons) linked by appearing on one sale's newest list.

    Sales with the same partners link them in the same way, so each distinct set of partners is one hub. A partner
    on nearly every sale is then on few hubs."""
    newest = newest_by_transaction(commission_lists)
    links = (newest.select("transaction", F.explode("commissions").alias("e"))
             .select(F.col("e.user.ucode").alias("node"), F.col("transaction").alias("hub"))
             .filter(F.col("node").isNotNull()).distinct())
    partners = F.array_sort(F.array_distinct(F.filter("commissions.user.ucode", lambda u: u.isNotNull())))
    sets = newest.select(partners.alias("hub")).distinct().select(F.explode("hub").alias("node"), "hub")
    comp = connected_components(links.select("node"), sets)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    counts = links.groupBy("node").agg(F.count(F.lit(1)).alias("transactions"))
    return (comp.join(sizes, "component").join(counts, "node")
            .select(F.col("node").alias("ucode"), "component", "size", "transactions"))


def buyer_identity_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return buyer_identity_resolution(read_table(spark, base_dir, "purchases"))


def affiliate_network_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return affiliate_network_components(read_table(spark, base_dir, "commission_lists"))
