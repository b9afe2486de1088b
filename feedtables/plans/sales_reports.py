"""Reports over the sales extracts: revenue, fees, payment mix, commissions, status changes, buyers,
coupons, countries and feed health.

"Current sale" is the newest extract of a transaction (``sales.current_sales``); "paid" means its status is
APPROVED or COMPLETE; a sale's month or day is taken from its order time at UTC-3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.functions import labels as L
from feedtables.operators.latest import newest_by_transaction
from feedtables.operators.nested import flatten_wide, nest_slots
from feedtables.operators.relational import lookup_code, top_k_per_group
from feedtables.plans.sales import (current_sales, is_paid, paid_current_sales, second_participant_country,
                                   with_transaction)
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

SLOT_FIELDS = ("source", "value", "currency_code", "ucode", "email", "name")


def _dated(df: DataFrame) -> DataFrame:
    """Add the order month (first day, UTC-3); sales without an order date are left out."""
    return (df.withColumn("month", C.order_month("purchase.order_date"))
            .filter(F.col("month").isNotNull()))


def product_monthly_revenue(purchases: DataFrame) -> DataFrame:
    paid = _dated(paid_current_sales(purchases, ["purchase.order_date", "purchase.price", "purchase.platform_fee.total",
                                                 "product.id"]))
    return (paid.groupBy(F.col("product.id").alias("product_id"), "month",
                         F.col("purchase.price.currency_code").alias("currency_code"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("purchase.price.value").alias("gross"),
                 F.sum("purchase.platform_fee.total").alias("fees")))


def platform_fee_monthly(purchases: DataFrame) -> DataFrame:
    paid = _dated(paid_current_sales(purchases, ["purchase.order_date", "purchase.price.value",
                                                 "purchase.platform_fee.currency_code", "purchase.platform_fee.total"]))
    out = (paid.groupBy("month", F.col("purchase.platform_fee.currency_code").alias("currency_code"))
           .agg(F.count(F.lit(1)).alias("sales"), F.sum("purchase.price.value").alias("price_total"),
                F.sum("purchase.platform_fee.total").alias("fee_total")))
    return out.withColumn("effective_rate", C.safe_ratio("fee_total", "price_total"))


def payment_mix_monthly(purchases: DataFrame) -> DataFrame:
    cur = _dated(current_sales(purchases, keep=["purchase.order_date", "purchase.payment.type"]))
    per = (cur.groupBy("month", F.col("purchase.payment.type").alias("payment_type"))
           .agg(F.count(F.lit(1)).alias("sales"), F.count(F.when(is_paid(), 1)).alias("paid_sales")))
    month_total = F.sum("sales").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("sales").cast("double") / month_total)


def installment_profile(purchases: DataFrame) -> DataFrame:
    paid = paid_current_sales(purchases, ["product.id", "purchase.payment.installments_number"])
    per = (paid.groupBy(F.col("product.id").alias("product_id"),
                        F.col("purchase.payment.installments_number").alias("installments"))
           .agg(F.count(F.lit(1)).alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("product_id"))
    return per.withColumn("share", F.col("sales").cast("double") / total)


def subscription_recurrence(purchases: DataFrame) -> DataFrame:
    subs = current_sales(purchases, keep=["purchase.is_subscription", "purchase.recurrency_number", "buyer.ucode",
                                          "product.id"]).filter(F.col("purchase.is_subscription") == F.lit(True))
    return (subs.groupBy(F.col("product.id").alias("product_id"))
            .agg(F.count_distinct("buyer.ucode").alias("subscribers"), F.count(F.lit(1)).alias("charges"),
                 F.count(F.when(is_paid(), 1)).alias("paid_charges"),
                 F.max("purchase.recurrency_number").alias("max_recurrency")))


def refund_chargeback_rates(purchases: DataFrame) -> DataFrame:
    cur = current_sales(purchases, with_ever_paid=True, keep=["product.id"]).filter(F.col("ever_paid"))
    out = (cur.groupBy(F.col("product.id").alias("product_id"))
           .agg(F.count(F.lit(1)).alias("approved"),
                F.count(F.when(F.col("request_status").isin(*L.REFUND_STATUSES), 1)).alias("refunded"),
                F.count(F.when(F.col("request_status") == L.CHARGEBACK_STATUS, 1)).alias("chargeback")))
    return out.withColumns({"refund_rate": F.col("refunded") / F.col("approved"),
                            "chargeback_rate": F.col("chargeback") / F.col("approved")})


def buyer_repeat_purchases(purchases: DataFrame) -> DataFrame:
    paid = paid_current_sales(purchases, ["buyer.ucode", "product.id", "purchase.order_date", "purchase.price"]) \
        .filter(F.col("buyer.ucode").isNotNull())
    order_at = C.from_epoch_ms("purchase.order_date")
    brl = F.when(F.col("purchase.price.currency_code") == "BRL", F.col("purchase.price.value"))
    out = (paid.groupBy(F.col("buyer.ucode").alias("buyer_ucode"))
           .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("product.id").alias("products"),
                F.min(order_at).alias("first_order"), F.max(order_at).alias("last_order"),
                F.sum(brl).alias("gross_brl")))
    return out.filter(F.col("purchases") >= 2)


def buyer_cohort_retention(purchases: DataFrame) -> DataFrame:
    paid = _dated(paid_current_sales(purchases, ["buyer.ucode", "purchase.order_date"])) \
        .filter(F.col("buyer.ucode").isNotNull())
    active = paid.select(F.col("buyer.ucode").alias("ucode"), "month").distinct()
    cohorts = active.groupBy("ucode").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offs = (active.join(cohorts, "ucode")
            .withColumn("offset", F.months_between("month", "cohort").cast("int"))
            .groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active")))
    return (offs.join(sizes, "cohort")
            .withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort", "offset", "active", "cohort_size", "retention"))


def approx_distinct_buyers_by_product(purchases: DataFrame, lg_registers: int = 14) -> DataFrame:
    """HyperLogLog sketch per group: mergeable, so a hot product costs no more than others, and as small as its group, so
    that many products fit in memory. With 2^14 registers the standard error is below one percent."""
    paid = _dated(paid_current_sales(purchases, ["product.id", "purchase.order_date", "buyer.ucode"]))
    buyer = F.when(F.col("buyer.ucode").isNotNull(), F.xxhash64("buyer.ucode"))     # a sketch would leave out empty text
    return (paid.groupBy(F.col("product.id").alias("product_id"), "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(buyer, lg_registers)).cast("double").alias("buyers"),
                 F.count(F.lit(1)).alias("sales")))


def approx_price_quantiles_by_product(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna sketches per group (``percentile_approx``); rank error at most 1/accuracy of n."""
    paid = paid_current_sales(purchases, ["product.id", "purchase.price"]) \
        .filter(F.col("purchase.price.value").isNotNull())
    q = F.percentile_approx("purchase.price.value", [0.5, 0.9, 0.99], accuracy)
    out = (paid.groupBy(F.col("product.id").alias("product_id"),
                        F.col("purchase.price.currency_code").alias("currency_code"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select("product_id", "currency_code", "n",
                      *[F.get("q", i).cast("decimal(18,4)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def coupon_usage(price_details: DataFrame) -> DataFrame:
    newest = newest_by_transaction(price_details).filter(F.col("coupon.code").isNotNull())
    return (newest.groupBy(C.normalized_text("coupon.code", "upper").alias("coupon_code"))
            .agg(F.count(F.lit(1)).alias("uses"), F.sum("coupon.value").alias("discount"),
                 F.sum("base.value").alias("base_total")))


def country_revenue(purchases: DataFrame, participant_lists: DataFrame, country_codes: DataFrame) -> DataFrame:
    paid = paid_current_sales(purchases, ["purchase.price"])
    j = paid.join(second_participant_country(participant_lists), "transaction", "left")
    j = lookup_code(j, "users_2_user_address_country", country_codes, "country_code")
    return (j.groupBy("country_code", F.col("purchase.price.currency_code").alias("currency_code"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("purchase.price.value").alias("gross")))


def owner_income_daily(purchases: DataFrame, commission_lists: DataFrame, main_email: str = L.MAIN_EMAIL) -> DataFrame:
    paid = (paid_current_sales(purchases, ["purchase.order_date"]).withColumn("day", C.order_day("purchase.order_date"))
            .filter(F.col("day").isNotNull()).select("transaction", "day"))
    split = C.commission_split("commissions", main_email)
    owner = newest_by_transaction(commission_lists).select(
        "transaction", split["purchase_offer_price_main_user"].alias("amount"),
        split["purchase_offer_currency_code"].alias("currency_code"))
    return (paid.join(owner, "transaction").groupBy("day", "currency_code")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("owner_income")))


def commission_entries(commission_lists: DataFrame) -> DataFrame:
    """One row per entry of each transaction's newest commission list, with its 1-based position."""
    newest = newest_by_transaction(commission_lists)
    return newest.select("transaction", F.posexplode("commissions").alias("pos", "e")).select(
        "transaction", (F.col("pos") + 1).alias("position"), F.col("e.source").alias("source"),
        F.col("e.commission.value").alias("value"), F.col("e.commission.currency_code").alias("currency_code"),
        F.col("e.user.ucode").alias("ucode"), F.col("e.user.email").alias("email"),
        F.col("e.user.name").alias("name"))


def commission_earnings_by_user(commission_lists: DataFrame) -> DataFrame:
    entries = commission_entries(commission_lists).filter(F.col("ucode").isNotNull())
    return (entries.groupBy("ucode", "source", "currency_code")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("transaction").alias("transactions"),
                 F.sum("value").alias("total")))


def affiliate_monthly_leaderboard(purchases: DataFrame, commission_lists: DataFrame, k: int = 10) -> DataFrame:
    paid = _dated(paid_current_sales(purchases, ["purchase.order_date"])).select("transaction", "month")
    entries = commission_entries(commission_lists).filter(
        (F.col("source") == "AFFILIATE") & (F.col("currency_code") == "BRL") & F.col("ucode").isNotNull())
    per = (entries.join(paid, "transaction").groupBy("month", "ucode")
           .agg(F.sum(F.coalesce("value", F.lit(0))).cast("decimal(28,4)").alias("total"),
                F.count_distinct("transaction").alias("sales")))
    ranked = top_k_per_group(per, ["month"], [F.col("total").desc(), F.col("ucode").asc()], k)
    return ranked.select("month", "rank", "ucode", "total", "sales")


def transactions_missing_details(purchases: DataFrame, commission_lists: DataFrame,
                                 participant_lists: DataFrame, price_details: DataFrame) -> DataFrame:
    cur = current_sales(purchases, keep=[]).select("transaction", F.col("request_status").alias("purchase_status"))

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("transaction").filter(F.col("transaction").isNotNull()).distinct() \
            .withColumn(name, F.lit(True))

    j = (cur.join(flag(commission_lists, "has_commissions"), "transaction", "left")
         .join(flag(participant_lists, "has_participants"), "transaction", "left")
         .join(flag(price_details, "has_prices"), "transaction", "left")
         .fillna(False, ["has_commissions", "has_participants", "has_prices"]))
    return j.filter(~(F.col("has_commissions") & F.col("has_participants") & F.col("has_prices")))


def _status_rows(purchases: DataFrame) -> DataFrame:
    return (with_transaction(purchases).filter(F.col("transaction").isNotNull())
            .select("transaction", "fetched_at", "request_status").distinct())


def status_transitions(purchases: DataFrame) -> DataFrame:
    """Each status change between neighbouring extracts of a transaction. The window spills to disk, so a
    transaction with very many extracts is slow but never fails."""
    w = Window.partitionBy("transaction").orderBy("fetched_at", "request_status")
    rows = _status_rows(purchases).withColumn("from_status", F.lag("request_status").over(w))
    return (rows.filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("request_status")))
            .select("transaction", "from_status", F.col("request_status").alias("to_status"),
                    C.utc_ntz("fetched_at").alias("changed_at")))


def status_transition_matrix(purchases: DataFrame) -> DataFrame:
    return (status_transitions(purchases).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("transaction").alias("transactions")))


def late_status_changes(purchases: DataFrame, days: int = 30) -> DataFrame:
    # copies of an extract row are dropped first (map-side), so the window sees each extract once
    rows = _status_rows(purchases)
    w = Window.partitionBy("transaction").orderBy("fetched_at", "request_status")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({
        "first_status": F.first("request_status").over(whole),
        "current_status": F.last("request_status").over(whole),
    })
    # the final run of the current status starts after the last row with another status
    last_other = F.max(F.when(F.col("request_status") != F.col("current_status"),
                              F.struct("fetched_at", "request_status"))).over(whole)
    rows = rows.withColumn("last_other", last_other)
    after = (F.col("last_other").isNull()
             | (F.struct("fetched_at", "request_status") > F.col("last_other")))
    per = (rows.groupBy("transaction", "first_status", "current_status")
           .agg(F.min(F.when(after, F.col("fetched_at"))).alias("changed_at")))
    cur = current_sales(purchases, keep=["purchase.order_date"]).select(
        "transaction", F.col("purchase.order_date").alias("order_ms"))
    j = per.join(cur, "transaction").filter((F.col("order_ms") != 0) & F.col("order_ms").isNotNull())
    j = j.select("transaction", "first_status", "current_status",
                 C.from_epoch_ms("order_ms").alias("order_time"), C.utc_ntz("changed_at").alias("changed_at"))
    j = j.withColumn("days_after_order",
                     F.floor((F.unix_micros(F.col("changed_at").cast("timestamp"))
                              - F.unix_micros(F.col("order_time").cast("timestamp"))) / F.lit(86_400_000_000))
                     .cast("int"))
    return j.filter((F.col("first_status") != F.col("current_status")) & (F.col("days_after_order") > days))


def classify_history_changes(purchases: DataFrame, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Split the extracts fetched from ``cutoff`` on into updates of transactions already in the history
    as of ``cutoff`` and inserts of new ones."""
    cut = F.lit(cutoff).cast("timestamp")
    target = current_sales(purchases.filter(F.col("fetched_at") < cut), keep=[]).select(
        "transaction", F.col("request_status").alias("status_before"))
    batch = current_sales(purchases.filter(F.col("fetched_at") >= cut), keep=[]).select(
        "transaction", F.col("request_status").alias("status_after"))
    j = batch.join(target, "transaction", "left")
    return j.select("transaction",
                    F.when(F.col("status_before").isNotNull(), F.lit("update")).otherwise(F.lit("insert"))
                    .alias("change"),
                    "status_before", "status_after",
                    (F.col("status_before").isNotNull() & (F.col("status_before") != F.col("status_after")))
                    .alias("status_changed"))


def sales_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, exact repeats, NULL keys, distinct keys and the last fetch per sales extract table.

    Each table is grouped by all of its columns once (copies of a row are combined map-side, so a row
    repeated a great many times never lands whole in one task); every figure is then one aggregate over
    those distinct rows and their multiplicities.
    """
    parts = []
    for name, df in tables.items():
        key = "purchase.transaction" if name == "purchases" else "transaction"
        distinct_rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
                         .select(F.col(key).alias("__key"), "fetched_at", "__n"))
        rows = F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint")
        parts.append(distinct_rows.agg(
            F.lit(name).alias("table_name"), rows.alias("rows"),
            (rows - F.count(F.lit(1))).alias("repeat_rows"),
            F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("bigint")
            .alias("null_transactions"),
            F.count_distinct("__key").alias("transactions"),
            C.utc_ntz(F.max("fetched_at")).alias("last_fetched_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- wide commission and participant tables, and their inverse --------------------------------------------------------------------------

def _with_status(flat: DataFrame, with_status: bool) -> DataFrame:
    """Move the newest extract's request status to the end as ``purchase_status``, or drop it."""
    if not with_status:
        return flat.drop("request_status")
    return flat.select(*[c for c in flat.columns if c != "request_status"],
                       F.col("request_status").alias("purchase_status"))


def sales_commissions_flat(commission_lists: DataFrame, slots: int = 10, with_status: bool = False) -> DataFrame:
    """The wide commission table: newest list per transaction in ``slots`` numbered slots of six fields.
    With ``with_status`` the request status of that extract follows as ``purchase_status``."""
    return commissions_wide(newest_by_transaction(commission_lists), slots, with_status)


def commissions_wide(newest: DataFrame, slots: int = 10, with_status: bool = False) -> DataFrame:
    """``sales_commissions_flat`` of lists that are the newest already."""
    items = newest.select("transaction", "request_status", "product", "exchange_rate_currency_payout", F.transform(
        "commissions", lambda e: F.struct(e["source"].alias("source"), e["commission"]["value"].alias("value"),
                                          e["commission"]["currency_code"].alias("currency_code"),
                                          e["user"]["ucode"].alias("ucode"), e["user"]["email"].alias("email"),
                                          e["user"]["name"].alias("name"))).alias("commissions"))
    flat = flatten_wide(items, ["product", "exchange_rate_currency_payout", "commissions"],
                        caps={"commissions": slots}, keep=["transaction", "request_status"])
    return _with_status(flat, with_status)


def sales_commission_lines(commission_lists: DataFrame) -> DataFrame:
    """Every entry of each transaction's newest commission list as a row of its own, however long the list is."""
    entries = newest_by_transaction(commission_lists).select(
        "transaction", F.col("request_status").alias("purchase_status"), F.posexplode("commissions").alias("at", "entry"))
    return entries.select(
        "transaction", (F.col("at") + 1).alias("position"), "purchase_status", "entry.source",
        F.col("entry.commission.value").cast("decimal(18,4)").alias("value"), "entry.commission.currency_code",
        "entry.user.ucode", "entry.user.email", "entry.user.name")


def sales_participants_flat(participant_lists: DataFrame, slots: int = 10, documents: int = 2,
                            with_status: bool = False) -> DataFrame:
    """The wide participant table: newest list per transaction, ``slots`` users of 20 fields each.
    With ``with_status`` the request status of that extract follows as ``purchase_status``."""
    return participants_wide(newest_by_transaction(participant_lists), slots, documents, with_status)


def participants_wide(newest: DataFrame, slots: int = 10, documents: int = 2, with_status: bool = False) -> DataFrame:
    """``sales_participants_flat`` of lists that are the newest already."""
    flat = flatten_wide(newest, ["product", "users"], caps={"users": slots, "users.user.documents": documents},
                        keep=["transaction", "request_status"])
    return _with_status(flat, with_status)


def nest_commission_slots(commission_lists: DataFrame, slots: int = 10) -> DataFrame:
    flat = sales_commissions_flat(commission_lists, slots)
    return nest_slots(flat, "commissions", SLOT_FIELDS, slots, "commissions", keep=["transaction"])


# --- jobs --------------------------------------------------------------------------------------------

def _job(fn, *tables):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(*[read_table(spark, base_dir, t) for t in tables])
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the landed {', '.join(tables)} tables under ``base_dir``."
    return run


product_monthly_revenue_job = _job(product_monthly_revenue, "purchases")
platform_fee_monthly_job = _job(platform_fee_monthly, "purchases")
payment_mix_monthly_job = _job(payment_mix_monthly, "purchases")
installment_profile_job = _job(installment_profile, "purchases")
subscription_recurrence_job = _job(subscription_recurrence, "purchases")
refund_chargeback_rates_job = _job(refund_chargeback_rates, "purchases")
buyer_repeat_purchases_job = _job(buyer_repeat_purchases, "purchases")
buyer_cohort_retention_job = _job(buyer_cohort_retention, "purchases")
approx_distinct_buyers_by_product_job = _job(approx_distinct_buyers_by_product, "purchases")
approx_price_quantiles_by_product_job = _job(approx_price_quantiles_by_product, "purchases")
coupon_usage_job = _job(coupon_usage, "price_details")
country_revenue_job = _job(country_revenue, "purchases", "participant_lists", "country_codes")
owner_income_daily_job = _job(owner_income_daily, "purchases", "commission_lists")
commission_earnings_by_user_job = _job(commission_earnings_by_user, "commission_lists")
affiliate_monthly_leaderboard_job = _job(affiliate_monthly_leaderboard, "purchases", "commission_lists")
transactions_missing_details_job = _job(transactions_missing_details, "purchases", "commission_lists",
                                        "participant_lists", "price_details")
status_transitions_job = _job(status_transitions, "purchases")
status_transition_matrix_job = _job(status_transition_matrix, "purchases")
late_status_changes_job = _job(late_status_changes, "purchases")
classify_history_changes_job = _job(classify_history_changes, "purchases")
nest_commission_slots_job = _job(nest_commission_slots, "commission_lists")
sales_commissions_flat_job = _job(sales_commissions_flat, "commission_lists")
sales_participants_flat_job = _job(sales_participants_flat, "participant_lists")


def sales_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    names = ("purchases", "commission_lists", "participant_lists", "price_details")
    return sales_quality_report({n: read_table(spark, base_dir, n) for n in names})


def sales_commissions_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the wide commission table: ten numbered slots of six fields per transaction and its status. Longer lists are
    whole in the table of :func:`sales_commission_lines_job`."""
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = sales_commissions_flat(read_table(spark, base_dir, "commission_lists"), with_status=True)
    return publish_keyed(spark, "sales_commissions", table, ["transaction"])


def sales_participants_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the wide participant table: ten numbered users of twenty fields per transaction and its status."""
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = sales_participants_flat(read_table(spark, base_dir, "participant_lists"), with_status=True)
    return publish_keyed(spark, "sales_participants", table, ["transaction"])


def sales_commission_lines_job(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Keep the table of commission lines. In the table stored at ``target_path``, a newer list replaces all lines of its
    transaction, so a shorter list leaves none behind."""
    from feedtables.plans.tables import publish_groups
    use_utc(spark)
    lists = read_table(spark, base_dir, "commission_lists")
    groups = lists.select("transaction").filter("transaction IS NOT NULL")
    return publish_groups(spark, "sales_commission_lines", sales_commission_lines(lists), groups, ["transaction"], target_path)
