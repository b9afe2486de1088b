"""Sales tables: typed history, yearly summary, commission split, payment labels, buyer country codes,
price details and the joined sales report.

Every input is an append-only extract table: the whole year is extracted again and again, so a transaction
recurs with newer statuses. "Current" always means the newest extract of a transaction (greatest
``fetched_at``, ties to the greatest ``request_status``, then to the greatest row), computed with a partially
aggregated ``max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.functions import labels as L
from feedtables.operators.latest import newest_by_transaction
from feedtables.operators.merge import reject_null_keys
from feedtables.operators.nested import flatten_wide, prune_nested
from feedtables.operators.relational import lookup_code, union_aligned
from feedtables.session import use_utc
from feedtables.sources.tables import read_table

ORDER = ["fetched_at", "request_status"]

HISTORY_COLUMNS = [
    "purchase_transaction", "purchase_status", "purchase_commission_as", "purchase_is_subscription",
    "purchase_recurrency_number", "purchase_order_date", "purchase_approved_date",
    "purchase_warranty_expire_date", "purchase_payment_method", "purchase_payment_type",
    "purchase_payment_installments_number", "purchase_price_value", "purchase_price_currency_code",
    "purchase_platform_fee_currency_code", "purchase_platform_fee_base", "purchase_platform_fee_total",
    "purchase_platform_fee_percentage", "purchase_platform_fee_fixed", "purchase_tracking_source",
    "purchase_tracking_source_sck", "purchase_tracking_external_code", "purchase_offer_code",
    "purchase_offer_payment_mode", "buyer_name", "buyer_email", "buyer_ucode", "producer_name",
    "producer_ucode", "product_id", "product_name",
]


# --- current sales -----------------------------------------------------------------------------------

def with_transaction(purchases: DataFrame) -> DataFrame:
    """Lift ``purchase.transaction`` to a top-level ``transaction`` column (the key of every sales table)."""
    return purchases.withColumn("transaction", F.col("purchase.transaction"))


def current_sales(purchases: DataFrame, with_ever_paid: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The newest extract of each non-null transaction; its status is ``request_status``.

    ``keep`` lists the (nested) fields the caller reads, such as ``purchase.price`` or ``product.id``; only
    those are read from the files and carried through the shuffle. With ``with_ever_paid`` the same
    aggregation also tells whether any extract of the transaction was returned by an APPROVED or COMPLETE
    request.
    """
    if keep is not None:
        purchases = prune_nested(purchases, ["fetched_at", "request_status", "purchase.transaction", *keep])
    rows = with_transaction(purchases).filter(F.col("transaction").isNotNull())
    payload = [c for c in rows.columns if c != "transaction"]
    # extracts tied on the ordering: the greatest row of the fields read wins (NULL lowest), as in
    # latest_per_key, so the choice never depends on the order rows arrive in
    newest = F.max(F.struct(F.struct(*ORDER).alias("o"), F.struct(*payload).alias("r")))["r"]
    aggs = [newest.alias("_cur")]
    if with_ever_paid:
        aggs.append(F.max(F.col("request_status").isin(*L.PAID_STATUSES)).alias("ever_paid"))
    out = rows.groupBy("transaction").agg(*aggs)
    extra = ["ever_paid"] if with_ever_paid else []
    return out.select("transaction", *[F.col(f"_cur.{c}").alias(c) for c in payload], *extra)


EXTRACTS = ("purchases", "participant_lists", "commission_lists", "price_details")


def newest_extracts(*tables: DataFrame) -> DataFrame:
    """The newest extract of each transaction from all of ``EXTRACTS``, in that order: a column for each table, NULL where it has
    no row. All tables meet in one aggregation, so what needs several of them needs no join. See ``extracts_of``."""
    purchases, *lists = tables
    rows = []
    for name, table in zip(EXTRACTS, (with_transaction(purchases), *lists), strict=True):
        payload = F.struct(*[F.col(c) for c in table.columns if c != "transaction"])
        rows.append(table.filter(F.col("transaction").isNotNull()).select(
            "transaction", F.struct(F.struct(*ORDER).alias("o"), payload.alias("r")).alias(name)))
    newest = union_aligned(*rows).groupBy("transaction").agg(*[F.max(name).alias(name) for name in EXTRACTS])
    return newest.select("transaction", *[F.col(f"{name}.r").alias(name) for name in EXTRACTS])


def extracts_of(newest: DataFrame, name: str) -> DataFrame:
    """The rows of one table in ``newest_extracts``, as ``newest_by_transaction`` returns them."""
    return newest.filter(F.col(name).isNotNull()).select("transaction", f"{name}.*")


def is_paid(status: str | Column = "request_status") -> Column:
    return C.col_of(status).isin(*L.PAID_STATUSES)


def paid_current_sales(purchases: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return current_sales(purchases, keep=keep).filter(is_paid())


# --- history -------------------------------------------------------------------------------------

def history_rows(purchases: DataFrame) -> DataFrame:
    """Type every extract row as a history row (30 columns) plus its ordering (``fetched_at``,
    ``request_status``), without choosing the newest yet. Used by the batch table and the stream."""
    flat = flatten_wide(purchases, ["purchase", "buyer", "producer", "product"],
                        keep=["fetched_at", "request_status"])
    p = F.col
    typed = flat.select(
        "fetched_at", "request_status",
        *[
            (p("request_status").alias(c) if c == "purchase_status" else
             F.coalesce(p(c), F.lit(False)).alias(c) if c == "purchase_is_subscription" else
             C.local_order_time(p(c)).alias(c) if c in ("purchase_order_date", "purchase_approved_date") else
             C.from_epoch_ms(p(c)).alias(c) if c == "purchase_warranty_expire_date" else
             C.percent_to_fraction(p(c)).alias(c) if c == "purchase_platform_fee_percentage" else
             p(c))
            for c in HISTORY_COLUMNS
        ])
    return typed


def sales_history(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, quarantine): the newest extract of each transaction typed as the history table, and the
    extract rows whose transaction is NULL, which never enter the table."""
    good, bad = reject_null_keys(with_transaction(purchases), ["transaction"])
    # extracts tied on the ordering: the greatest row as stored wins, so it is chosen before anything is typed
    newest = newest_by_transaction(good).select(*purchases.columns)
    return history_rows(newest).select(*HISTORY_COLUMNS), history_rows(bad)


# --- yearly summary ------------------------------------------------------------------------------

def sales_summary(purchases: DataFrame, year: int) -> DataFrame:
    """Value and count of the year's current sales per status and price currency (full refresh)."""
    cur = current_sales(purchases, keep=["purchase.order_date", "purchase.price"])
    order_utc = F.timestamp_millis(F.col("purchase.order_date"))
    cur = cur.filter((F.col("purchase.order_date") != 0) & (F.year(order_utc) == year))
    return (cur.groupBy(F.col("request_status").alias("purchase_status"),
                        F.col("purchase.price.currency_code").alias("total_value_currency_code"))
            .agg(F.sum("purchase.price.value").alias("total_value_value"),
                 F.count(F.lit(1)).alias("total_items")))


# --- commission split ---------------------------------------------------------------------------

def commission_split(commission_lists: DataFrame, main_email: str = L.MAIN_EMAIL) -> DataFrame:
    """Each sale's newest commission list split into the owner's share, producer, add-on and the rest."""
    newest = newest_by_transaction(commission_lists)
    split = C.commission_split("commissions", main_email)
    return newest.select("transaction", *[v.alias(k) for k, v in split.items()])


# --- labels --------------------------------------------------------------------------------

def payment_labels(purchases: DataFrame) -> DataFrame:
    cur = current_sales(purchases, keep=["purchase.payment", "purchase.offer"])
    return cur.select(
        "transaction",
        C.payment_type_label("purchase.payment.type").alias("purchase_payment_type"),
        C.payment_mode_label("purchase.offer.payment_mode", "purchase.payment.installments_number")
        .alias("purchase_offer_payment_mode"))


# --- country codes ------------------------------------------------------------------------------

def second_participant_country(participant_lists: DataFrame) -> DataFrame:
    """Newest participant list per transaction and the address country of its second entry (by position,
    whatever the role)."""
    newest = newest_by_transaction(participant_lists)
    return newest.select("transaction", F.get("users", 1)["user"]["address"]["country"].alias("users_2_user_address_country"))


def buyer_country_codes(participant_lists: DataFrame, country_codes: DataFrame) -> DataFrame:
    countries = second_participant_country(participant_lists)
    return lookup_code(countries, "users_2_user_address_country", country_codes, "country_code")


# --- price details -------------------------------------------------------------------------------

def sales_price_details(price_details: DataFrame, commission_lists: DataFrame) -> DataFrame:
    """The price table from the newest price details and the newest commission list of each transaction."""
    return price_table(newest_by_transaction(price_details), newest_by_transaction(commission_lists))


def price_table(price_details: DataFrame, commission_lists: DataFrame) -> DataFrame:
    """Price details full-outer-joined to commission lists (one row per transaction each) on transaction and product
    (NULLs never match), with base and total converted at the commission list's payout rate."""
    prices = price_details.select(
        F.lit(True).alias("p_present"),
        F.col("transaction").alias("p_transaction"), F.col("product.id").alias("p_product_id"),
        F.col("product.name").alias("p_product_name"), F.col("request_status").alias("p_status"),
        F.col("coupon.code").alias("coupon_code"), F.col("coupon.value").alias("coupon_value"),
        "real_conversion_rate",
        *[F.col(f"{part}.{f}").alias(f"{part}_{f}") for part in ("base", "total", "fee", "vat")
          for f in ("value", "currency_code")])
    comms = commission_lists.select(
        F.col("transaction").alias("c_transaction"), F.col("product.id").alias("c_product_id"),
        F.col("product.name").alias("c_product_name"), F.col("request_status").alias("c_status"),
        "exchange_rate_currency_payout",
        F.get("commissions", 0)["commission"]["currency_code"].alias("commissions_currency_code"))
    cond = ((F.col("p_transaction") == F.col("c_transaction"))
            & (F.col("p_product_id") == F.col("c_product_id"))
            & (F.col("p_product_name") == F.col("c_product_name")))
    j = prices.join(comms, cond, "full")
    present = F.col("p_present").isNotNull()

    def side(p: str, c: str) -> Column:
        return F.when(present, F.col(p)).otherwise(F.col(c))

    return j.select(
        side("p_transaction", "c_transaction").alias("transaction"),
        side("p_product_id", "c_product_id").alias("product_id"),
        side("p_product_name", "c_product_name").alias("product_name"),
        side("p_status", "c_status").alias("purchase_status"),
        "coupon_code", "base_currency_code", "total_currency_code", "fee_currency_code", "vat_currency_code",
        "commissions_currency_code", "base_value", "total_value", "fee_value", "vat_value", "coupon_value",
        C.convert_currency("base_value", "exchange_rate_currency_payout").alias("base_value_converted"),
        C.convert_currency("total_value", "exchange_rate_currency_payout").alias("total_value_converted"),
        "real_conversion_rate", "exchange_rate_currency_payout")


# --- the joined report ---------------------------------------------------------------------------

REPORT_COLUMNS = [
    "transaction", "purchase_status", "purchase_payment_type", "purchase_offer_payment_mode",
    "purchase_tracking_source", "buyer_email", "product_name", "users_1_user_name", "users_2_user_name",
    "users_2_user_address_city", "users_2_user_address_state", "users_2_user_address_country", "country_code",
    "base_currency_code", "purchase_offer_currency_code", "purchase_payment_installments_number",
    "purchase_recurrency_number", "purchase_order_date", "purchase_warranty_expire_date",
    "purchase_platform_fee_percentage", "purchase_platform_fee_total", "base_value_converted",
    "total_value_converted", "purchase_offer_price_main_user", "purchase_offer_price_producer",
    "purchase_offer_price_coproducers_affiliates", "purchase_addon_tax",
]


def sales_report(purchases: DataFrame, participant_lists: DataFrame, commission_lists: DataFrame,
                 price_details: DataFrame, country_codes: DataFrame, main_email: str = L.MAIN_EMAIL) -> DataFrame:
    """Each current sale with its labels, participants, revenue split, converted prices and country code.

    A sale must have a participant list, a commission list and price details (inner joins). All four sides
    are reduced to one row per transaction by an aggregation hashed on ``transaction``, so the joins reuse
    that partitioning instead of shuffling again.
    """
    newest = [newest_by_transaction(t) for t in (with_transaction(purchases), participant_lists, commission_lists, price_details)]
    return report_table(*newest, country_codes, main_email)


def report_table(purchases: DataFrame, participant_lists: DataFrame, commission_lists: DataFrame, price_details: DataFrame,
                 country_codes: DataFrame, main_email: str = L.MAIN_EMAIL) -> DataFrame:
    """The report from one row per transaction of each extract table."""
    hist = history_rows(purchases).select(
        F.col("purchase_transaction").alias("transaction"), "purchase_status",
        C.payment_type_label("purchase_payment_type").alias("purchase_payment_type"),
        C.payment_mode_label("purchase_offer_payment_mode", "purchase_payment_installments_number")
        .alias("purchase_offer_payment_mode"),
        "purchase_tracking_source", "buyer_email", "product_name", "purchase_payment_installments_number",
        "purchase_recurrency_number", "purchase_order_date", "purchase_warranty_expire_date",
        "purchase_platform_fee_percentage", "purchase_platform_fee_total")
    users = participant_lists.select(
        "transaction",
        F.get("users", 0)["user"]["name"].alias("users_1_user_name"),
        F.get("users", 1)["user"]["name"].alias("users_2_user_name"),
        *[F.get("users", 1)["user"]["address"][f].alias(f"users_2_user_address_{f}") for f in ("city", "state", "country")])
    split = C.commission_split("commissions", main_email)
    comms = commission_lists.select(
        "transaction", "exchange_rate_currency_payout", *[v.alias(k) for k, v in split.items()])
    prices = price_details.select(
        "transaction", F.col("base.currency_code").alias("base_currency_code"),
        F.col("base.value").alias("base_value"), F.col("total.value").alias("total_value"))
    j = hist.join(users, "transaction").join(comms, "transaction").join(prices, "transaction")
    j = j.withColumns({
        "base_value_converted": C.convert_currency("base_value", "exchange_rate_currency_payout"),
        "total_value_converted": C.convert_currency("total_value", "exchange_rate_currency_payout"),
    })
    j = lookup_code(j, "users_2_user_address_country", country_codes, "country_code")
    return j.select(*REPORT_COLUMNS)


# --- jobs --------------------------------------------------------------------------------------------

def sales_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table, quarantine = sales_history(read_table(spark, base_dir, "purchases"))
    return publish_keyed(spark, "sales_history", table, ["purchase_transaction"], quarantine=quarantine)


def sales_summary_job(spark: SparkSession, base_dir: str, year: int = 2026) -> DataFrame:
    from feedtables.plans.tables import publish_full_refresh
    use_utc(spark)
    return publish_full_refresh(spark, "sales_summary", sales_summary(read_table(spark, base_dir, "purchases"), year))


def commission_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return commission_split(read_table(spark, base_dir, "commission_lists"))


def payment_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return payment_labels(read_table(spark, base_dir, "purchases"))


def buyer_country_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return buyer_country_codes(read_table(spark, base_dir, "participant_lists"),
                               read_table(spark, base_dir, "country_codes"))


def sales_price_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    table = sales_price_details(read_table(spark, base_dir, "price_details"),
                                read_table(spark, base_dir, "commission_lists"))
    return publish_keyed(spark, "sales_price_details", table, ["transaction", "product_id", "product_name"])


def sales_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    names = ("purchases", "participant_lists", "commission_lists", "price_details", "country_codes")
    table = sales_report(*[read_table(spark, base_dir, n) for n in names])
    return publish_keyed(spark, "sales_report", table, ["transaction"])
