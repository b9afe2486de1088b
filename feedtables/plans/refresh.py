"""Keep the joined sales report current without joining all sales again."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.operators.merge import replace_groups
from feedtables.plans.sales import sales_report, with_transaction
from feedtables.session import run_dir, use_utc
from feedtables.sources.tables import SALES_TABLES

#: The report's columns by subject: the sale, its people, its prices, the split of its revenue.
REFRESHED_COLUMNS = [
    "transaction", "purchase_status", "purchase_payment_type", "purchase_offer_payment_mode", "purchase_payment_installments_number",
    "purchase_recurrency_number", "purchase_order_date", "purchase_warranty_expire_date", "purchase_tracking_source",
    "purchase_platform_fee_total", "purchase_platform_fee_percentage", "buyer_email", "product_name", "users_1_user_name",
    "users_2_user_name", "users_2_user_address_city", "users_2_user_address_state", "users_2_user_address_country", "country_code",
    "base_currency_code", "base_value_converted", "total_value_converted", "purchase_offer_price_main_user",
    "purchase_offer_currency_code", "purchase_offer_price_producer", "purchase_offer_price_coproducers_affiliates",
    "purchase_addon_tax", "refreshed",
]


def _keyed(name: str, rows: DataFrame) -> DataFrame:
    return with_transaction(rows) if name == "purchases" else rows


def touched_transactions(run: Callable[[str], DataFrame]) -> DataFrame:
    """The transactions that a run's new rows belong to, in any of the four sales extracts."""
    keys = [_keyed(name, run(name)).select("transaction") for name in SALES_TABLES]
    return reduce(DataFrame.union, keys).filter("transaction IS NOT NULL").distinct()


def refreshed_rows(touched: DataFrame, landed: Callable[[str], DataFrame], country_codes: DataFrame) -> DataFrame:
    """The report of the touched transactions, from all rows landed of them. Other sales are dropped before anything is
    grouped or joined."""
    def of_touched(name: str) -> DataFrame:
        rows = landed(name)
        return _keyed(name, rows).join(touched, "transaction", "left_semi").select(*rows.columns)

    purchases, commissions, participants, prices = (of_touched(name) for name in SALES_TABLES)
    report = sales_report(purchases, participants, commissions, prices, country_codes)
    return report.withColumn("refreshed", F.lit(True)).select(*REFRESHED_COLUMNS)


def refresh_sales_report(spark: SparkSession, run: Callable[[str], DataFrame], landed: Callable[[str], DataFrame],
                         country_codes: DataFrame, stored: str | None = None) -> str:
    """Bring the report stored in the folder ``stored`` up to date with a run and return the folder of the new report.

    ``run`` gives the rows that the run brought and ``landed`` all rows so far, the run's included, by table name. Only
    sales that the run touches are computed again; the others are copied as stored. A sale enters the report when the last
    of its four records has landed. ``refreshed`` tells which rows the latest run touched. Without ``stored``, the run
    makes the first report.
    """
    use_utc(spark)
    touched = touched_transactions(run).checkpoint()       # written, so that its size decides how the extracts are filtered
    rows = refreshed_rows(touched, landed, country_codes)
    if stored:
        rows = replace_groups(spark.read.parquet(stored).withColumn("refreshed", F.lit(False)), rows, touched, ["transaction"])
    folder = f"{run_dir(spark, 'tables/refreshed_sales_report')}/table"
    rows.write.parquet(folder)
    return folder
