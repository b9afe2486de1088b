"""How sales and payouts stood at any past time: versions of each sale, and monthly statements for partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.functions import columns as C
from feedtables.operators.latest import latest_per_key
from feedtables.operators.merge import reject_null_keys
from feedtables.plans.sales import HISTORY_COLUMNS, history_rows, is_paid, with_transaction
from feedtables.plans.sales_reports import commission_entries
from feedtables.session import use_utc
from feedtables.sources.tables import read_table


def sales_history_versions(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions, quarantine): every state that a sale has had, valid from the extract that first showed it until the next
    version's. A state that comes back later is a new version. Extracts without a transaction are quarantined.

    The versions that hold at an instant are the sales history as it could have been computed then.
    """
    good, bad = reject_null_keys(with_transaction(purchases), ["transaction"])
    seen = latest_per_key(good, ["transaction", "fetched_at"], ["request_status"]).select(*purchases.columns)
    state = F.struct(*HISTORY_COLUMNS)
    in_time = Window.partitionBy("purchase_transaction").orderBy("fetched_at")
    states = history_rows(seen).withColumns({"before": F.lag(state).over(in_time), "nth": F.row_number().over(in_time)})
    starts = states.filter((F.col("nth") == 1) | ~state.eqNullSafe(F.col("before")))
    valid_from = C.utc_ntz("fetched_at")
    versions = starts.select(*HISTORY_COLUMNS, valid_from.alias("valid_from"), F.lead(valid_from).over(in_time).alias("valid_to"))
    return versions, history_rows(bad)


def payment_changes(purchases: DataFrame) -> DataFrame:
    """How often each sale became paid and stopped being paid, by month of the extract that showed it."""
    rows = with_transaction(purchases).filter(F.col("transaction").isNotNull())
    states = rows.groupBy("transaction", "fetched_at").agg(is_paid(F.max("request_status")).alias("paid"))
    before = F.lag("paid", 1, False).over(Window.partitionBy("transaction").orderBy("fetched_at"))
    changed = states.withColumn("before", before).filter("paid != before")
    return (changed.groupBy("transaction", F.trunc(F.to_date("fetched_at"), "month").alias("month"))
            .agg(F.count_if("paid").alias("times_paid"), F.count_if(~F.col("paid")).alias("times_unpaid")))


def partner_payout_statements(purchases: DataFrame, commission_lists: DataFrame) -> DataFrame:
    """Per partner, currency and month: commissions earned by sales that became paid, commissions taken back from sales that
    stopped being paid, and the balance up to the month's end.

    A sale's commissions are those of its newest list, so what is taken back equals what was earned, and the last balance
    of a partner is what sales that are paid now bring.
    """
    entries = commission_entries(commission_lists).filter("ucode IS NOT NULL")
    amount = F.coalesce("value", F.lit(0)).cast("decimal(18,4)")
    owed = entries.groupBy("transaction", "ucode", "currency_code").agg(F.sum(amount).alias("amount"))
    money = "decimal(28,4)"
    monthly = (owed.join(payment_changes(purchases), "transaction").groupBy("ucode", "currency_code", "month")
               .agg(F.sum(F.col("amount") * F.col("times_paid").cast("decimal(9,0)")).cast(money).alias("earned"),
                    F.sum(F.col("amount") * F.col("times_unpaid").cast("decimal(9,0)")).cast(money).alias("reversed")))
    so_far = Window.partitionBy("ucode", "currency_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum(F.col("earned") - F.col("reversed")).over(so_far).cast(money))


# --- jobs --------------------------------------------------------------------------------------------

def sales_history_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep every state that a sale has had with its time of validity, so that reports of any past day can be rebuilt."""
    from feedtables.plans.tables import publish_keyed
    use_utc(spark)
    versions, quarantine = sales_history_versions(read_table(spark, base_dir, "purchases"))
    table = publish_keyed(spark, "sales_history_versions", versions, ["purchase_transaction", "valid_from"], quarantine=quarantine)
    return table.select(*versions.columns)


def partner_payout_statements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement for every partner: commissions earned and taken back, and the balance."""
    use_utc(spark)
    return partner_payout_statements(read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "commission_lists"))
