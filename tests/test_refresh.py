"""The refreshed sales report equals one made of all rows at once, and leaves sales without new rows alone."""

import pytest
from pyspark.sql import functions as F

from feedtables.plans import refresh, sales
from feedtables.sources.tables import SALES_TABLES, read_table

LATER = "fetched_at >= TIMESTAMP '2026-07-01 00:00:00Z'"


@pytest.fixture(scope="module")
def reports(spark, odd):
    """The report before and after a later run. Between them, the landed rows of sales that the run doesn't touch are changed,
    which must not show."""
    countries = read_table(spark, odd, "country_codes")

    def earlier(name):
        return read_table(spark, odd, name).filter(f"NOT {LATER}")

    def later(name):
        return read_table(spark, odd, name).filter(LATER)

    touched = refresh.touched_transactions(later).withColumn("known", F.lit(True)).checkpoint()

    def changed(name):
        rows = read_table(spark, odd, name)
        if name != "purchases":
            return rows
        rows = sales.with_transaction(rows).join(touched, "transaction", "left")
        return rows.withColumn("request_status", F.when(F.col("known"), F.col("request_status")).otherwise("CHANGED")).drop("transaction", "known")

    before = refresh.refresh_sales_report(spark, earlier, earlier, countries)
    after = refresh.refresh_sales_report(spark, later, changed, countries, before)
    return spark.read.parquet(before), spark.read.parquet(after), touched


def test_equals_the_report_of_all_rows(spark, odd, reports):
    _, after, _ = reports
    tables = {name: read_table(spark, odd, name) for name in (*SALES_TABLES, "country_codes")}
    whole = sales.sales_report(**tables).select(*refresh.REFRESHED_COLUMNS[:-1]).checkpoint()
    found = after.drop("refreshed")
    assert found.count() == whole.count() > 0
    assert found.exceptAll(whole).isEmpty()


def test_tells_touched_sales_and_adds_completed_ones(reports):
    before, after, touched = reports
    assert after.filter("refreshed").join(touched, "transaction", "left_anti").isEmpty()
    assert after.filter("NOT refreshed").join(touched, "transaction", "left_semi").isEmpty()
    assert not after.filter("NOT refreshed").isEmpty()
    assert before.join(after, "transaction", "left_anti").isEmpty()
    assert not after.filter("refreshed").join(before, "transaction", "left_anti").isEmpty()
