"""Sale versions rebuild the history of any day; partner balances equal the commissions of sales that are paid now."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedtables.plans import ledger, sales
from feedtables.plans.sales_reports import commission_entries
from feedtables.sources.tables import read_table


@pytest.fixture(scope="module")
def purchases(spark, odd):
    return read_table(spark, odd, "purchases")


def test_versions_at_an_instant_are_the_history_of_that_time(purchases):
    versions, quarantine = (t.checkpoint() for t in ledger.sales_history_versions(purchases))
    assert quarantine.count() == purchases.filter("purchase.transaction IS NULL").count() > 0
    assert versions.groupBy("purchase_transaction", "valid_from").count().filter("count > 1").isEmpty()
    some = purchases.orderBy("fetched_at").select(F.col("fetched_at").cast("string")).distinct().orderBy("fetched_at").collect()
    for instant in (some[0][0], some[len(some) // 3][0], "2026-07-15 12:00:00", some[-1][0]):
        at = F.lit(instant).cast("timestamp_ntz")
        held = versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        held = held.select(*sales.HISTORY_COLUMNS)
        then, _ = sales.sales_history(purchases.filter(F.col("fetched_at") <= F.lit(instant).cast("timestamp")))
        then = then.checkpoint()
        assert held.count() == then.count() > 0
        assert held.exceptAll(then).isEmpty(), instant


def test_neighbouring_versions_differ(purchases):
    rows = ledger.sales_history_versions(purchases)[0].orderBy("purchase_transaction", "valid_from").collect()
    neighbours = [(a, b) for a, b in zip(rows, rows[1:]) if a.purchase_transaction == b.purchase_transaction]
    assert neighbours and all(a.valid_to == b.valid_from and a[:30] != b[:30] for a, b in neighbours)


def test_statements_equal_a_replay_of_all_extracts(spark, odd, purchases):
    lists = read_table(spark, odd, "commission_lists")
    status = defaultdict(dict)
    for r in purchases.select("purchase.transaction", "fetched_at", "request_status").filter("transaction IS NOT NULL").collect():
        status[r.transaction][r.fetched_at] = max(r.request_status, status[r.transaction].get(r.fetched_at, ""))
    owed = defaultdict(list)
    for r in commission_entries(lists).filter("ucode IS NOT NULL").collect():
        owed[r.transaction].append((r.ucode, r.currency_code, r.value or Decimal(0)))
    months, balances = {}, defaultdict(Decimal)
    for transaction, seen in status.items():
        paid = False
        for at in sorted(seen):
            if (seen[at] in ("APPROVED", "COMPLETE")) != paid:
                paid = not paid
                for ucode, currency, value in owed[transaction]:
                    months.setdefault((ucode, currency, at.strftime("%Y-%m-01")), [Decimal(0), Decimal(0)])[0 if paid else 1] += value
        for ucode, currency, value in owed[transaction]:
            balances[ucode, currency] += value if paid else 0
    found = ledger.partner_payout_statements(purchases, lists).collect()
    assert {(r.ucode, r.currency_code, str(r.month)): [r.earned, r.reversed] for r in found} == months and len(found) == len(months)
    last = {(r.ucode, r.currency_code): r.balance for r in sorted(found, key=lambda r: r.month)}
    assert last == {k: balances[k] for k in last} and any(r.reversed for r in found)
