"""Queries without reference SQL, checked against brute force, exact answers or held-out accuracy."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from feedtables.operators.graph import connected_components
from feedtables.plans import graphs, risk, sales, sales_reports
from feedtables.sources.tables import read_table


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_components_match_union_find(spark, scale):
    from tests.conftest import data_root
    purchases = read_table(spark, f"{data_root()}/{scale}", "purchases")
    rows = purchases.select("buyer.ucode", F.lower(F.trim("buyer.email")).alias("e")).collect()
    nodes = {u for u, _ in rows if u is not None}
    by_email = {}
    for u, e in rows:
        if u is not None and e is not None:
            by_email.setdefault(e, []).append(u)
    pairs = [(us[0], u) for us in by_email.values() for u in us[1:]]
    want = union_find(pairs, nodes)
    got = {r["buyer_ucode"]: r["person_id"] for r in graphs.buyer_identity_resolution(purchases).collect()}
    assert got == want


def test_partner_components_match_union_find(spark, sf0001):
    lists = read_table(spark, sf0001, "commission_lists")
    newest = sales.newest_by_transaction(lists).select("transaction", "commissions.user.ucode").collect()
    nodes, pairs, count = set(), [], {}
    for t, ucodes in newest:
        us = sorted({u for u in ucodes if u is not None})
        nodes.update(us)
        pairs += [(us[0], u) for u in us[1:]]
        for u in us:
            count[u] = count.get(u, 0) + 1
    want = union_find(pairs, nodes)
    got = {r["ucode"]: (r["component"], r["transactions"]) for r in graphs.affiliate_network_components(lists).collect()}
    assert got == {u: (want[u], count[u]) for u in nodes}


def test_approx_distinct_within_five_percent(spark, sf01):
    purchases = read_table(spark, sf01, "purchases")
    approx = sales_reports.approx_distinct_buyers_by_product(purchases)
    paid = sales_reports._dated(sales.paid_current_sales(purchases))
    exact = paid.groupBy(F.col("product.id").alias("product_id"), "month").agg(
        F.count_distinct("buyer.ucode").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["product_id", "month"]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["sales"] == r["n"]
        assert abs(r["buyers"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_rank_bound(spark, sf01):
    purchases = read_table(spark, sf01, "purchases")
    got = sales_reports.approx_price_quantiles_by_product(purchases).collect()
    paid = sales.paid_current_sales(purchases).filter(F.col("purchase.price.value").isNotNull())
    values = {}
    for r in paid.select("product.id", "purchase.price.currency_code", "purchase.price.value").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        vs = sorted(values[(r["product_id"], r["currency_code"])])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(p - target) <= slack for p in positions), (r, q)


def test_risk_model_beats_chance_on_later_sales(spark, sf01):
    tables = [read_table(spark, sf01, n) for n in ("purchases", "participant_lists", "commission_lists")]
    scored = risk.refund_risk_model(*tables)
    labels = risk.risk_features(*tables).select("transaction", "label", "order_time")
    j = scored.join(labels, "transaction")
    assert j.filter(F.col("order_time") < F.lit("2026-10-01").cast("timestamp")).count() == 0
    assert j.count() == scored.count() == scored.select("transaction").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(j)
    assert auc >= 0.55


def test_long_chain_takes_few_rounds(spark):
    """A chain of 1,000 accounts, each sharing an e-mail with the next, is one component."""
    links = spark.range(1000).select(F.format_string("%05d", (F.col("id") * 7919) % 1000).alias("node"), "id")
    edges = links.selectExpr("node", "id as hub").union(links.selectExpr("node", "id + 1 as hub"))
    found = connected_components(links, edges)
    assert found.count() == 1000
    assert [r.component for r in found.select("component").distinct().collect()] == ["00000"]


def test_small_groups_of_buyers_are_counted_exactly(spark):
    """A group keeps the buyers themselves as long as they are few, so its sketch is no larger than they are."""
    sizes = {"a": 1, "b": 400, "c": 1000}
    rows = spark.createDataFrame(list(sizes.items()), "id string, n int").selectExpr("id", "explode(sequence(1, n)) AS i")
    purchases = rows.selectExpr(
        "TIMESTAMP '2026-05-01 00:00:00Z' AS fetched_at", "'APPROVED' AS request_status", "named_struct('id', id) AS product",
        "named_struct('transaction', concat(id, i), 'order_date', 1775000000000) AS purchase",
        "named_struct('ucode', if(i = 1, '', concat('buyer ', i))) AS buyer")
    found = sales_reports.approx_distinct_buyers_by_product(purchases).collect()
    assert {r.product_id: (r.buyers, r.sales) for r in found} == {name: (n, n) for name, n in sizes.items()}
