"""Products bought together against a brute-force count; the repeat-purchase score against what buyers did later."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedtables.plans import buyers
from feedtables.sources.tables import read_table


def brute_force(owned):
    baskets = {}
    for buyer, product in owned:
        baskets.setdefault(buyer, set()).add(product)
    owners = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    return {(a, b, owners[a], owners[b], n, round(n * len(baskets) / (owners[a] * owners[b]), 9)) for (a, b), n in both.items()}


@pytest.mark.parametrize("block", [buyers.BASKET_BLOCK, 3])
def test_affinity_equals_a_count_of_all_baskets(spark, odd, block):
    purchases = read_table(spark, odd, "purchases")
    # one buyer owns everything
    everything = (purchases.filter("product.id IS NOT NULL").dropDuplicates(["product"]).withColumns({
        "buyer": F.col("buyer").withField("ucode", F.lit("owns-everything")), "request_status": F.lit("COMPLETE"),
        "purchase": F.col("purchase").withField("transaction", F.concat(F.lit("all-"), "product.id"))}))
    rows = purchases.unionByName(everything).checkpoint()
    owned = {tuple(r) for r in buyers.owned_products(rows).collect()}
    assert len([1 for buyer, _ in owned if buyer == "owns-everything"]) == purchases.select("product.id").distinct().count()
    found = [(*r[:5], round(r.lift, 9)) for r in buyers.product_affinity(rows, block).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(owned)


def area_under_curve(scored):
    """Chance that a buyer who came back scores above one who didn't; equal scores count half."""
    ordered, below, won = sorted(scored), 0, 0.0
    for score in sorted({s for s, _ in ordered}):
        labels = [label for s, label in ordered if s == score]
        won += sum(labels) * (below + (len(labels) - sum(labels)) / 2)
        below += len(labels) - sum(labels)
    return won / (below * (len(ordered) - below))


def test_repeat_score_tells_who_comes_back_and_ignores_later_rows(spark, sf01):
    purchases = read_table(spark, sf01, "purchases")
    scores = {r.buyer_ucode: r.score for r in buyers.repeat_purchase_model(purchases).collect()}
    paid = purchases.filter("request_status IN ('APPROVED', 'COMPLETE') AND buyer.ucode IS NOT NULL")
    later = F.col("fetched_at") >= F.lit("2026-10-01 00:00:00+00:00").cast("timestamp")
    known = {r.ucode for r in paid.filter(~later).select("buyer.ucode").distinct().collect()}
    came_back = {r.ucode for r in paid.filter("purchase.order_date >= 1790812800000").select("buyer.ucode").distinct().collect()}
    assert set(scores) == known and all(0 <= s <= 1 for s in scores.values())
    assert len(known & came_back) >= 100
    assert area_under_curve([(s, int(b in came_back)) for b, s in scores.items()]) >= 0.55
    changed = purchases.withColumn("request_status", F.when(later, F.lit("APPROVED")).otherwise(F.col("request_status")))
    again = {r.buyer_ucode: r.score for r in buyers.repeat_purchase_model(changed).collect()}
    assert again.keys() == scores.keys() and all(again[b] == pytest.approx(s, abs=1e-9) for b, s in scores.items())


def test_no_earlier_outcome_scores_all_alike(spark, odd):
    one = read_table(spark, odd, "purchases").filter("request_status = 'COMPLETE' AND fetched_at < '2026-02-01'")
    assert {r.score for r in buyers.repeat_purchase_model(one).collect()} <= {0.5}
