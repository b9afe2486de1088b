"""Mixing: rates, the Poisson inverse, order and odd input."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedtables.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "small")
    return spark.range(20_000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 20, "x").alias("text"),
                                      source.alias("source"), F.lit(1).alias("copies"))


def test_sources_reach_their_weights(spark, docs):
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, scale=2.0)
    assert mixed.columns == docs.columns
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert sizes[source] == pytest.approx(40_000 * share, rel=0.05)
    again = mixing.mix(docs, weights, scale=2.0)
    assert again.exceptAll(mixed).count() == 0


def test_repeats_follow_the_distribution(docs):
    counts = mixing.mix(docs).filter("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    rate = {r.source: r.rate for r in mixing.rates(docs).collect()}["small"]
    steps = [0.0, *mixing.poisson_steps(rate)]
    for row in counts:
        if row[0] < 4:
            assert row[1] / 6000 == pytest.approx(steps[row[0] + 1] - steps[row[0]], abs=0.03)


def test_order_is_random(docs):
    ids = [r.doc_id for r in mixing.mix(docs).select("doc_id").limit(1000).collect()]
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:], strict=False)) / 999 < 0.6


def test_large_means():
    steps = mixing.poisson_steps(5000.0)
    assert 4990 < sum(p <= 0.5 for p in steps) < 5010
    assert mixing.poisson_steps(0.0) == []


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (2, "text", "b"), (2, "text", "b")],
                                "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix(odd, scale=5.0).collect()} <= {2}
    assert mixing.mix(odd.limit(0)).collect() == []
    assert mixing.mix(odd.filter("doc_id = 1")).collect() == []


def test_copies_equal_the_inverse_of_the_distribution(spark, docs):
    """Every document's copies, from sizes counted in Python and a sum of Poisson probabilities."""
    rows = docs.filter("doc_id < 3000").select("doc_id", "source", "text", F.xxhash64(F.xxhash64(F.lit(17), "doc_id", "text")).alias("hash")).collect()
    chars = Counter()
    for r in rows:
        chars[r.source] += len(r.text)
    flat = {source: size**0.7 for source, size in chars.items()}
    expected = {}
    for r in rows:
        mean = flat[r.source] / sum(flat.values()) * sum(chars.values()) / chars[r.source]
        u = ((r.hash % 2**64 >> 11) + 0.5) / 2**53
        copies, reached = 0, math.exp(-mean)
        while reached <= u:
            copies += 1
            reached += math.exp(-mean) * mean**copies / math.factorial(copies)
        if copies:
            expected[r.doc_id] = copies
    mixed = mixing.mix(docs.filter("doc_id < 3000"))
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == expected


def test_texts_are_not_shuffled_by_source(docs):
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
