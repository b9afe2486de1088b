"""The stored warehouse: equal to one run over all rows, repeatable, and untouched by a failed run."""

import datetime

import pytest
from pyspark.sql import functions as F

from feedtables.plans import ads, sales, social, warehouse
from feedtables.session import run_dir
from feedtables.sources.tables import read_table

LATER = "fetched_at >= TIMESTAMP '2026-07-01 00:00:00Z'"


@pytest.fixture(scope="module")
def merged(spark, odd):
    """A warehouse built in two runs, with both reports and all extracts."""

    def extracts(name):
        return read_table(spark, odd, name)

    root = run_dir(spark, "test-warehouse")
    first = warehouse.merge_run(spark, root, lambda n: extracts(n).filter(f"NOT {LATER}")).collect()
    second = warehouse.merge_run(spark, root, lambda n: extracts(n).filter(LATER)).collect()
    return root, extracts, first, second


def test_equals_one_run_over_all_rows(spark, merged):
    root, extracts, _, _ = merged
    whole = {
        "sales_history": sales.sales_history(extracts("purchases"))[0],
        "sales_price_details": sales.sales_price_details(extracts("price_details"), extracts("commission_lists")),
        "social_account": social.social_account(extracts("account_metrics"), extracts("follower_counts")),
        "social_demographics": social.social_demographics(extracts("audience_breakdowns")),
    }
    for name, table in whole.items():
        stored = warehouse.read_stored(spark, root, name)
        assert table.exceptAll(stored).count() == 0, name
        extra = stored.exceptAll(table)            # only rows whose key is gone from the extracts' newest records
        assert extra.join(table, warehouse._same_key(extra, table, warehouse.TABLES[name].keys), "left_semi").count() == 0, name
    # these two have extracts that tie in time and differ, where any of them may be kept
    for name, table in {"ad_performance": ads.ad_performance(extracts("ad_insights")),
                        "social_content": social.social_content(extracts("media_items"), extracts("media_details"))}.items():
        keys = warehouse.TABLES[name].keys
        stored = warehouse.read_stored(spark, root, name)
        assert table.select(*keys).exceptAll(stored.select(*keys)).count() == 0
        assert table.exceptAll(stored).count() <= 0.02 * table.count(), name


def test_reports_add_up(merged):
    _, _, first, second = merged
    assert {r.table_name for r in first} == set(warehouse.TABLES)
    before = {r.table_name: r for r in first}
    for row in second:
        assert before[row.table_name].total == row.stored and row.total == row.stored + row.inserted
        assert row.inserted > 0 and 0 <= row.changed <= row.stored
    assert all((r.stored, r.changed) == (0, 0) and r.inserted == r.total for r in first)


def test_same_rows_again_change_nothing(spark, merged):
    root, extracts, _, second = merged
    again = warehouse.merge_run(spark, root, extracts).collect()
    totals = {r.table_name: r.total for r in second}
    assert {r.table_name: (r.stored, r.inserted, r.changed, r.total) for r in again} == {n: (t, 0, 0, t) for n, t in totals.items()}


def test_a_failed_run_leaves_all_tables(spark, merged):
    root, extracts, _, _ = merged
    before = {name: warehouse.read_stored(spark, root, name).inputFiles() for name in warehouse.TABLES}
    broken = F.when(F.col("impressions").isNotNull(), F.raise_error(F.lit("unreadable")).cast("string"))

    def failing(name):
        return extracts(name).withColumn("impressions", broken) if name == "ad_insights" else extracts(name)

    with pytest.raises(Exception, match="unreadable"):
        warehouse.merge_run(spark, root, failing)
    assert before == {name: warehouse.read_stored(spark, root, name).inputFiles() for name in warehouse.TABLES}


def test_changes_compare_nulls_as_equal(spark):
    schema = "k string, a int, b double"
    before = spark.createDataFrame([("x", None, 1.0), ("y", 1, 2.0), (None, 3, None)], schema)
    after = spark.createDataFrame([("x", None, 1.0), ("y", None, 2.0), (None, 3, None), ("z", 1, 1.0)], schema)
    assert tuple(warehouse.changes(before, after, ["k"]).first()) == (3, 1, 1, 4)
    assert tuple(warehouse.changes(None, after.limit(0), ["k"]).first()) == (0, 0, 0, 0)


def test_a_value_that_moves_to_the_next_column_is_a_change(spark):
    schema = "k string, a int, b int"
    before = spark.createDataFrame([("x", None, 1), (None, 2, None), (None, 3, None)], schema)
    after = spark.createDataFrame([("x", 1, None), (None, 3, None), (None, 2, None)], schema)
    assert tuple(warehouse.changes(before, after, ["k"]).first()) == (3, 0, 1, 3)


def test_audience_responses_are_shuffled_before_their_lists_become_rows(spark):
    result = "struct<dimension_values:array<string>,value:bigint>"
    schema = f"account_id string, dimension string, fetched_at timestamp, data array<struct<total_value:struct<breakdowns:array<struct<results:array<{result}>>>>>>"
    cities = [(["Recife, Norte (state)"], 3), (["Olinda, Norte (state)"], 4), (["Olinda, Norte (state)"], 9), (["Natal"], 5)]
    day = datetime.datetime(2026, 3, 4, 5)
    rows = social.audience_rows(spark.createDataFrame([("a", "city", day, [(([(cities,)],),)])], schema))
    assert {(r.dimension, r.label, r.value) for r in rows.collect()} == {
        ("city", "Recife, Norte (state)", 3), ("city", "Olinda, Norte (state)", 4), ("city", "Natal", 5), ("state", "Norte", 7)}
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1
