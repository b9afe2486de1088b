"""Wide sales tables and the table of commission lines, which has no limit on the length of a list."""

from pyspark.sql import functions as F

from feedtables.operators.merge import replace_groups
from feedtables.plans import sales_reports
from feedtables.sources.tables import read_table


def test_long_lists_keep_every_entry(spark, sf0001):
    lists = read_table(spark, sf0001, "commission_lists")
    entry = "named_struct('source', concat('s', i), 'commission', commissions[0].commission, 'user', commissions[0].user)"
    long = lists.filter("size(commissions) > 0").limit(1).withColumn("transaction", F.lit("long")).withColumn(
        "commissions", F.expr(f"transform(sequence(1, 12), i -> {entry})").cast(lists.schema["commissions"].dataType))
    rows = sales_reports.sales_commission_lines(long).orderBy("position").collect()
    assert [(r.position, r.source) for r in rows] == [(i, f"s{i}") for i in range(1, 13)]
    assert sales_reports.sales_commission_lines(long.withColumn("commissions", F.slice("commissions", 1, 0))).count() == 0


def test_newer_list_leaves_no_old_lines(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 1)], "transaction string, position int")
    lines = spark.createDataFrame([("a", 1), ("d", 1)], "transaction string, position int")
    groups = spark.createDataFrame([("a",), ("a",), ("b",), ("d",)], "transaction string")
    found = replace_groups(stored, lines, groups, ["transaction"]).collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("c", 1), ("d", 1)]


def test_wide_tables_end_with_the_status(spark, sf0001):
    for job, width in ((sales_reports.sales_commissions_table_job, 65), (sales_reports.sales_participants_table_job, 204)):
        columns = job(spark, sf0001).columns
        assert len(columns) == width and columns[-1] == "purchase_status"
