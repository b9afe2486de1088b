"""Streams keep the newest row of each key over late files, repeats and restarts."""

from pyspark.sql import functions as F

from feedtables.plans import sales
from feedtables.session import run_dir
from feedtables.sources.tables import read_table
from feedtables.streaming import jobs, upsert

SCHEMA = "ad string, day string, fetched int, spend int"


def test_newest_rows_over_restarts(spark):
    """Three runs over a growing folder: later fetches win, late files with older ones lose, repeats change nothing."""
    root = run_dir(spark, "tests/newest")
    batches = [[("a", "01-05", 1, 10), ("a", "02-01", 1, 20)], [("a", "02-01", 3, 25), ("b", "02-02", 2, 5)],
               [("a", "02-01", 2, 99), ("b", "02-02", 2, 5), (None, "02-03", 1, 7)]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
        upsert.keep_newest(stream, ["ad", "day"], ["fetched"], f"{root}/table", f"{root}/checkpoint").awaitTermination()
    want = {("a", "01-05", 1, 10), ("a", "02-01", 3, 25), ("b", "02-02", 2, 5), (None, "02-03", 1, 7)}
    assert {tuple(r) for r in upsert.read_newest(spark, f"{root}/table", ["ad", "day"], ["fetched"]).collect()} == want
    # only changed keys were handed on: the late and the repeated row added nothing new
    added = spark.read.parquet(f"{root}/table")
    assert added.filter("spend = 99").count() == 0
    # a micro-batch that is repeated after a failure adds its rows again
    added.write.parquet(f"{root}/copy")
    spark.read.parquet(f"{root}/copy").write.mode("append").parquet(f"{root}/table")
    assert {tuple(r) for r in upsert.read_newest(spark, f"{root}/table", ["ad", "day"], ["fetched"]).collect()} == want


def test_history_stream_equals_the_batch_table(spark, odd):
    """All extracts in two waves by hash, so that late files hold older fetches; those without a transaction stay apart."""
    root = run_dir(spark, "tests/history")
    purchases = read_table(spark, odd, "purchases")
    for wave in (0, 1):
        rows = purchases.filter(F.pmod(F.xxhash64(*purchases.columns), F.lit(2)) == wave)
        rows.repartition(3).write.mode("append").parquet(f"{root}/landing")
        jobs.start_sales_history(spark, f"{root}/landing", purchases.schema, f"{root}/table", f"{root}/checkpoint", 2).awaitTermination()
    got, (want, rejected) = jobs.sales_history_result(spark, f"{root}/table"), sales.sales_history(purchases)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert jobs.rejected_sales(spark, f"{root}/table").count() == rejected.distinct().count() > 0
