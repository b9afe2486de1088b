"""Nesting: wide flattening and slot nesting undo each other within the cap; CSV landings round-trip."""

import datetime as dt

from pyspark.sql import functions as F

from feedtables.operators.nested import flatten_wide, nest_slots
from feedtables.operators.sinks import csv_snapshot
from feedtables.plans import sales_reports
from feedtables.session import run_dir
from feedtables.sources.files import csv_scan
from feedtables.sources.tables import read_table


def test_flatten_then_nest_is_identity_within_cap(spark):
    df = spark.createDataFrame([("t1", [("a", 1), ("b", None)]), ("t2", []), ("t3", [("c", 3)] * 3)],
                               "id string, xs array<struct<name:string, v:int>>")
    flat = flatten_wide(df, ["xs"], caps={"xs": 2}, keep=["id"])
    assert flat.columns == ["id", "xs_1_name", "xs_1_v", "xs_2_name", "xs_2_v"]
    back = {r["id"]: [tuple(x) for x in r["xs"]] for r in nest_slots(flat, "xs", ["name", "v"], 2, "xs", keep=["id"]).collect()}
    assert back == {"t1": [("a", 1), ("b", None)], "t2": [], "t3": [("c", 3), ("c", 3)]}


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    try:
        flatten_wide(df)
    except ValueError:
        return
    raise AssertionError("collision not detected")


def test_nest_commission_slots_law(spark, sf01):
    lists = read_table(spark, sf01, "commission_lists")
    nested = sales_reports.nest_commission_slots(lists)
    expected = sales_reports.newest_by_transaction(lists).select("transaction", F.filter(F.slice(F.transform(
        "commissions", lambda e: F.struct(e["source"].alias("source"), e["commission"]["value"].alias("value"),
                                          e["commission"]["currency_code"].alias("currency_code"),
                                          e["user"]["ucode"].alias("ucode"), e["user"]["email"].alias("email"),
                                          e["user"]["name"].alias("name"))), 1, 10),
        lambda x: F.greatest(*[x[f].isNotNull().cast("int") for f in sales_reports.SLOT_FIELDS]) == 1)
        .alias("commissions"))
    assert nested.exceptAll(expected).count() == 0 and expected.exceptAll(nested).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up caption with a comma, a quote, a newline, outer spaces and an emoji
    caption = '  Aula nova, "grátis"\nlink na bio 🚀  '
    df = spark.createDataFrame([("1", caption, dt.datetime(2026, 1, 1, 7)), ("2", "", None)],
                               "id string, caption string, at timestamp")
    path = csv_snapshot(df, f"{run_dir(spark, 'test/csv')}/d")
    back = {r["id"]: r["caption"] for r in csv_scan(spark, path).collect()}
    assert back["1"] == caption


def test_sales_landing_keeps_every_column_of_the_join(spark, odd):
    """The joined landing holds all 30 + 204 + 65 + 15 columns, right-hand keys included, and one row per
    transaction present in all four extracts (counted here independently with DuckDB)."""
    import duckdb

    from feedtables.plans import landing

    manifest = {r["dataset"]: (r["columns"], r["rows"]) for r in landing.sales_landing_snapshot_job(spark, odd).collect()}
    assert {k: v[0] for k, v in manifest.items()} == {
        "history": 30, "users": 204, "commissions": 65, "price_details": 15, "commission_lines": 9, "summary": 4, "joined": 314}
    con = duckdb.connect()
    both = con.execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT purchase.transaction AS t FROM read_parquet('{odd}/purchases.parquet'))
        WHERE t IN (SELECT transaction FROM read_parquet('{odd}/participant_lists.parquet'))
          AND t IN (SELECT transaction FROM read_parquet('{odd}/commission_lists.parquet'))
          AND t IN (SELECT transaction FROM read_parquet('{odd}/price_details.parquet'))""").fetchone()[0]
    assert manifest["joined"][1] == both


def test_csv_landing_keeps_microseconds(spark):
    times = ["2026-03-04 05:06:07.000008", "2026-03-04 05:06:10"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("t"))
    path = csv_snapshot(df, f"{run_dir(spark, 'test/csv')}/times")
    read = spark.read.options(header=True).csv(path)
    assert sorted(r.t for r in read.collect()) == ["2026-03-04T05:06:07.000008", "2026-03-04T05:06:10"]
    assert read.select(F.col("t").cast("timestamp")).exceptAll(df).count() == 0


def test_a_gzipped_landing_reads_back_the_same(spark):
    # made-up rows: a wide table of mostly empty fields
    df = spark.range(500).select(F.concat(F.lit('é, "a"\n'), "id").alias("text"), *[F.lit(None).cast("string").alias(f"slot_{n}") for n in range(50)])
    root = run_dir(spark, "test/csv")
    plain, packed = csv_scan(spark, csv_snapshot(df, f"{root}/plain")), csv_scan(spark, csv_snapshot(df, f"{root}/packed", "gzip"))
    assert all(name.endswith(".csv.gz") for name in packed.inputFiles())
    assert packed.exceptAll(df).isEmpty() and packed.count() == plain.count() == 500
