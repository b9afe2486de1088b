"""Hand-worked cases of the business rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtables.functions import columns as C
from feedtables.operators.nested import json_leaves, pivot_metrics
from feedtables.operators.relational import lookup_code
from feedtables.plans import landing, sales, social
from feedtables.sources.api import next_token

COMMISSION = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("commission", T.StructType([T.StructField("value", T.DecimalType(18, 4)),
                                              T.StructField("currency_code", T.StringType())])),
    T.StructField("user", T.StructType([T.StructField("ucode", T.StringType()), T.StructField("email", T.StringType()),
                                        T.StructField("name", T.StringType())]))])
LISTS = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("request_status", T.StringType()),
                      T.StructField("transaction", T.StringType()), T.StructField("commissions", T.ArrayType(COMMISSION))])


def entry(source, email, value):
    return (source, (None if value is None else Decimal(value), "BRL"), ("u", email, "n"))


def test_commission_split_cases(spark):
    at = dt.datetime(2026, 1, 1)
    cases = {
        "t1": [entry("PRODUCER", "me", 70), entry("AFFILIATE", "a", 20), entry("ADDON", "b", 10)],
        "t2": [entry("PRODUCER", "p", 60), entry("COPRODUCER", "me", 30)],
        "t3": [entry("ADDON", "a", 2), entry("ADDON", "b", 3), entry("PRODUCER", "p", 40)],
        "t4": [entry("ADDON", "me", 5), entry("PRODUCER", "p", 50)],
        "t5": [entry("PRODUCER", "me", None), entry("AFFILIATE", "a", 10)],
        "t6": [entry("PRODUCER", None, 25)],
        "t7": [],
    }
    df = spark.createDataFrame([(at, "APPROVED", k, v) for k, v in cases.items()], LISTS)
    got = {r[0]: tuple(r[1:]) for r in sales.commission_split(df, "me").collect()}
    d = Decimal
    assert got["t1"] == (d(70), "BRL", d(10), d(0), d(20))
    assert got["t2"] == (d(30), "BRL", d(0), d(60), d(0))
    assert got["t3"] == (d(0), "0", d(2), d(40), d(3))
    assert got["t4"] == (d(5), "BRL", d(5), d(50), d(-5))
    assert got["t5"] == (None, "BRL", d(0), d(0), None)
    assert got["t6"] == (d(0), "0", d(0), d(25), d(0))
    assert got["t7"] == (d(0), "0", d(0), d(0), d(0))


def test_payment_mode_rules(spark):
    df = spark.createDataFrame([("SUBSCRIPTION", 1), ("INVOICE", 1), ("INVOICE", 3), (None, None),
                                ("SMART_INSTALLMENT", 2), ("BILLET_INSTALLMENT", 2), ("NOT_DEFINED", 5)],
                               "mode string, inst int")
    got = [r[0] for r in df.select(C.payment_mode_label("mode", "inst")).collect()]
    assert got == ["Assinatura", "Apenas à vista", "Outros", "Parcelado (até 12x)", "Parcelamento Inteligente",
                   "Boleto Bancário", "Outros"]


def test_payment_type_labels(spark):
    df = spark.createDataFrame([("PIX",), ("credit_card",), (None,), ("HYBRID",)], "t string")
    assert [r[0] for r in df.select(C.payment_type_label("t")).collect()] == ["Pix", "Outro", "Outro", "Híbrido"]


def test_epoch_clocks(spark):
    df = spark.createDataFrame([(1704074400000,), (0,), (None,)], "ms long")
    got = df.select(C.local_order_time("ms"), C.from_epoch_ms("ms")).collect()
    assert got[0] == (dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2024, 1, 1, 2, 0))
    assert got[1] == (None, None) and got[2] == (None, None)


def test_fee_fraction_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("9.90000000"),), (Decimal("0.00000150"),)], "p decimal(18,8)")
    got = [r[0] for r in df.select(C.percent_to_fraction("p")).collect()]
    assert got == [Decimal("0.09900000"), Decimal("0.00000002")]


def test_country_lookup_exact_and_deduplicated(spark):
    # made-up dimension with a repeated name and two names for one code
    dim = spark.createDataFrame([("Brasil", "BR"), ("Great Britain", "GB"), ("United Kingdom", "GB"),
                                 ("Namibia", "NA"), ("Singapore", "SG"), ("Singapore", "SG")], "name string, code string")
    df = spark.createDataFrame([("Brasil",), ("Great Britain",), ("Namibia",), ("Singapore",), ("brasil",), (None,)],
                               "country string")
    got = [r["country_code"] for r in lookup_code(df, "country", dim, "country_code").orderBy(
        F.col("country").asc_nulls_last()).collect()]
    assert sorted(got) == sorted(["BR", "GB", "NA", "SG", "00", "00"])


def test_first_name_wins_and_missing_is_default(spark):
    schema = "a array<struct<action_type:string, value:string>>"
    df = spark.createDataFrame([([("lead", "3"), ("lead", "9")],), (None,), ([("x", "1")] * 4 + [("lead", "7")],)], schema)
    cols = pivot_metrics("a", {"leads": "lead"}, "action_type", lambda x: x["value"].try_cast("bigint"), 0)
    assert [r[0] for r in df.select(*cols).collect()] == [3, 0, 7]


def test_story_metric_absent_is_null(spark):
    body = '{"data":[{"name":"reach","period":"lifetime","values":[{"value":5}]}]}'
    df = spark.createDataFrame([("m1", dt.datetime(2026, 1, 1), body, None)],
                               "media_id string, fetched_at timestamp, body string, error string")
    row = social.detail_metrics(df).collect()[0]
    assert row["reach"] == 5 and row["likes"] is None


def test_json_leaves():
    leaves = json_leaves('{"z":[{"b":1},{"b":null}],"e":[],"c":"x","n":1.50,"t":true,"o":{}}')
    assert leaves == [("z_1_b", "1"), ("z_2_b", None), ("c", "x"), ("n", "1.50"), ("t", "true")]
    assert json_leaves("not json") == [] and json_leaves(None) == []


def test_region_and_state_totals(spark):
    # made-up audience answer: two cities of one state and a city without a state
    results = [(["Campinas, São Paulo (state)"], 30), (["Santos, São Paulo (state)"], 12), (["Lisbon"], 5)]
    data = [(([(results,)],),)]
    schema = ("account_id string, dimension string, fetched_at timestamp, data array<struct<total_value:"
              "struct<breakdowns:array<struct<results:array<struct<dimension_values:array<string>, value:bigint>>>>>>>")
    df = spark.createDataFrame([("acc", "city", dt.datetime(2026, 3, 1, 12), data)], schema)
    rows = social.audience_rows(df).filter("dimension = 'state'").collect()
    assert [(r["label"], r["value"]) for r in rows] == [("São Paulo", 42)]


def test_calendar_length(spark):
    anchor = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10),)], "fetched_at timestamp")
    assert landing.calendar(anchor).count() == 19754


def test_metrics_and_followers_meet_only_on_exact_time(spark):
    metrics = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 2, 9), [("reach", "day", [(10, "2026-01-02T08:00:00+0000")])])],
        "account_id string, fetched_at timestamp, data array<struct<name:string, period:string, "
        "values:array<struct<value:bigint, end_time:string>>>>")
    followers = spark.createDataFrame([("a", dt.datetime(2026, 1, 2, 9), 100)],
                                      "account_id string, fetched_at timestamp, followers_count bigint")
    rows = social.social_account(metrics, followers).orderBy("date").collect()
    assert [(r["date"].hour, r["reach"], r["followers_count"]) for r in rows] == [(7, None, 100), (8, 10, None)]


def test_cursor_paging_ends_without_next():
    assert next_token({"paging": {"cursors": {"after": "x"}}}, "cursor") is None
    assert next_token({"paging": {"cursors": {"after": "x"}, "next": "u"}}, "cursor") == "x"
    assert next_token({"page_info": {"next_page_token": "t"}}, "token") == "t"
    assert next_token({"page_info": {}}, "token") is None


def test_unwrap_pages_keeps_odd_elements_and_rejects_bad_pages(spark):
    """Made-up metric answers: a float or string value is NULL on a good page; a data list holding a bare
    number is still a good page (that element gives NULL fields); everything else is a reject."""
    from feedtables.plans import unwrap

    t = dt.datetime(2026, 1, 1)
    rows = [("a", t, '{"data":[{"name":"reach","period":"day","values":[{"value":1.5}]},'
                     '{"name":"likes","period":"day","values":[{"value":7}]}]}', None),
            ("b", t, '{"data":[{"name":"reach","values":[{"value":"12"}]}]}', None),
            ("c", t, '{"data":[1, {"name":"saved","values":[]}]}', None),
            ("d", t, '{"data":{}}', None), ("e", t, "[1]", None), ("f", t, "not json", None),
            ("g", t, None, "request failed: 500"), ("h", t, '{"error":{"message":"too recent"}}', None)]
    df = spark.createDataFrame(rows, "media_id string, fetched_at timestamp, body string, error string")
    good, bad = unwrap.unwrap_pages(df)
    assert sorted(tuple(r) for r in good.select("media_id", "position", "name", "value").collect()) == [
        ("a", 1, "reach", None), ("a", 2, "likes", 7), ("b", 1, "reach", None),
        ("c", 1, None, None), ("c", 2, "saved", None)]
    assert dict(bad.select("media_id", "reason").collect()) == {
        "d": "no data array", "e": "not a JSON object", "f": "not a JSON object", "g": "request failed",
        "h": "no data array"}


def test_current_sales_settles_full_ties_the_same_way_in_any_order(spark):
    """Two made-up extracts of one sale tied on fetched_at and request_status: the greatest row of the fields
    read wins (a NULL instalment count is below any count), whatever order the rows arrive in."""
    schema = ("fetched_at timestamp, request_status string, purchase struct<transaction:string, "
              "payment:struct<installments_number:int>>, product struct<id:string>")
    t = dt.datetime(2026, 5, 1, 12, 0)
    rows = [(t, "APPROVED", ("TX1", (None,)), ("p",)), (t, "APPROVED", ("TX1", (3,)), ("p",)),
            (t - dt.timedelta(days=1), "COMPLETE", ("TX1", (9,)), ("p",))]
    for ordered in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered, schema).repartition(3)
        got = sales.current_sales(df, keep=["purchase.payment.installments_number"]).collect()
        assert [(r["transaction"], r["request_status"], r["purchase"]["payment"]["installments_number"])
                for r in got] == [("TX1", "APPROVED", 3)]


def test_join_chain_keeps_right_keys_when_asked(spark):
    from feedtables.operators.relational import join_chain

    base = spark.createDataFrame([("t1", "a")], "purchase_transaction string, purchase_status string")
    users = spark.createDataFrame([("t1", "u", "a")], "transaction string, name string, purchase_status string")
    prices = spark.createDataFrame([("t1", 5)], "transaction string, value int")
    out = join_chain(base, {"users": users, "price_details": prices}, "purchase_transaction", right_key="transaction")
    assert out.columns == ["purchase_transaction", "purchase_status", "transaction", "name",
                           "purchase_status_USERS_DUPLICATE", "transaction_PRICE_DETAILS_DUPLICATE", "value"]
    assert out.count() == 1
    shared = join_chain(base.withColumnRenamed("purchase_transaction", "transaction"), {"users": users}, "transaction")
    assert shared.columns == ["transaction", "purchase_status", "name", "purchase_status_USERS_DUPLICATE"]
