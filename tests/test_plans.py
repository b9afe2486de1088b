"""Plan shapes that matter at scale: no Python in the table jobs, partial aggregation before the shuffle,
projection-only nesting, a checked broadcast for the small dimension, pruned scans."""

from feedtables.operators.latest import latest_per_key
from feedtables.operators.nested import flatten_wide
from feedtables.plans import ads, sales, sales_reports, social
from feedtables.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_run_without_python(spark, sf01):
    def r(n):
        return read_table(spark, sf01, n)
    for df in (sales.sales_report(r("purchases"), r("participant_lists"), r("commission_lists"), r("price_details"),
                                  r("country_codes")),
               sales.sales_history(r("purchases"))[0], ads.ad_performance(r("ad_insights")),
               social.social_content(r("media_items"), r("media_details")),
               social.social_account(r("account_metrics"), r("follower_counts")),
               social.social_demographics(r("audience_breakdowns"))):
        text = plan(df)
        assert not any(p in text for p in PYTHON_NODES), text[:500]


def test_newest_row_is_combined_before_the_shuffle(spark, sf01):
    text = plan(latest_per_key(read_table(spark, sf01, "ad_insights"), ["ad_id", "date_start"], ["fetched_at"]))
    assert "partial_max" in text


def test_flattening_does_not_shuffle(spark, sf01):
    flat = sales_reports.sales_participants_flat(read_table(spark, sf01, "participant_lists"))
    text = plan(flatten_wide(read_table(spark, sf01, "ad_insights"), caps={"actions": 10}))
    assert "Exchange" not in text
    assert len(flat.columns) == 1 + 2 + 10 * 20


def test_country_dimension_is_broadcast(spark, sf01):
    df = sales.buyer_country_codes(read_table(spark, sf01, "participant_lists"), read_table(spark, sf01, "country_codes"))
    assert "BroadcastHashJoin" in plan(df) or "BroadcastExchange" in plan(df)


def read_schemas(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    text = buf.getvalue()
    return " ".join(part.split("\n")[0] for part in text.split("ReadSchema: ")[1:])


def test_reports_read_only_needed_fields(spark, sf01):
    scan = read_schemas(ads.campaign_daily_totals(read_table(spark, sf01, "ad_insights")))
    assert "actions" in scan and "video_play_curve_actions" not in scan and "cost_per_action_type" not in scan
    scan = read_schemas(sales_reports.product_monthly_revenue(read_table(spark, sf01, "purchases")))
    assert "order_date" in scan and "tracking" not in scan and "buyer" not in scan
