"""The business calendar adds up to its sources; gaps and days with values fill each account's span."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from feedtables.plans import ads, calendars, sales_reports, social
from feedtables.sources.tables import read_table


def test_overview_adds_up_to_its_sources(spark, sf01):
    names = ("ad_insights", "purchases", "commission_lists", "follower_counts")
    insights, purchases, lists, followers = (read_table(spark, sf01, n) for n in names)
    rows = sorted(calendars.daily_business_overview(insights, purchases, lists, followers).collect())
    days = [r.day for r in rows]
    assert days == [days[0] + dt.timedelta(n) for n in range(len(days))]
    campaigns = ads.campaign_daily_totals(insights).agg(F.sum("spend"), F.sum("leads"), F.min("day"), F.max("day")).first()
    income = sales_reports.owner_income_daily(purchases, lists).agg(
        F.sum("sales"), F.sum(F.when(F.col("currency_code") == "BRL", F.col("owner_income"))), F.min("day"), F.max("day")).first()
    known = social.follower_growth_daily(followers).agg(F.sum("followers"), F.count_distinct("day"), F.min("day"), F.max("day")).first()
    assert (sum(r.ad_spend for r in rows), sum(r.leads for r in rows)) == campaigns[:2]
    assert (sum(r.sales for r in rows), sum(r.owner_income for r in rows)) == income[:2]
    assert (sum(r.followers or 0 for r in rows), sum(r.followers is not None for r in rows)) == known[:2]
    assert (days[0], days[-1]) == (min(campaigns[2], income[2], known[2]), max(campaigns[3], income[3], known[3]))


def test_gaps_are_the_days_without_a_value(spark, odd):
    tables = [read_table(spark, odd, n) for n in ("account_metrics", "follower_counts", "audience_breakdowns")]
    spans, seen = defaultdict(set), defaultdict(set)
    for table in tables:
        for r in table.select("account_id", F.to_date("fetched_at").alias("day")).distinct().collect():
            spans[r.account_id].add(r.day)
    for r in calendars.series_days(*tables).collect():
        seen[r.account_id, r.series].add(r.day)
    expected = set()
    for account, fetched in spans.items():
        span = [min(fetched) + dt.timedelta(n) for n in range((max(fetched) - min(fetched)).days + 1)]
        for series in calendars.SERIES:
            start = None
            for day in [*span, None]:
                if day is not None and day not in seen[account, series]:
                    start = start or day
                elif start:
                    end = (day or span[-1] + dt.timedelta(1)) - dt.timedelta(1)
                    expected.add((account, series, start, end, (end - start).days + 1))
                    start = None
    found = [tuple(r) for r in calendars.social_series_gaps(*tables).collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == expected


def test_a_series_without_values_is_one_gap(spark):
    # made-up extracts: one account, fetched on the 1st and 4th, with followers on the 4th only
    at = "account_id string, fetched_at timestamp, "
    day = [dt.datetime(2026, 5, d, 12) for d in (1, 4)]
    metrics = spark.createDataFrame(
        [("a", day[0], [("reach", [(5, "2026-05-01T23:30:00-0300"), (None, "2026-05-03T07:00:00+0000")])])],
        at + "data array<struct<name string, values array<struct<value bigint, end_time string>>>>")
    followers = spark.createDataFrame([("a", day[1], 7), ("a", day[0], None)], at + "followers_count bigint")
    audience = spark.createDataFrame([], at + "dimension string")
    gaps = {(r.series, r.first_day.day, r.last_day.day, r.days) for r in calendars.social_series_gaps(metrics, followers, audience).collect()}
    whole = {(s, 1, 4, 4) for s in calendars.SERIES if s not in ("reach", "followers")}
    assert gaps == whole | {("followers", 1, 3, 3), ("reach", 1, 1, 1), ("reach", 3, 4, 2)}
