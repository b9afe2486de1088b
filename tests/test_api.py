"""API sources against endpoints that the tests make up: windows, reports and detail requests."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedtables.session import run_dir
from feedtables.sources import api

HOUR = 3_600_000


class Orders:
    """Serves orders by status and time, two to a page, and notes each request in a file."""

    def __init__(self, log, orders, broken=""):
        self.log, self.orders, self.broken = log, orders, broken

    def get(self, key, request):
        with open(self.log, "a") as log:
            log.write(f"{key} {request}\n")
        start, end, token = re.fullmatch(r"from=(\d+)&to=(\d*)&page-(\w+)", request).groups()
        found = [o for o in self.orders if o["status"] == key and int(start) <= o["at"] <= int(end or 2**62)]
        at = 0 if token == "start" else int(token)
        page = {"items" if key != self.broken else "error": found[at:at + 2], "page_info": {"next_page_token": str(at + 2) if at + 2 < len(found) else None}}
        return api.Response(200, json.dumps(page))


def test_windows_read_each_record_and_page_once(spark, tmp_path):
    january, february = 1_767_225_600_000, 1_769_904_000_000       # the first instants of both months, UTC
    times = [january, january + HOUR, january + 2 * HOUR, february - 1, february, february + 1]
    orders = [{"status": status, "at": at} for status in ("PAID", "OPEN") for at in times]
    slices = spark.createDataFrame([("PAID",), ("OPEN",), ("NONE",)], "slice string")
    windows = api.month_windows(slices, "2026-01-01", "2026-03-01")
    assert windows.count() == 6
    log = tmp_path / "requests"
    pages = api.land_pages(api.window_scan(windows, Orders(str(log), orders), "token", "items", 3, 1000), run_dir(spark, "tests/windows"))
    records = F.json_array_length(F.get_json_object("body", "$.items"))
    read = pages.groupBy("slice", F.month("window_start").alias("month")).agg(F.sum(records).alias("n"), F.count("*").alias("pages")).collect()
    assert {tuple(r) for r in read} == {("PAID", 1, 4, 2), ("PAID", 2, 2, 1), ("OPEN", 1, 4, 2), ("OPEN", 2, 2, 1), ("NONE", 1, 0, 1), ("NONE", 2, 0, 1)}
    asked = Counter(log.read_text().splitlines())
    assert len(asked) == 8 and set(asked.values()) == {1}


def test_a_bad_page_fails_the_scan(spark, tmp_path):
    windows = api.month_windows(spark.createDataFrame([("PAID",)], "slice string"), "2026-01-01", "2026-02-01")
    pages = api.window_scan(windows, Orders(str(tmp_path / "log"), [], broken="PAID"), "token", "items", 1, 1000)
    with pytest.raises(Exception, match="has no list 'items'"):
        api.land_pages(pages, run_dir(spark, "tests/bad-page"))


def test_readers_share_the_rate(monkeypatch):
    clock = [0.0]
    monkeypatch.setattr(api.time, "monotonic", lambda: clock[0])
    monkeypatch.setattr(api.time, "sleep", lambda seconds: clock.__setitem__(0, clock[0] + seconds))
    paced = api.Paced(Orders("/dev/null", []), pause=0.5)
    for _ in range(5):
        paced.get("PAID", "from=0&to=1&page-start")
    assert clock[0] == pytest.approx(2.0)


def answers(spark, keys, pages=1):
    """Made-up answers for each key, with the key in the body; several pages are chained by cursors."""
    def body(key, page):
        return json.dumps({"data": [key], "paging": {"cursors": {"after": f"{page + 1:03}"}, "next": "more" if page + 1 < pages else None}})
    rows = [(key, f"page-{f'{page:03}' if page else 'start'}", 200, body(key, page), None) for key in keys for page in range(pages)]
    return spark.createDataFrame(rows, "key string, request string, status int, body string, error string")


def test_paged_slices_are_handed_on_page_by_page(spark):
    folder, slices = run_dir(spark, "tests/slices"), [f"slice {n}" for n in range(150)]
    api.store_answers(answers(spark, slices, pages=3), folder, 8)
    reader = api.PagedApiReader({"slices": ",".join(slices), "paging": "cursor", "transport": "table", "root": folder})
    parts = reader.partitions()
    assert len(parts) == api.MOST_READERS and sorted(key for part in parts for key in part.value) == sorted(slices)
    batches = list(reader.read(parts[0]))
    assert [batch.num_rows for batch in batches] == [1] * 3 * len(parts[0].value)
    read = api.paged_scan(spark, slices, "cursor", transport="table", root=folder).groupBy("slice").count().collect()
    assert {tuple(r) for r in read} == {(key, 3) for key in slices}


def test_stored_answers_are_read_in_parts(spark, monkeypatch):
    folder, keys = run_dir(spark, "tests/answers"), [f"key-{n:04}" for n in range(500)]
    api.store_answers(answers(spark, reversed(keys)), folder, 20)
    reads, read = [], api.TableTransport._read
    monkeypatch.setattr(api.TableTransport, "_read", lambda self, *at: reads.append(at) or read(self, *at))
    endpoint = api.TableTransport(folder)
    for key in keys:
        assert json.loads(endpoint.get(key, "page-start").body)["data"] == [key]
        assert sum(map(len, endpoint.held.values())) <= 40
    assert len(reads) == len(set(reads)) == len(endpoint.groups) >= 25
    assert {endpoint.get(key, "page-start").status for key in ("", "key-0001x", "zzz")} == {404}


class Reports:
    """Reports that need several looks at their status; ``ends`` gives the last status of some."""

    def __init__(self, looks=2, **ends):
        self.looks, self.ends, self.asked = looks, ends, Counter()

    def get(self, key, request):
        self.asked[key, request] += 1
        if request == "submit":
            return api.Response(200, json.dumps({"report_run_id": f"id-{key}"}))
        if self.ends.get(key) == "unreadable":
            return api.Response(500, None, "server error")
        done = self.asked[key, request] > self.looks and self.ends.get(key) != "never"
        return api.Response(200, json.dumps({"async_status": self.ends.get(key, api.REPORT_DONE) if done else "Job Running"}))


def test_reports_are_submitted_once(tmp_path):
    ids = api.ReportIds(f"file://{tmp_path}/ids")
    reports = Reports()
    first = api.wait_for_reports(["a", "b/c"], reports, ids, 0, 60)
    assert next(first) == "a"                  # the task is lost here, and another one repeats its work
    assert sorted(api.wait_for_reports(["a", "b/c"], reports, ids, 0, 60)) == ["a", "b/c"]
    assert reports.asked["a", "submit"] == reports.asked["b/c", "submit"] == 1
    assert ids.get("b/c") == "id-b/c"


@pytest.mark.parametrize("end, message", [("Job Failed", "ended with Job Failed"), ("Job Skipped", "ended with Job Skipped"),
                                          ("never", "in time"), ("unreadable", "can't be read")])
def test_reports_that_fail_the_scan(tmp_path, end, message):
    with pytest.raises(RuntimeError, match=message):
        list(api.wait_for_reports(["a", "b"], Reports(b=end), api.ReportIds(f"file://{tmp_path}/ids"), 0, 0.05))


def test_reports_are_asked_for_in_ranges_of_keys(spark):
    folder, keys = run_dir(spark, "tests/reports"), [f"campaign-{n:03}" for n in range(200)]
    control = spark.createDataFrame(keys, "string").selectExpr("value AS key", "explode(map('submit', '{\"report_run_id\": \"r\"}', "
                                                               "'status', '{\"async_status\": \"Job Completed\"}')) AS (request, body)")
    control = control.selectExpr("key", "request", "200 AS status", "body", "CAST(NULL AS string) AS error")
    api.store_answers(answers(spark, keys).union(control), folder, 10)
    pages = api.report_scan(control, "key", 4, api.TableTransport(folder), f"{folder}-ids").withColumn("task", F.spark_partition_id())
    ranges = sorted(tuple(r) for r in pages.groupBy("task").agg(F.min("slice"), F.max("slice"), F.count("*")).collect())
    assert len(ranges) > 1 and sum(r[3] for r in ranges) == 200
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


class Details:
    """Answers keys that start with ``ok``; keys that start with ``late`` at the third attempt only."""

    def get(self, key, request):
        good = key.startswith("ok") or key.startswith("late") and request == "attempt-2"
        return api.Response(200, "{}") if good else api.Response(400, None, "no metrics")


def test_details_of_posts_and_stories(spark):
    rows = [(f"ok-{i}", "POST") for i in range(50)] + [("late", "POST"), ("late", "POST"), ("gone", "STORY")]
    keys = spark.createDataFrame(rows, "id string, kind string")
    found = {r.id: r for r in api.fetch_per_key(keys, ["id", "kind"], F.col("kind") == "POST", Details(), open_requests=4).collect()}
    assert len(found) == 52 and found["late"].attempt == 2
    assert (found["gone"].body, found["gone"].error) == (None, "no metrics")
    with pytest.raises(Exception, match="details of 'gone' failed"):
        api.fetch_per_key(keys, ["id", "kind"], F.lit(True), Details()).collect()


def test_details_are_asked_for_by_several_tasks(spark):
    keys = spark.createDataFrame([(f"ok-{i:04}",) for i in range(5000)], "id string")
    found = api.fetch_per_key(keys, ["id"], F.lit(True), Details(), readers=4).withColumn("task", F.spark_partition_id())
    tasks = found.groupBy("task").count().collect()
    assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 5000


class Fragile(Orders):
    """Orders that can't be read while the file ``down`` exists."""

    def __init__(self, log, orders, down):
        super().__init__(log, orders)
        self.down = down

    def get(self, key, request):
        from pathlib import Path
        return api.Response(500, None, "server error") if Path(self.down).exists() else super().get(key, request)


def test_a_stream_reads_on_from_its_position(spark, tmp_path):
    orders = [{"status": status, "at": at} for status in ("PAID", "OPEN") for at in (0, 0, 0, HOUR - 1, HOUR, 2 * HOUR, 3 * HOUR, 3 * HOUR)]
    down, folder = tmp_path / "down", run_dir(spark, "tests/followed")
    endpoint = Fragile(str(tmp_path / "log"), orders, str(down))

    def follow(until, slices):
        pages = api.follow_slices(spark, "orders", endpoint, lambda: slices, lambda: until, 0, "items", width=HOUR)
        query = pages.writeStream.format("parquet").option("checkpointLocation", f"{folder}/position").start(f"{folder}/pages")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def read():
        times = F.from_json("body", "items array<struct<status string, at long>>")["items"]
        return sorted(tuple(r[0]) for r in spark.read.parquet(f"{folder}/pages").select(F.explode(times)).collect())

    def expected(until, *slices):
        return sorted((o["status"], o["at"]) for o in orders if o["at"] < until and o["status"] in slices)

    follow(HOUR, ["PAID"])
    assert read() == expected(HOUR, "PAID")
    down.touch()
    with pytest.raises(Exception, match="server error"):
        follow(3 * HOUR, ["PAID", "OPEN"])
    assert read() == expected(HOUR, "PAID")
    down.rename(tmp_path / "up")
    follow(3 * HOUR, ["PAID", "OPEN"])
    follow(3 * HOUR + 1, ["PAID", "OPEN"])
    assert read() == expected(4 * HOUR, "PAID", "OPEN")
