"""Web API sources: paged endpoints, asynchronous reports and per-key detail requests.

Requests go through a *transport*: ``HttpTransport`` for a live API, or ``RecordedTransport`` for answers
recorded as files (``<root>/key=<key>/request=<request>/part-*``, one JSON line ``{"status", "body",
"error"}``), which makes runs reproducible and testable offline. ``TableTransport`` does the same for any number of
answers, kept in one Parquet table. Executors issue the requests; Spark partitions bound the concurrency; the driver
only plans.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = "slice string, page int, body string"

# Characters escaped in a partition folder name (Hive style: %XX, upper-case hex).
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


def escape_path_name(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


@dataclass
class Response:
    status: int
    body: str | None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.status == 200 and self.error is None and self.body is not None


class RecordedTransport:
    """Answers requests from recorded responses (any filesystem pyarrow can open)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def get(self, key: str, request: str) -> Response:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(self.root)
        folder = f"{base}/key={escape_path_name(key)}/request={escape_path_name(request)}"
        try:
            infos = filesystem.get_file_info(pafs.FileSelector(folder))
        except (FileNotFoundError, OSError):
            return Response(404, None, f"no recorded answer for {key} {request}")
        for info in sorted(infos, key=lambda i: i.path):
            name = info.path.rsplit("/", 1)[-1]
            if info.type != pafs.FileType.File or name.startswith(("_", ".")):
                continue
            with filesystem.open_input_stream(info.path) as f:
                for line in f.read().decode("utf-8").splitlines():
                    if line.strip():
                        rec = json.loads(line)
                        return Response(int(rec.get("status", 200)), rec.get("body"), rec.get("error"))
        return Response(404, None, f"no recorded answer for {key} {request}")


def store_answers(answers: DataFrame, folder: str, together: int) -> None:
    """Write answers ``(key, request, status, body, error)`` as a table for :class:`TableTransport`, in the order of their
    requests. ``together`` answers are read at a time: few where they are long."""
    named = answers.select(F.concat_ws(" ", "key", "request").alias("name"), "status", "body", "error")
    named.repartitionByRange("name").sortWithinPartitions("name").write.option("parquet.block.row.count.limit", together).parquet(folder)


class TableTransport:
    """Answers requests from a table that :func:`store_answers` wrote.

    A process holds the first name of each row group and the two row groups that it read last, so its memory doesn't grow
    with the answers. Requests in the order of their keys read each row group about once.
    """

    def __init__(self, root: str):
        self.root, self.groups, self.held = root, None, {}

    def _row_groups(self) -> list[tuple[str, str, int]]:
        from pyarrow import fs, parquet

        filesystem, folder = fs.FileSystem.from_uri(self.root)
        found = []
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            if info.path.endswith(".parquet"):
                footer = parquet.read_metadata(info.path, filesystem=filesystem)
                found += [(footer.row_group(n).column(0).statistics.min, info.path, n) for n in range(footer.num_row_groups)]
        return sorted(found)

    def _read(self, path: str, group: int) -> dict[str, Response]:
        from pyarrow import fs, parquet

        filesystem, _ = fs.FileSystem.from_uri(self.root)
        with filesystem.open_input_file(path) as file:
            rows = parquet.ParquetFile(file).read_row_group(group, use_threads=False).to_pylist()
        return {row.pop("name"): Response(**row) for row in rows}

    def get(self, key: str, request: str) -> Response:
        name = f"{key} {request}"
        if self.groups is None:
            self.groups = self._row_groups()
        at = bisect_right(self.groups, name, key=lambda group: group[0]) - 1
        answers = self.held.get(at)
        if answers is None:
            answers = self._read(*self.groups[at][1:]) if at >= 0 else {}
            self.held = dict([*self.held.items()][-1:]) | {at: answers}
        return answers.get(name) or Response(404, None, f"no stored answer for {name}")


class HttpTransport:
    """GET ``url`` formatted with ``key`` and ``request``; ``pause`` seconds between calls of one task."""

    def __init__(self, url: str, headers: dict | None = None, pause: float = 0.0, timeout: float = 60.0):
        self.url, self.headers, self.pause, self.timeout = url, headers or {}, pause, timeout

    def get(self, key: str, request: str) -> Response:
        import urllib.error
        import urllib.parse
        import urllib.request

        if self.pause:
            time.sleep(self.pause)
        url = self.url.format(key=urllib.parse.quote(key), request=urllib.parse.quote(request))
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, r.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return Response(e.code, e.read().decode("utf-8", "replace"), f"HTTP {e.code}")


def transport_from(options: dict):
    kind = options.get("transport", "recorded")
    if kind == "recorded":
        return RecordedTransport(options["root"])
    if kind == "table":
        return TableTransport(options["root"])
    if kind == "http":
        return HttpTransport(options["url"], json.loads(options.get("headers", "{}")),
                             float(options.get("pause", "0")))
    raise ValueError(f"unknown transport {kind!r}")


def next_token(doc: dict, paging: str) -> str | None:
    """Token paging ends without ``page_info.next_page_token``; cursor paging follows ``cursors.after``
    while ``paging.next`` exists; single-page endpoints have no next page."""
    if paging == "token":
        return (doc.get("page_info") or {}).get("next_page_token") or None
    if paging == "cursor":
        p = doc.get("paging") or {}
        return (p.get("cursors") or {}).get("after") if p.get("next") else None
    return None


def follow_pages(transport, key: str, paging: str, within: str = "", records_field: str | None = None) -> Iterator[tuple[int, str]]:
    """Every page of one slice, in order. A page chain is sequential; a token seen twice is an error, and so is a page
    without a list of records where ``records_field`` names it. ``within`` precedes the page in each request."""
    token, page, seen = None, 0, set()
    while True:
        resp = transport.get(key, f"{within}page-{token or 'start'}")
        if not resp.ok:
            raise RuntimeError(f"page {page} of {key!r} failed: {resp.error or resp.status}")
        doc = json.loads(resp.body)
        if records_field is not None and not isinstance(doc.get(records_field), list):
            raise RuntimeError(f"page {page} of {key!r} has no list {records_field!r}")
        yield page, resp.body
        token = next_token(doc, paging)
        if not token:
            return
        if token in seen:
            raise RuntimeError(f"page token {token!r} of {key!r} repeats")
        seen.add(token)
        page += 1


# --- paged endpoints: a Python data source that reads slices side by side ---------------------------------

MOST_READERS = 64


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")`` with options ``slices`` (comma-separated), ``paging`` (token,
    cursor or single) and the transport options. Rows: ``(slice, page, body)``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        slices = [s for s in self.options["slices"].split(",") if s]
        return [InputPartition(slices[n::MOST_READERS]) for n in range(min(len(slices), MOST_READERS))]

    def read(self, partition: InputPartition):
        """Each page is a batch of its own: from single rows Spark would gather thousands of pages before it hands them on."""
        import pyarrow as pa

        schema = pa.schema([("slice", pa.string()), ("page", pa.int32()), ("body", pa.string())])
        transport = transport_from(self.options)
        for key in partition.value:
            for page, body in follow_pages(transport, key, self.options.get("paging", "token")):
                yield pa.RecordBatch.from_pydict({"slice": [key], "page": [page], "body": [body]}, schema)


def paged_scan(spark: SparkSession, slices: list[str], paging: str, **transport_options) -> DataFrame:
    """All pages of every slice, as ``(slice, page, body)`` rows."""
    spark.dataSource.register(PagedApiDataSource)
    return (spark.read.format("paged_api").option("slices", ",".join(slices)).option("paging", paging)
            .options(**transport_options).load())


def land_pages(pages: DataFrame, path: str) -> DataFrame:
    """Request the pages once, store them in the new folder ``path`` and read them from there. A scan that fails leaves no
    finished folder, so earlier extracts stay in use. Row groups are small, since a reader holds all pages of one."""
    pages.write.option("parquet.block.size", 16 << 20).parquet(path)
    return pages.sparkSession.read.parquet(path)


# --- time windows ----------------------------------------------------------------------------------------

def month_windows(slices: DataFrame, since: str, until: str) -> DataFrame:
    """``slices(slice)`` times the calendar months from ``since`` up to, not including, ``until`` (UTC days):
    ``(slice, window_start, window_end)``."""
    first, end = (F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in (since, until))
    months = F.sequence(first, end - F.expr("INTERVAL 1 MICROSECOND"), F.expr("INTERVAL 1 MONTH"))
    starts = slices.select("slice", F.explode(months).alias("window_start"))
    return starts.withColumn("window_end", F.least(F.col("window_start") + F.expr("INTERVAL 1 MONTH"), end))


def window_request(start: Column, end: Column) -> Column:
    """The part of a request that limits it to a window, in epoch milliseconds. The last one named lies before ``end``,
    so a record on the edge of two windows belongs to the later one only. Without ``end`` the window is open."""
    last = F.coalesce((F.unix_millis(end) - 1).cast("string"), F.lit(""))
    return F.concat(F.lit("from="), F.unix_millis(start).cast("string"), F.lit("&to="), last, F.lit("&"))


class Paced:
    """A transport that waits so that its requests start at least ``pause`` seconds apart."""

    def __init__(self, transport, pause: float):
        self.transport, self.pause, self.free = transport, pause, 0.0

    def get(self, key: str, request: str) -> Response:
        time.sleep(max(0.0, self.free - time.monotonic()))
        self.free = time.monotonic() + self.pause
        return self.transport.get(key, request)


WINDOW_PAGE_SCHEMA = "slice string, window_start timestamp, page int, body string"


def window_scan(windows: DataFrame, transport, paging: str, records_field: str, readers: int, per_second: float) -> DataFrame:
    """All pages of every window: ``(slice, window_start, page, body)``.

    ``windows(slice, window_start, window_end)`` may hold any number of slices; a large slice is read by many tasks, one
    for each window. ``readers`` tasks share ``per_second`` requests a second. Any failed page, or one without a list in
    ``records_field``, fails the scan. Store the result with :func:`land_pages`, so that each page is requested once.
    """
    def read(batches):
        import pandas as pd

        paced = Paced(transport, readers / per_second)
        for batch in batches:
            for key, start, within in zip(batch["slice"], batch["window_start"], batch["within"]):
                for page, body in follow_pages(paced, key, paging, within, records_field):
                    yield pd.DataFrame({"slice": [key], "window_start": [start], "page": [page], "body": [body]})

    asked = windows.select("slice", "window_start", window_request(F.col("window_start"), F.col("window_end")).alias("within"))
    return asked.repartition(readers, "slice", "window_start").mapInPandas(read, WINDOW_PAGE_SCHEMA)


# --- paged endpoints as a stream -------------------------------------------------------------------------

STREAM_PAGE_SCHEMA = "slice string, window_start long, page int, body string"
WINDOW_MS = 30 * 86_400_000


@dataclass
class Window(InputPartition):
    """A stretch of one slice's time in epoch milliseconds; ``end`` isn't part of it."""

    key: str
    start: int
    end: int


def split_windows(start: dict[str, int], end: dict[str, int], since: int, width: int = WINDOW_MS) -> list[Window]:
    """The time between two positions, cut into windows of at most ``width`` milliseconds. A slice that ``start`` doesn't
    know yet is read from ``since`` on."""
    return [Window(key, at, min(at + width, until)) for key, until in sorted(end.items())
            for at in range(start.get(key, since), until, width)]


def follow_slices(spark: SparkSession, name: str, transport, slices: Callable[[], Sequence[str]], until: Callable[[], int],
                  since: int, records_field: str, paging: str = "token", width: int = WINDOW_MS) -> DataFrame:
    """A streaming DataFrame of the pages of an endpoint: ``(slice, window_start, page, body)``.

    Its position, kept in the checkpoint of the stream, is the time up to which each slice has been read, in epoch
    milliseconds: one number for each slice. Every micro-batch reads on from there up to ``until()`` for all of
    ``slices()``, with a task for each window. A page that fails, or has no list in ``records_field``, fails the stream
    before the position moves, so a restart reads the same windows again. ``name`` tells streams of a session apart.

    ``until()`` must lie before the newest moment for which the endpoint may still add records. ``slices()`` must go on
    naming each slice: one that is left out and named again later is read from ``since`` again.
    """
    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {}

        def latestOffset(self) -> dict:
            end = until()
            return {key: end for key in slices()}

        def partitions(self, start: dict, end: dict) -> list[Window]:
            return split_windows(start, end, since, width)

        def read(self, partition: Window):
            within = f"from={partition.start}&to={partition.end - 1}&"
            for page, body in follow_pages(transport, partition.key, paging, within, records_field):
                yield partition.key, partition.start, page, body

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return STREAM_PAGE_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader()

    spark.dataSource.register(Source)
    return spark.readStream.format(name).load()


JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def unwrap_pages(pages: DataFrame, records_field: str, record_schema: T.StructType,
                 on_error: str = "fail", json_options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): one row per record of each page's ``records_field`` list, with slice, page and
    1-based position; pages without that list are rejects. With ``on_error="fail"`` any reject raises.
    Timestamps are ISO-8601 with an offset and up to microseconds unless ``json_options`` say otherwise."""
    envelope = T.StructType([T.StructField(records_field, T.ArrayType(record_schema))])
    parsed = pages.withColumn("__env", F.from_json("body", envelope, json_options or JSON_TIME))
    bad = parsed.filter(F.col(f"__env.{records_field}").isNull()).select("slice", "page", "body")
    if on_error == "fail" and bad.limit(1).count() > 0:
        raise RuntimeError("a page has no records list")
    good = parsed.filter(F.col(f"__env.{records_field}").isNotNull())
    recs = good.select("slice", "page", F.posexplode(f"__env.{records_field}").alias("pos", "r"))
    return recs.select("slice", "page", (F.col("pos") + 1).alias("position"), "r.*"), bad


# --- asynchronous reports ------------------------------------------------------------------------------

REPORT_DONE, REPORT_FAILED = "Job Completed", ("Job Failed", "Job Skipped")


class ReportIds:
    """Ids of submitted reports, one small file for each key in a folder that all tasks reach."""

    def __init__(self, folder: str):
        from pyarrow import fs as pafs

        self.filesystem, self.folder = pafs.FileSystem.from_uri(folder)
        self.filesystem.create_dir(self.folder)

    def _path(self, key: str) -> str:
        return f"{self.folder}/{escape_path_name(key)}"

    def get(self, key: str) -> str | None:
        try:
            with self.filesystem.open_input_stream(self._path(key)) as f:
                return f.read().decode() or None
        except FileNotFoundError:
            return None

    def put(self, key: str, report_id: str) -> None:
        with self.filesystem.open_output_stream(self._path(key)) as f:
            f.write(report_id.encode())


def wait_for_reports(keys: list[str], transport, ids: ReportIds, poll_seconds: float, deadline_seconds: float) -> Iterator[str]:
    """Submit the report of each key that has none yet, then yield the keys as their reports end. Raises when a report
    isn't accepted, fails, is skipped or hasn't ended by the deadline, and when its status can't be read."""
    waiting = []
    for key in keys:
        if ids.get(key) is None:
            submitted = transport.get(key, "submit")
            if not submitted.ok:
                raise RuntimeError(f"report for {key!r} was not accepted: {submitted.error or submitted.status}")
            ids.put(key, json.loads(submitted.body)["report_run_id"])
        waiting.append(key)
    deadline = time.monotonic() + deadline_seconds
    while waiting:
        still = []
        for key in waiting:
            answer = transport.get(key, "status")
            if not answer.ok:
                raise RuntimeError(f"status of the report for {key!r} can't be read: {answer.error or answer.status}")
            status = json.loads(answer.body).get("async_status")
            if status in REPORT_FAILED:
                raise RuntimeError(f"report for {key!r} ended with {status}")
            if status == REPORT_DONE:
                yield key
            else:
                still.append(key)
        waiting = still
        if waiting:
            if time.monotonic() > deadline:
                raise RuntimeError(f"{len(waiting)} reports haven't ended in time, among them {waiting[0]!r}")
            time.sleep(poll_seconds)


def report_scan(keys: DataFrame, key_col: str, concurrency: int, transport, ids_folder: str, poll_seconds: float = 0.1,
                deadline_seconds: float = 3600.0) -> DataFrame:
    """For each distinct key: submit a report, wait until it has ended, then read its pages (cursor paging).

    Each id is stored in ``ids_folder`` as soon as its report is submitted, so a repeated task, or a new run with the same
    folder, goes on with that report instead of submitting another. A failed, skipped or unanswered report fails the
    scan. ``concurrency`` tasks wait at a time. Rows: ``(slice, page, body)`` with the key as slice.
    """
    def run(batches):
        import pandas as pd

        ids = ReportIds(ids_folder)
        for batch in batches:
            for key in wait_for_reports(list(batch[key_col]), transport, ids, poll_seconds, deadline_seconds):
                for page, body in follow_pages(transport, key, "cursor"):
                    yield pd.DataFrame({"slice": [key], "page": [page], "body": [body]})

    distinct = keys.select(F.col(key_col)).filter(F.col(key_col).isNotNull()).distinct()
    return distinct.repartitionByRange(concurrency, key_col).sortWithinPartitions(key_col).mapInPandas(run, PAGE_SCHEMA)


# --- per-key details ------------------------------------------------------------------------------------

ANSWERS_TOGETHER, CHARS_TOGETHER = 1000, 4_000_000


def fetch_per_key(keys: DataFrame, key_cols: Sequence[str], fatal: Column, transport, attempts: int = 5, open_requests: int = 8,
                  readers: int = 12) -> DataFrame:
    """One detail answer per distinct key, requested up to ``attempts`` times: ``(*key_cols, attempt, body, error)``.

    The first of ``key_cols`` is the key that is asked for. A key whose requests all fail gets a row with ``error`` and no
    body, unless ``fatal`` holds for it, which fails the scan. Each of ``readers`` tasks asks for a range of the keys, in
    order, keeps ``open_requests`` requests open at a time and hands answers on in batches of limited size, so its memory
    doesn't grow with the number of keys.
    """
    names = list(key_cols)

    def ask(key: str, is_fatal: bool) -> tuple[int, str | None, str | None]:
        for attempt in range(attempts):
            answer = transport.get(key, f"attempt-{attempt}")
            if answer.ok:
                return attempt, answer.body, None
        if is_fatal:
            raise RuntimeError(f"details of {key!r} failed: {answer.error or answer.status}")
        return attempts - 1, None, answer.error or str(answer.status)

    def run(batches):
        from collections import deque
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        columns = [*names, "attempt", "body", "error"]

        def answered(pool):
            waiting = deque()
            for batch in batches:
                for *values, is_fatal in batch.itertuples(index=False, name=None):
                    if len(waiting) >= open_requests:
                        asked, answer = waiting.popleft()
                        yield [*asked, *answer.result()]
                    waiting.append((values, pool.submit(ask, values[0], is_fatal)))
            for asked, answer in waiting:
                yield [*asked, *answer.result()]

        with ThreadPoolExecutor(open_requests) as pool:
            rows, chars = [], 0
            for row in answered(pool):
                rows.append(row)
                chars += len(row[-2] or "")
                if len(rows) >= ANSWERS_TOGETHER or chars >= CHARS_TOGETHER:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, chars = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    distinct = keys.groupBy(*names).agg(F.max(fatal).alias("fatal"))
    schema = ", ".join(f"`{name}` string" for name in names)
    ordered = distinct.repartitionByRange(readers, *names).sortWithinPartitions(*names)
    return ordered.mapInPandas(run, f"{schema}, attempt int, body string, error string")
