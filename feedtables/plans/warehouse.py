"""The stored warehouse: six keyed tables of all three sources that each run brings up to date together.

A run brings new extracts only, but a row may combine records of several extracts: a post listed last month gets its
metrics today. So the newest record of each key is stored beside the tables. A run merges its extracts into these
records, builds the tables from them and keeps stored rows that it has no record of.

Everything is written to a folder of the run's own. A line in ``finished`` that names the folder is written last, so
readers see all six tables of a run or none of them, and a run that fails anywhere leaves the stored tables as they
were. One run at a time may write to a warehouse. Folders of earlier runs stay; the owner of the storage decides when
they go.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.operators.latest import latest_per_key, merge_non_null
from feedtables.plans import ads, sales, social
from feedtables.session import use_utc


@dataclass(frozen=True)
class Records:
    """The newest records of one extract table: ``read`` makes records of extract rows, ``merge`` leaves the newest of
    each key. Merging is associative and idempotent, so late, repeated and overlapping extracts do no harm."""

    extract: str
    read: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A published table, its key, and how it is built from records."""

    keys: Sequence[str]
    records: Sequence[str]
    build: Callable[..., DataFrame]


def _newest(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: latest_per_key(rows, keys, order)


def _with_key(name: str, key: Callable[[], Column]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.withColumn(name, key()).filter(F.col(name).isNotNull())


def _transactions(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("transaction").isNotNull())


def _usable_answers(details: DataFrame) -> DataFrame:
    return social.detail_pages(details).filter("usable").select(*details.columns)


def _account_metrics(metrics: DataFrame) -> DataFrame:
    """Values with the time and content of their answer, by which the newest one is chosen."""
    rows = social.account_metric_rows(metrics.withColumn("fetched_at", F.struct("fetched_at", "data")))
    return rows.select("account_id", "date", *social.ACCOUNT_METRICS,
                       *[F.when(F.col(c).isNotNull(), F.col("fetched_at")).alias(f"{c}__at") for c in social.ACCOUNT_METRICS])


def _followers(followers: DataFrame) -> DataFrame:
    rows = social.follower_rows(followers)
    return rows.select("account_id", "date", "followers_count", F.when(F.col("followers_count").isNotNull(), F.col("fetched_at")).alias("followers_count__at"))


RECORDS = {
    "purchases": Records("purchases", _with_key("transaction", lambda: F.col("purchase.transaction")), _newest(["transaction"], sales.ORDER)),
    "price_details": Records("price_details", _transactions, _newest(["transaction"], sales.ORDER)),
    "commission_lists": Records("commission_lists", _transactions, _newest(["transaction"], sales.ORDER)),
    "ad_insights": Records("ad_insights", _with_key("unique_identifier", ads.unique_identifier), _newest(["unique_identifier"], ["fetched_at"])),
    "media_items": Records("media_items", _with_key("unique_identifier", lambda: social.C.composite_key("timestamp", "id")),
                           _newest(["account_id", "unique_identifier"], ["fetched_at"])),
    "media_details": Records("media_details", _usable_answers, _newest(["media_id"], ["fetched_at"])),
    "account_metrics": Records("account_metrics", _account_metrics, lambda rows: merge_non_null(rows, ["account_id", "date"], social.ACCOUNT_METRICS)),
    "follower_counts": Records("follower_counts", _followers, lambda rows: merge_non_null(rows, ["account_id", "date"], ["followers_count"])),
    "audience": Records("audience_breakdowns", social.audience_rows, _newest(["account_id", "date", "dimension", "label"], ["fetched_at"])),
}

TABLES = {
    "sales_history": Table(["purchase_transaction"], ["purchases"], lambda rows: sales.history_rows(rows).select(*sales.HISTORY_COLUMNS)),
    "sales_price_details": Table(["transaction", "product_id", "product_name"], ["price_details", "commission_lists"], sales.price_table),
    "ad_performance": Table(["unique_identifier"], ["ad_insights"], lambda rows: ads.ad_performance_rows(rows).select(*ads.PERFORMANCE_COLUMNS)),
    "social_account": Table(["account_id", "date"], ["account_metrics", "follower_counts"],
                            lambda metrics, followers: metrics.join(followers, ["account_id", "date"], "full").select(*social.ACCOUNT_COLUMNS)),
    "social_content": Table(["account_id", "unique_identifier"], ["media_items", "media_details"],
                            lambda items, answers: social.content_table(items, social.detail_metrics(answers)).select(*social.CONTENT_COLUMNS)),
    "social_demographics": Table(["account_id", "unique_identifier"], ["audience"], social.audience_table),
}


def finished_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """``(number, folder)`` of the runs that were completed, or None for a warehouse without any."""
    try:
        return spark.read.schema("number long, folder string").json(f"{root}/finished")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest_run(spark: SparkSession, root: str) -> tuple[int, str | None]:
    runs = finished_runs(spark, root)
    last = None if runs is None else runs.orderBy(F.desc("number")).first()
    return (last.number, last.folder) if last else (0, None)


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table as the newest finished run left it."""
    _, folder = _newest_run(spark, root)
    if folder is None:
        raise ValueError(f"no run has finished in {root}")
    return spark.read.parquet(f"{folder}/tables/{table}")


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def changes(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows ``stored`` before, keys ``inserted``, stored rows ``changed`` in any column, and ``total`` rows.
    Null equals null, in keys as in values. Rows that share a key are compared together.

    Rows are compared by a 64-bit hash of their values and of which of them are null. Only under a key with a null, where
    several rows are usual, they are compared as they are.
    """
    if before is None:
        none, rows = F.lit(0).cast("long"), F.count(F.lit(1))
        return after.agg(none.alias("stored"), rows.alias("inserted"), none.alias("changed"), rows.alias("total"))
    values = [F.col(c) for c in after.columns]
    partly = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row = F.struct(F.when(partly, F.struct(*values)).alias("whole"), F.xxhash64(*values, *[c.isNull() for c in values]).alias("hash"))
    both = after.select(*keys, row.alias("row"), F.lit(True).alias("new")).unionByName(
        before.select(*keys, row.alias("row"), F.lit(False).alias("new")))
    old, new = (F.array_sort(F.collect_list(F.when(side, F.col("row")))) for side in (~F.col("new"), F.col("new")))
    found = both.groupBy(*keys).agg(old.alias("old"), new.alias("fresh"))
    count = {
        "stored": F.size("old"),
        "inserted": F.greatest(F.size("fresh") - F.size("old"), F.lit(0)),
        "changed": F.when(F.col("old") != F.slice("fresh", 1, F.greatest(F.size("old"), F.lit(1))), F.size("old")).otherwise(0),
        "total": F.size("fresh")}
    return found.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in count.items()])


#: Tables of a run that are written at a time, so that the last tasks of one don't leave the cluster idle.
TOGETHER = 4


def merge_run(spark: SparkSession, root: str, extracts: Callable[[str], DataFrame]) -> DataFrame:
    """Merge a run's extracts into the warehouse at ``root`` and return what it changed, a row for each table.

    ``extracts`` gives the run's rows of an extract table by name; a table that the run doesn't deliver has no rows.
    The first run creates the warehouse. Running again over the same rows inserts and changes nothing.
    """
    use_utc(spark)
    number, stored = _newest_run(spark, root)
    folder = f"{root}/runs/{number + 1:06d}-{uuid.uuid4().hex}"

    def merge_records(name: str) -> None:
        records = RECORDS[name]
        rows = records.read(extracts(records.extract))
        if stored:
            rows = spark.read.parquet(f"{stored}/records/{name}").unionByName(rows)
        records.merge(rows).write.parquet(f"{folder}/records/{name}")

    def build_table(name: str) -> None:
        table = TABLES[name]
        rows = table.build(*[spark.read.parquet(f"{folder}/records/{r}") for r in table.records])
        before = spark.read.parquet(f"{stored}/tables/{name}") if stored else None
        if before is not None:
            rows = rows.unionByName(before.join(rows, _same_key(before, rows, table.keys), "left_anti"))
        rows.write.parquet(f"{folder}/tables/{name}")
        found = changes(before, spark.read.parquet(f"{folder}/tables/{name}"), table.keys)
        found.select(F.lit(name).alias("table_name"), "*").write.parquet(f"{folder}/changes/{name}")

    with ThreadPoolExecutor(TOGETHER) as pool:
        for step, names in ((merge_records, RECORDS), (build_table, TABLES)):
            list(pool.map(step, names))
    report = spark.read.parquet(*[f"{folder}/changes/{name}" for name in TABLES])
    spark.createDataFrame([(number + 1, folder)], "number long, folder string").coalesce(1).write.mode("append").json(f"{root}/finished")
    return report
