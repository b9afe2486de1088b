"""Keep the newest row of each key from a stream of landed extract files.

The newest rows are a streaming aggregation, so Spark's state store holds them and the query's checkpoint keeps them over
restarts. After each micro-batch Spark hands on the keys whose newest row changed, and these rows are added to the
table's folder. Reading the table takes the newest row of each key among them. The aggregation is associative and
idempotent, hence:

* a late file with older fetches never replaces newer rows;
* a micro-batch that is repeated after a failure adds rows that change nothing;
* the table doesn't depend on how the feed was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtables.operators.latest import latest_per_key, merge_non_null

#: Keeps state on the executors' disks, so that a table may have more keys than fit in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(changed: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Add the rows that each micro-batch changed to the folder ``table``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    changed.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = changed.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def keep_newest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], table: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps the row with the greatest ``order_by`` of each key (see ``latest_per_key``)."""
    return _start(latest_per_key(rows, keys, order_by), table, checkpoint, trigger)


def read_newest(spark: SparkSession, table: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The table of a :func:`keep_newest` query after its last micro-batch."""
    return latest_per_key(spark.read.parquet(table), keys, order_by)


def keep_newest_values(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps, for each key and column ``c``, the value with the greatest ``c__at`` that isn't null."""
    return _start(merge_non_null(rows, keys, columns), table, checkpoint, trigger)


def read_newest_values(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The table of a :func:`keep_newest_values` query after its last micro-batch."""
    return merge_non_null(spark.read.parquet(table), keys, columns)
