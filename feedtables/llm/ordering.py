"""Places of rows in a total order, for tables of any size: no task holds more than its own range of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.llm.common import stored


def placed(spark: SparkSession, rows: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """``rows`` with their place in their group in column ``at`` (from 0) and the group's number of rows in ``size``.

    Rows are sorted by ``group`` and ``order`` over all tasks and written in that order; a row's place is its number
    within its task plus the rows of its group in earlier tasks. ``rows`` is read twice, so it should be a stored
    table. Rows that agree in everything they are ordered by take their places in any order.
    """
    key = [F.col(group), *order]
    ranges = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    kept = stored(spark, ranges.withColumn("_number", F.monotonically_increasing_id()), f"{name}-sorted")
    task = F.shiftright("_number", 33).alias("_task")
    runs = kept.groupBy(group, task).agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each task and group at most. It is written, so that Spark knows its size when it plans the join.
    runs = stored(spark, runs.select(group, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                                     F.sum("_rows").over(whole).alias("size")), f"{name}-runs")
    return kept.withColumn("_task", task).join(runs, [group, "_task"]).select(
        *rows.columns, (F.col("_number") + F.col("_shift")).alias("at"), "size")
