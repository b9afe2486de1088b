"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.session import run_dir


def filled(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back. Later steps start from the
    files, so a lost executor repeats only its own tasks, and row numbers given before the write stay fixed."""
    path = run_dir(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(spark: SparkSession, df: DataFrame, number: str, name: str) -> DataFrame:
    """``df`` stored with a unique long per row in column ``number``. Keys in the data may repeat or be null;
    this number does neither, so decisions on single rows can be joined back to them."""
    return stored(spark, df.withColumn(number, F.monotonically_increasing_id()), name)


def picked(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with the row numbers in ``chosen`` on column ``row``. How many are chosen depends on the data, so
    they aren't broadcast: the plan is the same for tables of any size."""
    return rows.join(chosen.hint("merge"), "row", how)
