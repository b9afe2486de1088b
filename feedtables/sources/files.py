"""Landed CSV datasets: headed, comma-separated, ``"``-quoted UTF-8, read back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "encoding": "UTF-8",
            "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every column as a string, bound by header name. Quoted newlines, doubled quotes and outer spaces
    survive. A multi-line CSV file cannot be split, so parallelism comes from the number of files."""
    reader = spark.read.options(**CSV_READ)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)
