"""Latest row per key, and latest non-null value per key and column.

Both are plain grouped aggregations (``max_by``), not windows: Spark combines rows map-side before the
shuffle, so a key that repeats across thousands of extracts (or holds a third of the table) is reduced to
one partial row per input partition instead of landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ordering(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*cols) if len(cols) > 1 else cols[0]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Rows tied on ``order_by`` but different elsewhere are settled deterministically: the greatest whole row
    wins, NULL ordering below any value, so the more complete copy of a record is kept. Rows whose key is
    NULL form their own group; callers that must reject them filter first.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    if _orderable(df.select(row.alias("r")).schema["r"].dataType):
        best = F.max(F.struct(_ordering(order_by).alias("o"), row.alias("r")))["r"].alias("_latest")
    else:
        best = F.max_by(row, _ordering(order_by)).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.`{c}`").alias(c) for c in payload])


def latest_non_null(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                    columns: Sequence[str] | None = None, keep_order: bool = False) -> DataFrame:
    """Per key and column, the value of the greatest ``order_by`` row where that column is not NULL
    (ties: the greatest value). A column never set for a key is NULL.

    With ``keep_order`` each column ``c`` comes with ``c__at``, the ordering of the row it was taken from,
    so that a stored result can be merged again with newer rows (see ``merge_non_null``).
    """
    keys = list(keys)
    order = _ordering(order_by)
    columns = [c for c in (columns or df.columns) if c not in keys]
    staged = df.select(*keys, *[F.col(c) for c in columns],
                       *[F.when(F.col(c).isNotNull(), order).alias(f"{c}__at") for c in columns])
    merged = merge_non_null(staged, keys, columns)
    return merged if keep_order else merged.select(*keys, *columns)


def merge_non_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge rows holding ``c`` and ``c__at`` per column: each column keeps its greatest ``c__at`` value.
    Associative and idempotent, so stored results and new rows can be merged in any grouping."""
    aggs = [F.max(F.when(F.col(f"{c}__at").isNotNull(),
                         F.struct(F.col(f"{c}__at").alias("o"), F.col(c).alias("v")))).alias(f"__{c}")
            for c in columns]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"__{c}.v").alias(c) for c in columns],
                      *[F.col(f"__{c}.o").alias(f"{c}__at") for c in columns])


def newest_by_transaction(df: DataFrame, key: str = "transaction") -> DataFrame:
    """The newest extract of each non-null key: greatest ``fetched_at``, ties to the greatest ``request_status``."""
    return latest_per_key(df.filter(F.col(key).isNotNull()), [key], ["fetched_at", "request_status"])
