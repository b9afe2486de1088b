"""Joins, small-dimension lookups, ranked selections, counts and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A dimension is broadcast only when it is proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for a broadcast join when a count proves it small; otherwise leave the join to the
    planner (a shuffled join). The count is one cheap job over the dimension only."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup_code(df: DataFrame, name_col: str | Column, dimension: DataFrame, out: str,
                default: str = "00", name_field: str = "name", code_field: str = "code") -> DataFrame:
    """Exact, case-sensitive name -> code. Repeated names in the dimension never multiply rows (one code
    per name is kept); a NULL or unknown name gives ``default``."""
    dim = (dimension.groupBy(F.col(name_field).alias("__name"))
           .agg(F.min(code_field).alias("__code")))
    dim = broadcast_if_small(dim)
    name = F.col(name_col) if isinstance(name_col, str) else name_col
    joined = df.join(dim, name == F.col("__name"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__code"), F.lit(default))).drop("__name", "__code")


def join_chain(base: DataFrame, others: Mapping[str, DataFrame], key: str, how: str = "inner",
               right_key: str | None = None) -> DataFrame:
    """Join several inputs to ``base`` on one key. A right column whose name is already taken is renamed
    ``<col>_<NAME>_DUPLICATE``, so no value is silently lost.

    With ``right_key`` each input is matched on ``base[key] == other[right_key]`` and keeps its own key
    column (renamed like any other when its name is taken); otherwise both sides share ``key`` and it
    appears once.
    """
    out = base
    for name, other in others.items():
        def renamed_as(c: str) -> str:
            taken = c in out.columns and (right_key is not None or c != key)
            return f"{c}_{name.upper()}_DUPLICATE" if taken else c
        right = other.select(*[F.col(f"`{c}`").alias(renamed_as(c)) for c in other.columns])
        if right_key is None:
            out = out.join(right, key, how)
        else:
            out = out.join(right, F.col(f"`{key}`") == F.col(f"`{renamed_as(right_key)}`"), how)
    return out


def outer_join_composite(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         coalesce_keys: bool = True) -> DataFrame:
    """Full outer join on several keys where NULL never matches; the key columns are coalesced, left first."""
    lk = {k: f"__l_{k}" for k in keys}
    rk = {k: f"__r_{k}" for k in keys}
    l2 = left.select(*[F.col(c).alias(lk.get(c, c)) for c in left.columns])
    r2 = right.select(*[F.col(c).alias(rk.get(c, c)) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(lk[k]) == F.col(rk[k])
        cond = c if cond is None else cond & c
    joined = l2.join(r2, cond, "full")
    if coalesce_keys:
        joined = joined.select(*[F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) for k in keys],
                               *[c for c in joined.columns if c not in lk.values() and c not in rk.values()])
    return joined


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt: Column | None = None, salt_buckets: int = 0) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered from 1.

    With ``salt`` and ``salt_buckets`` a hot group is first cut to ``k`` rows per salt bucket in parallel,
    so no task ever ranks more than one bucket's share of the group.
    """
    group = list(group)
    if salt is not None and salt_buckets > 1:
        pre = Window.partitionBy(*group, F.col("__salt")).orderBy(*order)
        df = (df.withColumn("__salt", F.pmod(salt, F.lit(salt_buckets)))
              .withColumn("__pre", F.row_number().over(pre))
              .filter(F.col("__pre") <= k).drop("__salt", "__pre"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def extract_counts(keys: DataFrame, rows: DataFrame, key: str, count_col: str = "rows") -> DataFrame:
    """Rows per requested key, keys without rows included with 0."""
    counted = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return keys.select(key).distinct().join(counted, key, "left").fillna(0, [count_col])


def summarize(df: DataFrame, by: Sequence[str | Column], amount: str | Column,
              total_col: str = "total_value", count_col: str = "total_items") -> DataFrame:
    """Total value and item count per group (partial aggregation on the map side)."""
    return df.groupBy(*by).agg(F.sum(amount).alias(total_col), F.count(F.lit(1)).alias(count_col))


def sum_to_parent(df: DataFrame, parent: str | Column, value: str, by: Sequence[str]) -> DataFrame:
    """Roll child rows (cities) up to their parent (state); rows without a parent add to none."""
    p = F.col(parent) if isinstance(parent, str) else parent
    return (df.withColumn("__parent", p).filter(F.col("__parent").isNotNull())
            .groupBy(*by, "__parent").agg(F.sum(value).alias(value)).withColumnRenamed("__parent", "parent"))


def key_slice(df: DataFrame, order_by: Sequence[str | Column], offset: int, limit: int,
              position_col: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of a total order, numbered by their place in it.

    The first ``offset + limit`` rows are taken with a top-k (each partition keeps its own best rows, then
    they are merged), so only that many rows ever meet in the one task that numbers them.
    """
    head = df.orderBy(*order_by).limit(offset + limit)
    w = Window.orderBy(*order_by)
    return (head.withColumn(position_col, F.row_number().over(w))
            .filter(F.col(position_col) > offset))


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; columns missing from an input are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
