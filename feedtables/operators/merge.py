"""Set-based merges into keyed tables.

Each merge is one DataFrame plan over the whole batch instead of an UPDATE or INSERT per row: deduplicate the batch by key (the last row wins), then anti-join the target and union.
Targets are plain Parquet folders; a merge always writes a new folder, never over the one it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtables.operators.latest import latest_non_null, latest_per_key


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with every key present and rows to quarantine."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.filter(present), df.filter(~present)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Matched keys take the batch row in every column, NULLs included; new keys are inserted; other target
    rows stay. Within the batch the row with the greatest ``order_by`` wins (without ``order_by`` the batch
    must already hold one row per key). NULL keys are dropped."""
    keys = list(keys)
    batch, _ = reject_null_keys(updates, keys)
    if order_by is not None:
        batch = latest_per_key(batch, keys, order_by)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_newest(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str | Column]) -> DataFrame:
    """Like ``upsert``, but a batch row replaces a stored row only when its ``order_by`` is not older.

    The ordering columns must be stored in the target. This makes merging commutative and idempotent, so a
    late extract or a replayed micro-batch cannot undo a newer row.
    """
    keys = list(keys)
    batch, _ = reject_null_keys(updates, keys)
    both = target.unionByName(batch.select(*target.columns))
    return latest_per_key(both, keys, order_by).select(*target.columns)


def upsert_keep_non_null(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                         order_by: Sequence[str | Column]) -> DataFrame:
    """Like ``upsert``, but a NULL in the batch keeps the stored value of that column.

    Within the batch each column takes its latest non-NULL value; then the batch is full-outer joined to the
    target and every column is ``coalesce(new, old)``.
    """
    keys = list(keys)
    batch, _ = reject_null_keys(updates, keys)
    values = [c for c in target.columns if c not in keys]
    batch = latest_non_null(batch, keys, order_by, values)
    new = batch.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values])
    joined = target.join(new, keys, "full")
    return joined.select(*keys, *[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) for c in values])


def replace_groups(target: DataFrame, rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all stored rows of each group named in ``groups`` by its rows in ``rows``. A group that is named but has
    no rows is left empty; the target's other groups stay."""
    kept = target.join(groups.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def classify_changes(target_keys: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tag each batch row ``update`` when its key is already stored, else ``insert`` (semi/anti join in one)."""
    keys = list(keys)
    known = target_keys.select(*keys).distinct().withColumn("__known", F.lit(True))
    return (batch.join(known, keys, "left")
            .withColumn("change", F.when(F.col("__known"), F.lit("update")).otherwise(F.lit("insert")))
            .drop("__known"))


def full_refresh(batch: DataFrame) -> DataFrame:
    """The new content of a fully refreshed table is exactly the batch; an empty batch empties it."""
    return batch
