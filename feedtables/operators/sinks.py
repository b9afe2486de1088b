"""Sinks: CSV landings and publishing keyed loads to a relational database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as a CSV landing holds it (timestamps ISO-8601, with microseconds where
    there are any; nested values as JSON)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.regexp_replace(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def csv_snapshot(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as headed UTF-8 CSV into ``path`` (a fresh folder; existing data is never replaced). With ``compression``
    "gzip" the files are ``.csv.gz``, which suits wide tables whose fields are mostly empty."""
    as_text(df).write.options(**CSV_WRITE).mode("errorifexists").csv(path, compression=compression)
    return path


@dataclass
class Load:
    """One table of a publish: its rows, keys and how they are applied."""
    table: str
    rows: DataFrame
    keys: Sequence[str] = field(default_factory=list)
    mode: str = "upsert"   # upsert | keep_non_null | full_refresh


def load_statements(load: Load, staging: str) -> list[str]:
    """Set-based SQL applying a staged load to its target (PostgreSQL dialect; no MERGE before version 15).

    The first key is never NULL and matches by equality, so the database can hash or look it up; in the others NULL
    matches NULL, so that rows without a product, say, are updated and not inserted again by every run.
    """
    cols = [c for c in load.rows.columns]
    values = [c for c in cols if c not in load.keys]
    q = '"{}"'.format
    t, s = q(load.table), q(staging)
    if load.mode == "full_refresh":
        return [f"DELETE FROM {t}", f"INSERT INTO {t} ({', '.join(map(q, cols))}) SELECT {', '.join(map(q, cols))} FROM {s}"]
    match = " AND ".join(f"{t}.{q(k)} {'IS NOT DISTINCT FROM' if n else '='} {s}.{q(k)}" for n, k in enumerate(load.keys))
    if load.mode == "keep_non_null":
        sets = ", ".join(f"{q(c)} = COALESCE({s}.{q(c)}, {t}.{q(c)})" for c in values)
    else:
        sets = ", ".join(f"{q(c)} = {s}.{q(c)}" for c in values)
    return [
        f"UPDATE {t} SET {sets} FROM {s} WHERE {match}",
        f"INSERT INTO {t} ({', '.join(map(q, cols))}) SELECT {', '.join(f'{s}.{q(c)}' for c in cols)} FROM {s} "
        f"WHERE NOT EXISTS (SELECT 1 FROM {t} WHERE {match})",
    ]


def jdbc_publish(loads: Sequence[Load], url: str, properties: dict, connect, run_id: str) -> None:
    """Stage every load in parallel with ``DataFrame.write.jdbc`` (one staging table per load), then apply
    all of them on one connection in a single transaction: either every table changes or none does.

    ``connect()`` returns a DB-API connection to the same database (the executors stage, the driver commits).
    """
    staged = []
    for load in loads:
        staging = f"stage_{load.table}_{run_id}"
        load.rows.write.jdbc(url, staging, mode="errorifexists", properties=properties)
        staged.append((load, staging))
    apply_staged(staged, connect)


def apply_staged(staged: Sequence[tuple[Load, str]], connect) -> None:
    """Apply loads from their staging tables in a single transaction: any error undoes all of them. The staging tables are
    dropped in a transaction of their own, whether or not the loads were applied."""
    conn = connect()
    try:
        cur = conn.cursor()
        for load, staging in staged:
            for stmt in load_statements(load, staging):
                cur.execute(stmt)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            cur = conn.cursor()
            for _, staging in staged:
                cur.execute(f'DROP TABLE IF EXISTS "{staging}"')
            conn.commit()
        finally:
            conn.close()
