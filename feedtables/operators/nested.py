"""Nested data: flatten to wide columns, nest numbered slots back into lists, pivot name/value lists,
and reshape series and breakdowns into rows. All of it is projection or ``explode`` on executors;
nothing here shuffles except ``series_to_rows``, which groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtables.functions.columns import first_match_field


def _leaves(expr: Column, dtype: T.DataType, name: str, path: str, caps: Mapping[str, int], sep: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(expr[f.name], f.dataType, f"{name}{sep}{f.name}", f"{path}.{f.name}", caps, sep)
    elif isinstance(dtype, T.ArrayType) and path in caps:
        for i in range(caps[path]):
            yield from _leaves(F.get(expr, i), dtype.elementType, f"{name}{sep}{i + 1}", path, caps, sep)
    else:
        yield name, expr


def flatten_wide(df: DataFrame, columns: Sequence[str] | None = None, caps: Mapping[str, int] | None = None,
                 sep: str = "_", keep: Sequence[str] = ()) -> DataFrame:
    """One column per leaf, named by its path joined with ``sep``; list positions count from 1.

    ``caps`` maps a list's dotted path (``users``, ``users.user.documents``) to its number of slots; items
    past the cap are dropped and missing items are NULL. Lists without a cap stay as one column. The walk is
    over the schema, so the result is a single projection. Colliding names raise.
    """
    caps = dict(caps or {})
    columns = list(columns or [c for c in df.columns if c not in keep])
    fields = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = [F.col(k) for k in keep]
    seen: set[str] = set(keep)
    for c in columns:
        for name, expr in _leaves(F.col(c), fields[c], c, c, caps, sep):
            if name in seen:
                raise ValueError(f"flattened column name {name!r} is produced twice")
            seen.add(name)
            out.append(expr.alias(name))
    return df.select(*out)


def nest_slots(df: DataFrame, prefix: str, fields: Sequence[str], slots: int, name: str,
               sep: str = "_", drop_empty: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Numbered column families ``<prefix>_<i>_<field>`` -> one ordered list of structs in slot order.

    A slot whose fields are all NULL is left out. This undoes ``flatten_wide`` within the cap.
    """
    elems = [F.struct(*[F.col(f"{prefix}{sep}{i}{sep}{f}").alias(f) for f in fields]) for i in range(1, slots + 1)]
    arr = F.array(*elems)
    if drop_empty:
        arr = F.filter(arr, lambda x: F.greatest(*[x[f].isNotNull().cast("int") for f in fields]) == 1)
    return df.select(*keep, arr.alias(name))


def pivot_metrics(array: str | Column, metrics: Mapping[str, str], name_field: str, value: callable,
                  default=None) -> list[Column]:
    """Name/value list -> one column per metric: the value of the first element of that name.

    ``metrics`` maps output column -> element name. No match gives ``default`` (NULL when None); a matched
    NULL stays NULL. Done in one projection, with no shuffle.
    """
    arr = F.col(array) if isinstance(array, str) else array
    return [first_match_field(arr, (lambda n: (lambda x: x[name_field] == F.lit(n)))(n), value, default).alias(out)
            for out, n in metrics.items()]


def breakdown_results(data: str | Column) -> Column:
    """The results list of an audience response: ``data[0].total_value.breakdowns[0].results``."""
    d = F.col(data) if isinstance(data, str) else data
    return F.get(F.get(d, 0)["total_value"]["breakdowns"], 0)["results"]


# --- schema-less flattening --------------------------------------------------------------------------

PATH_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("value", T.StringType())])


def json_leaves(text: str | None, sep: str = "_") -> list[tuple[str, str | None]]:
    """Leaves of one JSON document as ``(path, value)``: object keys joined by ``sep``, list positions from 1.

    Strings are unquoted, numbers keep their written form, booleans are ``true``/``false`` and JSON null is
    None. Empty objects and lists give nothing; text that is not JSON gives nothing. Repeated keys are kept.
    """
    import json

    if text is None:
        return []
    try:
        doc = json.loads(text, parse_float=str, parse_int=str, parse_constant=str, object_pairs_hook=_Obj)
    except ValueError:
        return []
    out: list[tuple[str, str | None]] = []
    stack: list[tuple[str | None, object]] = [(None, doc)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, _Obj):
            items = [(k, v) for k, v in node]
        elif isinstance(node, list):
            items = [(str(i + 1), v) for i, v in enumerate(node)]
        else:
            if node is None:
                value = None
            elif node is True:
                value = "true"
            elif node is False:
                value = "false"
            else:
                value = str(node)
            out.append((path if path is not None else "", value))
            continue
        for k, v in reversed(items):
            stack.append((k if path is None else f"{path}{sep}{k}", v))
    return out


class _Obj(list):
    """A JSON object kept as its (key, value) pairs, in order."""


def flatten_paths(df: DataFrame, id_cols: Sequence[str], json_col: str, sep: str = "_") -> DataFrame:
    """One ``(id_cols..., path, value)`` row per JSON leaf, with no schema given.

    Runs as ``mapInPandas`` over Arrow batches: each task walks its own rows, nothing is shuffled.
    """
    id_cols = list(id_cols)
    out_schema = T.StructType([*[df.schema[c] for c in id_cols], *PATH_SCHEMA.fields])

    def walk(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                ids = list(rec[:-1])
                for path, value in json_leaves(rec[-1], sep):
                    rows.append((*ids, path, value))
            yield pd.DataFrame(rows, columns=[*id_cols, "path", "value"])

    return df.select(*id_cols, json_col).mapInPandas(walk, out_schema)


def prune_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep only the listed dotted paths (``purchase.price``, ``product.id``), rebuilding each struct with
    just those fields under the same names, so later code reads them as before. Used ahead of an aggregation
    that carries whole rows: Spark cannot prune fields inside an aggregated struct, but it does push this
    projection into the Parquet scan (nested schema pruning)."""
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = None
            else:
                node = node.setdefault(part, {})
                if node is None:
                    break

    def build(expr: Column, dtype: T.DataType, sub: dict | None) -> Column:
        if sub is None or not isinstance(dtype, T.StructType):
            return expr
        fields = {f.name: f.dataType for f in dtype.fields}
        kids = [build(expr[name], fields[name], s).alias(name) for name, s in sub.items() if name in fields]
        return F.when(expr.isNotNull(), F.struct(*kids))

    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[build(F.col(c), types[c], tree[c]).alias(c) for c in tree if c in types])
