"""A manifest that proves which rows a dataset holds: a hash tree over all rows, and a proof for each of them.

Rows are leaves, in order of their key within each part of the data (a language, say). Runs of eight nodes are hashed
together until one node is left for a part, its subroot; the subroots are joined to the root in the same way. Whoever
knows the root can check a single row against it with the siblings on its way up.

The tree is cut into blocks of ``BLOCK`` leaves. A first pass gives each block's top node. Then every block meets the
nodes outside it that its proofs need, and one function builds the block's part of the tree again, completes the proofs
and folds the rows as received up to the root. No task holds more than one block, however large a part is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import stored
from feedtables.llm.ordering import placed

FAN = 8
DEPTH = 4
BLOCK = FAN**DEPTH
#: Stands for a node between its siblings in a step of a proof.
HERE = "*"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _joined(nodes: Column) -> Column:
    """The digests of each run of FAN nodes."""
    last = F.floor((F.size(nodes) - 1) / FAN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.concat_ws("", F.slice(nodes, i * FAN + 1, FAN)).cast("binary"), 256))


def _levels(size: Column) -> Column:
    """Levels by which a block is reduced in a tree of ``size`` nodes: all of them, or until one node is left."""
    return sum(((size > FAN**k).cast("int") for k in range(DEPTH)), F.lit(0))


def _tops(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, at, size, digest)`` -> the top node of each block, in the same form."""
    blocks = _block(nodes).groupBy("tree", "block", "size").agg(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("run"))
    top = F.aggregate(F.array_repeat(F.lit(0), _levels(F.col("size"))), F.col("run"), lambda run, _: _joined(run))
    return blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), top[0].alias("digest"))


def _climb(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, and of these, until one node is left for each tree."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].filter("size > 1").isEmpty():
        levels.append(stored(spark, _tops(levels[-1]), "manifest-tops"))
    return levels


def _steps_within(digests: list[str], size: int) -> list[list[str]]:
    """For each node of a block its steps to the block's top: the siblings of each level, with HERE in its own place."""
    steps: list[list[str]] = [[] for _ in digests]
    nodes, under = digests, [[i] for i in range(len(digests))]
    for _ in range(sum(size > FAN**k for k in range(DEPTH))):
        runs = range(0, len(nodes), FAN)
        for start in runs:
            run = nodes[start:start + FAN]
            for k in range(len(run)):
                step = "".join(run[:k]) + HERE + "".join(run[k + 1:])
                for i in under[start + k]:
                    steps[i].append(step)
        under = [[i for one in under[start:start + FAN] for i in one] for start in runs]
        nodes = [_digest("".join(nodes[start:start + FAN])) for start in runs]
    return steps


def _met(nodes: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]]]:
    """A block's nodes in order, and the steps of each to the root."""
    nodes = nodes.sort_values("at")
    beyond = list(outer["steps"].iloc[0])
    return nodes, [own + beyond for own in _steps_within(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))]


def _steps_of_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, steps = _met(nodes, outer)
    return pd.DataFrame({"tree": nodes["tree"], "block": nodes["at"], "steps": steps, "subroot": outer["subroot"].iloc[0]})


def _rows_of_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof of each row, and the root that the row as received leads to."""
    nodes, steps = _met(nodes, outer)
    folded = []
    for received, way in zip(nodes["received"], steps, strict=True):
        for step in way:
            received = _digest(step.replace(HERE, received))
        folded.append(received)
    return pd.DataFrame({"key": nodes["key"], "leaf": nodes["digest"], "subroot": outer["subroot"].iloc[0],
                         "proof_sha256": [_digest("".join(way).replace(HERE, "")) for way in steps], "folded_root": folded})


def _meet(nodes: DataFrame, outer: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each block's nodes together with the steps that lead on from its top node."""
    return _block(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(work, schema)


def manifest(docs: DataFrame, fields: Sequence[str], received: Mapping[str, Column] | None = None, key: str = "doc_id",
             part: str = "lang") -> DataFrame:
    """Each row's ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``fields`` are the columns that a leaf covers; others are ignored. ``received`` maps fields to their values in the
    copy that is to be checked, by default the same; ``folded_root`` is the root that this copy leads to, and
    ``verified`` tells whether it is the right one. ``proof_sha256`` is the digest of all siblings on the way up.

    Null is a part of its own and comes first, as do null keys. Rows that share a key are all leaves, ordered by their
    digest. An empty table gives no rows. Texts may be of any length: only their digests leave the scan.
    """
    spark = docs.sparkSession
    changed = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))          # null before the empty name
    rows = stored(spark, docs.select(
        tree.alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([changed.get(f, F.col(f)) for f in fields]).alias("received")), "manifest-rows")
    leaves = placed(spark, rows, "tree", [F.asc("key"), F.asc("digest")], "manifest")
    levels = _climb(spark, leaves)
    subroots = levels.pop().select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    joints = _climb(spark, placed(spark, subroots, "tree", [F.asc("of")], "manifest-subroots"))

    steps = "tree string, block long, steps array<string>, subroot string"
    top = joints.pop()
    root = (top.first() or {"digest": None})["digest"]
    outer = top.select("tree", F.col("at").alias("block"), F.array().cast("array<string>").alias("steps"), F.lit("").alias("subroot"))
    for nodes in reversed(joints):
        outer = _meet(nodes, outer, _steps_of_block, steps)
    # From here on each subroot is the top node of a tree of its own.
    outer = outer.join(joints[0].select(F.col("at").alias("block"), "of", "digest"), "block").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", F.col("digest").alias("subroot"))
    for nodes in reversed(levels[1:]):
        outer = _meet(nodes, outer, _steps_of_block, steps)
    # Keys go through pandas as text, where nulls don't change their type.
    proved = _meet(leaves.withColumn("key", F.col("key").cast("string")), outer, _rows_of_block,
                   "key string, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
