"""Groups of documents with exactly the same text, by naming blocks and pairs of blocks with integers.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and numbered; equal
blocks share a number. Adjacent numbers are paired, the distinct pairs are sorted and numbered, and so on until
one number is left for each document. Numbers stand for contents, not for digests of them, so different texts
never meet. Whole texts cross the network once, after each task has merged its equal blocks; all later steps move
numbers. A text that a third of all documents share is one row for each task in every step that numbers blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled, numbered, picked, stored
from feedtables.sources.tables import read_table

BLOCK_BYTES = 8192


def _hash(block: Column) -> Column:
    return F.xxhash64(block)


def _name(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """``parts(row, at, left, right, of)`` -> ``(row, at, name, of)``: equal (left, right) get equal names, which are
    their places in sorted order."""
    distinct = parts.select("left", "right").distinct().repartitionByRange("left", "right").sortWithinPartitions("left", "right")
    names = stored(spark, distinct.withColumn("name", F.monotonically_increasing_id()), "names")
    return stored(spark, parts.join(names, ["left", "right"]).select("row", "at", "name", "of"), "named")


def identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES, hash_block=_hash) -> DataFrame:
    """``texts(row, text)`` -> ``(row, level, name)``, where (level, name) is the same for equal texts only.

    ``row`` is unique and ``texts`` a stored table. Blocks are told apart by a hash first; blocks that share a hash
    and differ get an order among themselves, so the names hold for any ``hash_block``.
    """
    spark = texts.sparkSession
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("text") - 1, F.lit(0)) / block_bytes).cast("int")),
                         lambda i: F.substring(F.col("text").cast("binary"), i * block_bytes + 1, F.lit(block_bytes)))
    cut = texts.select("row", F.posexplode(blocks).alias("at", "block"),
                       F.ceil(F.greatest(F.octet_length("text"), F.lit(1)) / block_bytes).cast("long").alias("of"))
    cut = cut.withColumn("left", hash_block(F.col("block")))
    same_hash = cut.groupBy("left").agg(F.collect_set("block").alias("blocks")).filter(F.size("blocks") > 1)
    shared = stored(spark, same_hash.select("left", F.posexplode(F.array_sort("blocks")).alias("right", "block")), "shared-hashes")
    parts = cut.join(shared, ["left", "block"], "left").select("row", "at", "left", F.coalesce("right", F.lit(0)).cast("long").alias("right"), "of")
    level, done = 0, []
    while True:
        named = _name(spark, parts)
        done.append(named.filter("of = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = named.filter("of > 1")
        if rest.isEmpty():
            break
        even = F.col("at") % 2 == 0
        parts = rest.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at"), F.ceil(F.col("of") / 2).cast("long").alias("of")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        level += 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def copy_groups(rows: DataFrame, block_bytes: int = BLOCK_BYTES, hash_block=_hash) -> DataFrame:
    """``rows(row, key, text)`` -> ``(row, keep_row, keep_key, group_size)``: of equal texts the row with the largest
    key stays, and of equal keys the one with the largest row number. A null key is the smallest."""
    named = identities(rows.select("row", "text"), block_bytes, hash_block).join(rows.select("row", "key"), "row")
    groups = named.groupBy("level", "name").agg(F.max(F.struct("key", "row")).alias("keep"), F.count("*").alias("group_size"))
    groups = stored(rows.sparkSession, groups, "groups")     # a large group's rows can then be split in the join
    return named.join(groups, ["level", "name"]).select(
        "row", F.col("keep.row").alias("keep_row"), F.col("keep.key").alias("keep_key"), "group_size")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the row with the largest ``key`` stays.

    Null texts are empty texts and so copies of each other; of repeated rows one stays; an empty table stays empty.
    The columns, whatever their names, are those of ``docs``.
    """
    rows = numbered(docs.sparkSession, docs.select(F.struct("*").alias("doc")), "row", "documents")
    groups = copy_groups(rows.select("row", F.col("doc")[key].alias("key"), filled(F.col("doc")[text]).alias("text")))
    gone = groups.filter("row <> keep_row").select("row")
    return picked(rows, gone, "left_anti").select("doc.*")


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays of its group of equal texts, and the size of the group."""
    rows = numbered(docs.sparkSession, docs.select("doc_id", filled("text").alias("text")), "row", "documents")
    groups = copy_groups(rows.select("row", F.col("doc_id").alias("key"), "text"))
    digests = rows.select("row", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    return digests.join(groups, "row").select(
        "doc_id", F.col("keep_key").alias("keep_id"), "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def copy_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`copy_report` of the ``documents`` table."""
    return copy_report(read_table(spark, base_dir, "documents"))
