"""Exact copies against a dictionary of texts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedtables.llm import exact_copies

#: Made-up texts: equal blocks in other places, one block more, equal ends, long texts that differ in one letter.
TEXTS = ["", None, "a", "a", "abcd", "abcdabcd", "abcdabc", "abcdabcdabcd", "abcdabcdabcde", "é🙂é🙂", "é🙂é🙂", "x" * 5000,
         "x" * 5000, "x" * 4999 + "y", "x" * 4999, "dcba", "abcdabcdabcd"]


def expected(rows):
    groups = defaultdict(list)
    for i, (key, text) in enumerate(rows):
        groups[text or ""].append((key is not None, key, i))
    return groups


@pytest.mark.parametrize("hash_block", [exact_copies._hash, lambda block: F.length(block) % 2])
def test_groups_hold_equal_texts_only(spark, hash_block):
    rows = spark.createDataFrame([(i, i % 7, t or "") for i, t in enumerate(TEXTS)], "row long, key long, text string")
    found = {r.row: r for r in exact_copies.copy_groups(rows, 4, hash_block).collect()}
    assert len(found) == len(TEXTS)
    for group in expected([(i % 7, t) for i, t in enumerate(TEXTS)]).values():
        _, key, keep = max(group)
        for _, _, i in group:
            assert (found[i].keep_key, found[i].keep_row, found[i].group_size) == (key, keep, len(group))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (None, "", 1), (5, "t", 2), (5, "t", 2), (6, "t", 3), (7, "u" * 20_000, 4)],
                                 "doc_id long, text string, row int")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.row) for r in kept.collect()) == [(0, 1), (6, 3), (7, 4)]
    report = exact_copies.copy_report(docs).collect()
    assert len(report) == 6 and sum(r.kept for r in report) == 3 and {r.keep_id for r in report} == {None, 6, 7}
    assert exact_copies.drop_copies(docs.limit(0)).collect() == []


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = docs.groupBy(F.coalesce("text", F.lit("")).alias("t")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    report = exact_copies.copy_report_job(spark, sf0001)
    assert report.select("text_sha256", "keep_id", "group_size").distinct().exceptAll(
        want.select(F.sha2(F.col("t").cast("binary"), 256), "keep_id", "n")).count() == 0
    assert report.count() == docs.count() and report.filter("kept").count() == want.count()
