"""Importance resampling: buckets, weights, scores and ranks against a plain recomputation; odd rows."""

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from feedtables.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(docs, target, longest, buckets, percent, least_words):
    found = {key: features(text, longest, buckets) for key, text in docs}
    corpus, wanted = [0] * buckets, [0] * buckets
    for _, places in found.values():
        for b in places:
            corpus[b] += 1
    for text in target:
        for b in features(text, longest, buckets)[1]:
            wanted[b] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
            for s, t in zip(corpus, wanted, strict=True)]
    rows = {}
    for key, (words, places) in found.items():
        uniform = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in places)
        rows[key] = [key, len(places), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    order = sorted((k for k in rows if found[k][0] >= least_words), key=lambda k: (-rows[k][3], k))
    for rank, key in enumerate(order[:len(order) * percent // 100], 1):
        rows[key][4] = rank
    return {key: tuple(row) for key, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_recomputation(spark, longest):
    # texts made up for the test: some words are frequent, some occur once
    words = ["The", "corpus", "été", "x86", "SPARK", "naïve"]
    texts = [" ".join(words[(i * j) % 6] if j % 5 else f"w{i}-{j}" for j in range(i % 60)) for i in range(400)]
    docs = [*enumerate(texts), (1000, None), (1001, ""), (1002, "...; ;"), (1003, texts[59]), (1004, "Word " * 50_000)]
    target = ["the corpus of Spark", None, "x86 naïve"]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit("kept out"))
    got = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=10, longest=longest, buckets=500)
    assert {r.doc_id: tuple(r) for r in got.collect()} == expected(docs, target, longest, 500, 10, 20)


def test_repeated_and_missing_keys(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resample(docs, docs, percent=100).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).collect() == []
    assert importance.resample(docs, docs.limit(0)).count() == 4


def test_rare_words_are_forgotten_first():
    counts = importance.Counter({f"w{i}": 1 for i in range(100)} | {"often": 9})
    importance._keep_frequent(counts, 10)
    assert len(counts) == 20 and counts["often"] == 9
