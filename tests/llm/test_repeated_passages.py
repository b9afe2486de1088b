"""Repeated passages against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from feedtables.llm import repeated_passages as repeats

W = repeats.WIDTH


def expected(texts):
    raws = [(t or "").encode() for t in texts]
    count = Counter(raw[i:i + W] for raw in raws for i in range(len(raw) - W + 1))
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - W + 1):
            if count[raw[i:i + W]] > 1:
                gone[i:i + W] = b"\1" * W
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(raw), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(raw, gone, strict=True) if not g)).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages around the limit, edited and exact copies, and periodic text."""
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("aeioulnrst é") for _ in range(n))

    shared = [prose(n) for n in (150, 185, 190, 200, 230, 400, 900)]
    out = [prose(rng.randint(0, 500)) + rng.choice(shared) + prose(rng.randint(0, 500)) for _ in range(80)]
    out += [out[0], out[1], out[1], shared[5], shared[5][:199], shared[6][:300] + "x" + shared[6][301:], prose(30) + shared[6] + prose(9) + shared[6]]
    return out + [None, "", "a" * 199, "a" * 200, "a" * 201, "a" * 1000 + prose(300), "abcdefg " * 200, "x" + "abcdefg " * 60, prose(3000), prose(3000)]


def report(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in repeats.repeat_report(docs).collect()}
    return [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in map(rows.__getitem__, range(len(texts)))]


def test_equals_all_windows(spark, texts):
    assert report(spark, texts) == list(expected(texts))


def test_frequent_passages_and_small_pieces(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 3)
    monkeypatch.setattr(repeats, "SHARD", 2000)
    monkeypatch.setattr(repeats, "PIECE", 700)
    assert report(spark, texts) == list(expected(texts))


def test_anchors_that_are_often_in_few_documents_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 10)
    found = spark.createDataFrame([(1, 7, 6), (2, 7, 5), (1, 8, 5), (2, 8, 5), (2, 9, 1)], "row long, anchor long, times long")
    assert sorted((r.row, r.some, r.many) for r in repeats._shared_anchors(found).collect()) == [(1, [8], [7]), (2, [8], [7])]


def test_too_many_bytes_to_sort_are_an_error():
    with pytest.raises(ValueError, match="too many"):
        repeats.window_names(np.zeros(2**24, np.uint8))


def test_names_are_equal_for_equal_windows_only():
    text = np.frombuffer(("abcab" * 200 + "b" * 300 + "abcab" * 90).encode(), np.uint8)
    names = repeats.window_names(text)
    found = {}
    for i in range(len(text) - W + 1):
        assert found.setdefault(text[i:i + W].tobytes(), names[i]) == names[i]
    assert len(set(found.values())) == len(found)


def test_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "short", 2), (2, "y" * 300, 3), (2, "y" * 300, 3), (3, "z" * 250_000, 4)], "doc_id long, text string, kept int")
    rows = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept), len(r.removed)) for r in rows) == [(0, b"", 0), (1, b"short", 0), (2, b"", 1), (2, b"", 1), (3, b"", 1)]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
