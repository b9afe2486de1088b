"""Near copies against all pairs, and the sampling against the exact similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feedtables.llm import near_copies
from feedtables.llm.frequencies import PLACES, document_frequencies

FLAT = np.ones(PLACES + 1, np.int64)


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 6 if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of edited copies, exact copies and texts of their own."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(2000)]
    out = []
    for _ in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(80, 400))]
        out += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.2)]
    return out + [" ".join(rng.choice(vocabulary) for _ in range(100)) for _ in range(100)]


def test_samples_agree_as_often_as_weights_do(texts):
    shingles = near_copies.Shingles(FLAT)
    estimated, exact = [], []
    for a, b in combinations(texts[:32], 2):
        estimated.append((shingles.samples(a) == shingles.samples(b)).mean())
        exact.append(shingles.similarity(a, b))
    errors = np.array(estimated) - np.array(exact)
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.06


def test_similarity_is_weighted_jaccard():
    shingles = near_copies.Shingles(FLAT)
    a, b = "a b c d e f a b c d e".split(), "a b c d e g".split()
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    assert shingles.similarity(" ".join(a), " ".join(b)) == pytest.approx((x & y).total() / (x | y).total())


def test_classes_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    shingles = near_copies.Shingles(document_frequencies(docs))
    vectors, parent = [shingles.of(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if len(np.intersect1d(vectors[i][0], vectors[j][0])) and shingles.similarity(texts[i], texts[j]) >= 0.8:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    report = near_copies.near_copy_report(docs.withColumnRenamed("row", "doc_id")).collect()
    groups = {}
    for row in report:
        groups.setdefault(row.class_id, set()).add(row.doc_id)
    want = {}
    for i in range(len(texts)):
        want.setdefault(root(i), set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))
    assert sum(r.kept for r in report) == len(want) and all(r.class_size == len(groups[r.class_id]) for r in report)


def test_large_buckets_are_divided(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:64])], "doc_id long, text string")
    want = near_copies.drop_near_copies(docs).count()
    monkeypatch.setattr(near_copies, "LARGE_BUCKET", 2)
    assert near_copies.drop_near_copies(docs).count() == want


def one_bucket(spark, shared):
    """Signatures made up for the test: 60 texts that share the keys of some bands; the texts 3 and 41 are near copies, which
    differ in one sample of each band that they don't share."""
    rng = np.random.default_rng(6)
    samples = rng.integers(0, 2**16, (60, near_copies.LONG_SAMPLES)).astype(np.uint16)
    samples[41] = samples[3]
    for band in set(range(near_copies.BANDS)) - shared:
        samples[41, band * near_copies.BAND_SAMPLES] += 1
    rows = [(i, [band if band in shared else 1024 * (i + 1) + band for band in range(near_copies.BANDS)], bytearray(samples[i].tobytes()), i)
            for i in range(60)]
    return spark.createDataFrame(rows, "row long, keys array<long>, samples binary, class long")


@pytest.mark.parametrize("band", [0, 12, 23])
def test_texts_of_a_large_bucket_meet_by_any_band(spark, monkeypatch, band):
    monkeypatch.setattr(near_copies, "LARGE_BUCKET", 5)
    texts = one_bucket(spark, {band})
    pairs = near_copies._candidates(texts, near_copies._open_pairs, True).collect()
    assert [tuple(pair) for pair in pairs] == [(3, 41)]
    assert {pair.a for pair in near_copies._candidates(texts, near_copies._open_texts, True).collect()} == {3, 41}


def test_a_pair_comes_from_the_first_band_that_it_shares():
    samples = np.tile(np.arange(near_copies.LONG_SAMPLES, dtype=np.uint16), (2, 1))
    samples[1, :2 * near_copies.BAND_SAMPLES] += 1
    found = {band: list(near_copies._open_pairs(samples, np.arange(2), np.zeros(2), 32 * 77 + band)) for band in range(near_copies.BANDS)}
    assert found.pop(2) == [(0, 1)] and not any(found.values())


@pytest.mark.parametrize("every", [False, True])
def test_no_task_compares_a_whole_large_bucket(spark, monkeypatch, every):
    monkeypatch.setattr(near_copies, "LARGE_BUCKET", 5)

    def sizes(samples, classes, blocks, key):
        assert len(samples) < 40
        yield 0, 1

    assert near_copies._candidates(one_bucket(spark, set(range(near_copies.BANDS))), sizes, every).count() > 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (2, "...", 3), (3, "!!!", 4), (4, "two words", 5), (5, "Two words!", 6),
                                  (6, "w " * 200_000, 7), (6, "w " * 200_000, 7)], "doc_id long, text string, row int")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert near_copies.drop_near_copies(docs.limit(0)).collect() == []
    assert near_copies.near_copy_report(docs.limit(0)).collect() == []


def test_copies_of_a_late_original_meet_through_it():
    """Samples made up for the test: each copy differs from the original in other places, and from other copies in more."""
    rng = np.random.default_rng(5)
    original = rng.integers(0, 2**16, near_copies.SAMPLES).astype(np.uint16)
    copies = np.tile(original, (300, 1))
    changed = rng.random(copies.shape) < 0.13
    copies[changed] = rng.integers(0, 2**16, int(changed.sum()))
    samples = np.vstack([copies, original])
    pairs = set(near_copies._best_pairs(samples, np.arange(301)))
    assert {(i, 300) for i in range(300)} <= pairs and len(pairs) <= 600
