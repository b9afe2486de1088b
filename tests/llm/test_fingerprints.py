"""Fingerprints: equal for equal texts, and the closer, the more two texts agree."""

import math
import random
import re
from hashlib import blake2b
from zlib import crc32

import numpy as np

from feedtables.llm import fingerprints, frequencies


def test_frequencies_equal_a_count(spark):
    docs = spark.createDataFrame([("a b a",), ("B c",), (None,), ("",)], "text string")
    counts = frequencies.document_frequencies(docs)
    assert counts[-1] == 4
    assert [counts[frequencies.place(w)] for w in "abcd"] == [1, 2, 1, 0]


def test_likeness_follows_shared_text(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulnrstm") for _ in range(7)) for _ in range(3000)]
    texts = [[rng.choice(words) for _ in range(200)] for _ in range(60)]
    rows = [(i, " ".join(t), " ".join(t[:190] + texts[i - 1][:10]), " ".join(t[:120] + texts[i - 1][:80]), " ".join(texts[i - 1]))
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "fingerprint long, text string, light string, heavy string, other string")
    columns = {"text": "f", "light": "g", "heavy": "h", "other": "o"}
    near = fingerprints.fingerprint(docs, columns).select(*(fingerprints.likeness("f", x).alias(f"near_{x}") for x in "fgho")).toPandas().mean()
    assert near.near_f == 1 and 1 > near.near_g > near.near_h + 0.2 and near.near_h > near.near_o + 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), ("", "a"), ("...", None), ("w " * 100_000, "w"), ("a", "a b")], "text string, other string")
    rows = fingerprints.fingerprint(docs, {"text": "f", "other": "g"})
    found = rows.select("f", "g", fingerprints.likeness("f", "g").alias("near")).collect()
    assert [r.f for r in found[:3]] == [""] * 3 and found[3].near == 1 and found[0].near == 0
    assert all(0 <= r.near <= 1 for r in found)
    assert fingerprints.fingerprint(docs.limit(0), {"text": "f"}).collect() == []


def test_digests_equal_those_of_terms_counted_anew(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (n + 1) for n in range(400)], k=60)) for _ in range(80)]
    terms = [set(re.findall(r"\w+", t)) for t in texts]
    found = fingerprints.fingerprint(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), {"text": "f"}).collect()
    places = 2**18
    held = {w: crc32(w.encode()) % places for w in words}
    documents = {w: sum(any(held[x] == held[w] for x in t) for t in terms) for w in words}
    band = {w for w in words if documents[w] and 0.1 <= math.log(80 / documents[w]) / math.log(80) <= 0.95}
    assert 0 < len(band) < sum(n > 0 for n in documents.values())
    draws = np.random.default_rng(20_250_117).random((places, 12), np.float32)
    for row in found:
        kept = sorted(terms[row.n] & band) or sorted(terms[row.n])
        digests = [blake2b(" ".join(kept).encode(), digest_size=8).hexdigest()]
        for size in range(3, 13):
            for repeat in range(12):
                lexicon = [w for w in kept if draws[held[w], repeat] < 2.0**-size]
                digests.append(f"{crc32(''.join(lexicon).encode()) & 0xFFFF:04x}" if lexicon else "")
        assert row.f == "-".join(digests)
