"""Hash tree manifests against a plain recomputation, over several blocks; changed copies; odd rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from feedtables.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top and, for each node, the siblings to its left and right on every level."""
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    ways[i].append((nodes[run.start:k], nodes[k + 1:run.stop]))
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], ways


def expected(rows, received):
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf(row) for row in parts[name]]) for name in names]
    root, tops = tree([top for top, _ in trees])
    out = {}
    for name, (subroot, ways), top in zip(names, trees, tops, strict=True):
        for row, way in zip(parts[name], ways, strict=True):
            folded = leaf((*row[:2], received(row[2])))
            for left, right in way + top:
                folded = digest("".join(left) + folded + "".join(right))
            proof = digest("".join(node for left, right in way + top for node in left + right))
            out[row[0]] = (row[0], leaf(row), subroot, root, proof, folded, folded == root)
    return out


def test_equals_a_plain_recomputation(spark):
    rows = [(i * 3, "en", f"Text {i}" if i % 7 else f"text {i}") for i in range(4100)]
    rows += [(20_000 + i, lang, None if i % 5 == 0 else "A" * i) for i in range(90) for lang in [("de", "", "ü", None)[i % 4]]]
    rows += [(30_000, "one", "x" * 500_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).withColumn("leaf", F.lit(1))
    got = manifest.manifest(docs, FIELDS, {"text": F.lower("text")})
    assert {r.doc_id: tuple(r) for r in got.collect()} == expected(rows, lambda text: text and text.lower())


def test_odd_rows(spark):
    rows = [(None, None, None), (None, None, "a"), (2**60 + 1, "en", "a"), (2**60 + 1, "en", "a"), (5, "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = manifest.manifest(docs, FIELDS).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.manifest(docs.limit(0), FIELDS).collect() == []
    alone = manifest.manifest(docs.filter("doc_id = 5"), FIELDS).first()
    assert alone.leaf == alone.subroot == alone.root == leaf((5, "en", "b")) and alone.proof_sha256 == digest("")
