"""The quality score: held-out accuracy, and odd input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtables.llm import quality


def made_up(n):
    """Made-up sentences (good), symbol noise and repeated words (poor)."""
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(20, 200))).capitalize() + "."
        poor = i % 5 == 0
        if poor:
            text = " ".join([rng.choice(words)] * 60) if i % 2 else text.replace(" ", " ### $$ ")
        yield i, text, 0 if poor else 1


def test_held_out_accuracy(spark):
    rows = list(made_up(1200))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    found = quality.quality_report(docs, labels).filter("held_out").join(labels, "doc_id").collect()
    assert len(found) > 200
    assert sum(r.predicted == r.quality for r in found) / len(found) > 0.97


def test_whole_table(spark, sf01):
    found = quality.quality_report_job(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = found.filter("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).alias("right"), "quality")
    for row in judged.groupBy("quality").agg(F.avg(F.col("right").cast("int")).alias("share")).collect():
        assert row.share > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (2, "", 2), (2, "", 3), (3, "a b c " * 30_000, None)],
                                 "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(2, 1), (2, 0), (3, None)], "doc_id long, quality int")
    for labels in (none, one):
        rows = quality.quality_report(docs, labels).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    kept = quality.keep_good(docs, none)
    assert kept.columns == docs.columns and kept.count() == 4
    assert quality.quality_report(docs.limit(0), one).collect() == []


def test_documents_that_count_as_poor_are_dropped(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one text"), (2, "another text"), (4, "a third text")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)], "doc_id long, quality int")
    assert quality.keep_good(docs, labels.limit(0)).count() == 3
    monkeypatch.setattr(quality, "score", lambda measured, model: measured.withColumn("score", F.lit(0.6)))
    assert quality.keep_good(docs, labels).count() == 0


def test_kept_rows_are_unchanged(spark):
    rows = list(made_up(400))
    docs = spark.createDataFrame([(i, t, i, f"s{i}", -i) for i, t, _ in rows], "doc_id long, text string, score int, statistics string, document int")
    kept = quality.keep_good(docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int"))
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and 250 < kept.count() < 340


def test_score_equals_densities_from_all_rows(spark):
    """The same discriminant, from covariances of the rows themselves, inverses and determinants."""
    rows = [(i, t, q) for i, t, q in made_up(300)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, quality int")).drop("text")
    scored = quality.score(measured, quality.fit(measured, "quality")).toPandas()
    x, label = np.array(scored.statistics.tolist()), scored.quality.to_numpy()
    z = (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-6)      # texts of one line have statistics that never change
    own = {k: np.cov(z[label == k].T, bias=True) for k in (0, 1)}
    common = sum(own[k] * (label == k).mean() for k in (0, 1))
    logs = []
    for k in (0, 1):
        covariance = 0.4 * own[k] + 0.6 * common + 0.01 * np.eye(z.shape[1])
        away = z - z[label == k].mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        logs.append(np.log(((label == k).sum() + 0.5) / (len(z) + 1)) - 0.5 * np.linalg.slogdet(covariance)[1] - 0.5 * distance)
    odds = np.clip(logs[1] - logs[0], -500, 500)
    assert scored.score.to_numpy() == pytest.approx(1 / (1 + np.exp(-odds)), abs=1e-3)
