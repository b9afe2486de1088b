"""Quality of texts by a regularised quadratic discriminant over their statistics.

Each text is measured once with built-in functions (lengths, shares of character classes, repetition), on log
scales. Each class has a mean and a covariance, shrunk towards the one that both share; the Cholesky factors are
computed once and sent to the tasks. The score of a text is the probability of the good class, from the
difference of the two log densities. The sums that make up the covariances are aggregated by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled, stored
from feedtables.sources.tables import read_table

#: What is measured, in the order of the array.
STATISTICS = ("length", "words", "distinct_words", "symbols", "digits", "punctuation", "distinct_lines",
              "letters_per_word", "capitals", "lines")
#: Share of the common covariance in that of each class, and what is added to the variances (of standardised values).
SHRINKAGE, RIDGE = 0.6, 0.01
#: Documents with a lower score count as poor.
GOOD = 0.7


def _share(part: Column, whole: Column) -> Column:
    return F.log((part + 0.5) / (whole + 0.5))


def measure(docs: DataFrame, text: str = "text", statistics: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole text in column ``statistics`` (array of double, never null).
    A null text counts as empty; a column that is already named ``statistics`` is replaced."""
    row = docs.select(F.struct("*").alias("row"), filled(text).alias("text"))
    row = row.select("row", "text", F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"),
                     F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "").alias("lines"))

    def number(characters: str) -> Column:
        """Characters of a class: what is left when the others are cut."""
        return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))

    row = row.select("row", F.length("text").alias("length"), F.size("words").alias("words"),
                     F.size(F.array_distinct("words")).alias("distinct_words"), F.size("lines").alias("lines"),
                     F.size(F.array_distinct("lines")).alias("distinct_lines"), number(r"\p{L}").alias("letters"),
                     number(r"\p{N}").alias("digits"), number(r"\p{Lu}").alias("capitals"),
                     number(r".,;:!?'\"()\-").alias("punctuation"),
                     number(r"\p{S}\p{P}").alias("marks"))
    n = F.col("length")
    values = [F.log1p(n), F.log1p("words"), _share(F.col("distinct_words"), F.col("words")),
              _share(F.greatest(F.col("marks") - F.col("punctuation"), F.lit(0)), n), _share(F.col("digits"), n),
              _share(F.col("punctuation"), n), _share(F.col("distinct_lines"), F.col("lines")),
              _share(F.col("letters"), F.col("words")), _share(F.col("capitals"), n), _share(F.col("lines"), n)]
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != statistics]
    return row.select(*kept, F.array(*values).alias(statistics))


@dataclass(frozen=True)
class Discriminant:
    """For each class (poor, good): mean, Cholesky factor of the covariance and log share, of standardised values."""

    centre: np.ndarray
    scale: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]]
    #: Labelled rows that it was learned from.
    learned: int

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        z = (values - self.centre) / self.scale
        densities = [share - np.log(np.diag(factor)).sum() - 0.5 * (np.linalg.solve(factor, (z - mean).T) ** 2).sum(axis=0)
                     for mean, factor, share in self.classes]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit(measured: DataFrame, label: str, statistics: str = "statistics", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from every row of ``measured`` whose ``label`` is 0 (poor) or 1 (good); others are left out.

    Two rows of sums reach the driver. A class without rows gets the common mean and covariance and, like the
    other, half a row on top of its share, so a model comes out of any input, even an empty one.
    """
    p = len(STATISTICS)
    x = [F.element_at(statistics, i + 1) for i in range(p)]
    sums = measured.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(p) for j in range(i + 1))).alias("products")).collect()
    count, total, products = np.zeros(2), np.zeros((2, p)), np.zeros((2, p, p))
    for row in sums:
        lower = np.zeros((p, p))
        lower[np.tril_indices(p)] = row.products
        count[row.label], total[row.label] = row.n, row.sums
        products[row.label] = lower + np.tril(lower, -1).T
    n = max(count.sum(), 1)
    centre = total.sum(axis=0) / n
    scale = np.sqrt(np.maximum(np.diag(products.sum(axis=0)) / n - centre**2, 0)) + 1e-6
    means = [total[k] / count[k] if count[k] else centre for k in (0, 1)]
    own = [(products[k] / count[k] - np.outer(means[k], means[k])) / np.outer(scale, scale) if count[k] else np.eye(p) for k in (0, 1)]
    common = (count[0] * own[0] + count[1] * own[1]) / n if count.sum() else np.eye(p)
    classes = []
    for k in (0, 1):
        covariance = (1 - shrinkage) * own[k] + shrinkage * common + RIDGE * np.eye(p)
        classes.append(((means[k] - centre) / scale, np.linalg.cholesky(covariance), float(np.log((count[k] + 0.5) / (n + 1)))))
    return Discriminant(centre, scale, classes, int(count.sum()))


def score(measured: DataFrame, model: Discriminant, statistics: str = "statistics", name: str = "score") -> DataFrame:
    """``measured`` with each row's probability of good quality in column ``name`` (0 to 1, never null)."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) if len(batch) else np.zeros((0, len(STATISTICS)))
            yield pa.array(model.score(values))

    return measured.withColumn(name, scored(statistics))


def one_label(labels: DataFrame) -> DataFrame:
    """One row per ``doc_id``: where labels disagree, a document counts as poor."""
    return labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))


def held_out(doc_id: str | Column) -> Column:
    """A fixed quarter of the documents, by the checksum of their id, from which no label is learned."""
    name = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(name.cast("binary")) % 4 == 2


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learned from the labels outside the held-out quarter."""
    spark = docs.sparkSession
    measured = stored(spark, measure(docs.select("doc_id", "text")).drop("text"), "statistics")
    model = fit(measured.filter(~held_out("doc_id")).join(one_label(labels), "doc_id"), "quality")
    return score(measured, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`quality_report` of the ``documents`` table by the ``labels`` table."""
    return quality_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score is ``least`` or more. Learns from all labels outside the
    held-out quarter; without labels nothing is known to be poor, and every document stays.

    A null or empty text is scored like any other. Repeated rows have one score, so all of them stay or go. An empty table
    stays empty, and columns of any name are kept.
    """
    measured = measure(docs.select(F.struct("*").alias("document"), "text"))
    known = measure(docs.select("doc_id", "text")).drop("text")
    model = fit(known.filter(~held_out("doc_id")).join(one_label(labels), "doc_id"), "quality")
    if not model.learned:
        return docs
    return score(measured, model).filter(F.col("score") >= least).select("document.*")
