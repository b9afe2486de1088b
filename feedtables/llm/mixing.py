"""Mix the sources of a corpus to target weights by repeating documents.

Each source has a rate: the size it should have over the size it has. Each document is repeated as often as a
Poisson distribution with that mean says for a number between 0 and 1 that a hash of the document gives, so a
run can be repeated and no source is gathered anywhere. The copies are then dealt out and ordered by a hash,
which is a random order over the whole output. A source with most of the rows is spread like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedtables.llm.common import filled, stored
from feedtables.sources.tables import read_table

#: Without given weights, a source weighs its size to this power: large sources lose, small ones gain.
FLATTENING = 0.7


def poisson_steps(mean: float) -> list[float]:
    """Probability of at most 0, 1, 2, ... events, as far as it differs from 1."""
    if not mean > 0:
        return []
    n = np.arange(int(mean + 12 * math.sqrt(mean)) + 24)
    logs = n * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in n])
    steps = np.cumsum(np.exp(logs))
    return steps[steps < 1 - 2**-52].tolist()


@F.arrow_udf(ArrayType(DoubleType()))
def _steps(means: pa.Array) -> pa.Array:
    return pa.array([poisson_steps(mean or 0.0) for mean in means.to_pylist()], pa.list_(pa.float64()))


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(2**53)


def rates(docs: DataFrame, weights: DataFrame | None = None, scale: float = 1.0, text: str = "text",
          source: str = "source") -> DataFrame:
    """One row per source: ``source``, ``chars`` (size now), ``weight`` (target share) and ``rate`` (mean copies of
    each document). The output has ``scale`` times the size of the input."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.length(filled(text))).cast("double").alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(FLATTENING)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    totals = weighed.agg(F.sum("chars").alias("all_chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))).alias("all_weights")).first()
    all_chars, all_weights = totals["all_chars"] or 0.0, totals["all_weights"] or 0.0
    share = F.col("weight") / F.lit(all_weights or 1.0)
    return weighed.select("source", "chars", share.alias("weight"),
                          F.when(F.col("chars") > 0, share * scale * all_chars / F.col("chars")).otherwise(0.0).alias("rate"))


def mix(docs: DataFrame, weights: DataFrame | None = None, scale: float = 1.0, seed: int = 17, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """Copies of the rows of ``docs``, in random order, so that the sources' sizes (code points of text) stand in
    the proportion of ``weights(source, weight)``, and all together have ``scale`` times the size of the input.

    Null is a source like any other. A source without a weight, or with only empty texts, goes. Rows that agree in
    key and text are repeated equally often. An empty table stays empty. The columns are those of ``docs``.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                      F.xxhash64(F.lit(seed), F.col(key), filled(text)).alias("hash"))
    steps = rates(docs, weights, scale, text, source).select(F.col("source").alias("of"), _steps("rate").alias("steps"), "rate")
    # written first, so that its size is known when the join is planned: few sources are sent to the texts, not the other way
    steps = stored(docs.sparkSession, steps, "rates")
    counted = row.join(steps, F.col("source").eqNullSafe(F.col("of"))).filter(F.col("rate") > 0).select(
        "row", "hash", F.size(F.filter("steps", lambda p: p <= _uniform(F.col("hash")))).alias("copies"))
    copies = counted.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "hash")
    placed = copies.select("row", F.xxhash64(F.lit(seed + 1), "hash", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: every copy with its id, source and text."""
    return mix(docs.select("doc_id", "source", "text"), weights)


def mixed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`mixed_documents` of the ``documents`` table, with sources flattened by their size."""
    return mixed_documents(read_table(spark, base_dir, "documents"))
