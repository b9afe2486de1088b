"""Prepare a corpus for training: keep good documents, drop exact and near copies, mix the sources and encode.

Each stage takes the documents that the one before it left and returns them with the same columns; the last one adds
the token ids. Stages are written as Parquet in between, so a failed run can go on from the last finished one.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")      # reads documents.parquet and labels.parquet there
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedtables.llm import byte_pairs, exact_copies, mixing, near_copies, quality
from feedtables.llm.common import stored
from feedtables.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality score, learned from the ``labels`` table, finds poor."""
    return quality.keep_good(docs, read_table(spark, base_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents until large sources weigh less and small ones more, in random order."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of every text. The rank file lies in the folder that $TOKENIZER_DIR names."""
    return byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


STAGES = [("quality", keep_good), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixing", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
