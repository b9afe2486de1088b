"""Draw the documents of a corpus that look most like a target, by importance weights over hashed word runs.

Every run of consecutive words is a feature and falls into one of a fixed number of buckets by its checksum. A bucket
that is commoner in the target than in the corpus speaks for a document, a rarer one against it. Adding random noise
of the right shape to the sums turns "take the highest" into sampling without replacement.

The words that make up most of any text are few. Their checksums, and the buckets of the most frequent pairs, are
sent to all tasks; every other word or run is hashed where it stands. Both ways give the same bucket, so totals are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled, stored
from feedtables.llm.ordering import placed
from feedtables.sources.tables import read_table

BUCKETS = 10_000
#: Words and pairs that are sent to all tasks (about 2 MB each).
FREQUENT = 20_000

# A-Z become a-z; digits, letters and all bytes beyond ASCII stay; everything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(_LETTERS).split()


class _States(dict):
    """Checksum of each frequent word; other words are hashed on demand and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _Pairs(dict):
    """Bucket of each frequent pair; other pairs go on from the checksum of their first word."""

    def __init__(self, pairs: dict, states: _States, buckets: int) -> None:
        super().__init__(pairs)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words in ``buckets`` buckets, with the frequent words and pairs known beforehand."""

    longest: int
    buckets: int
    words: tuple[bytes, ...] = ()
    pairs: tuple[tuple[bytes, bytes], ...] = ()

    def lookup(self):
        """A function from a text's words to the buckets of all its features."""
        states = _States({word: crc32(word) for word in self.words})
        pairs = _Pairs({(a, b): crc32(a + b" " + b) % self.buckets for a, b in self.pairs}, states, self.buckets)

        def buckets_of(words: list[bytes]) -> np.ndarray:
            found = [np.fromiter(map(states.__getitem__, words), np.int64, len(words)) % self.buckets]
            if self.longest > 1 and len(words) > 1:
                found.append(np.fromiter(map(pairs.__getitem__, zip(words, words[1:], strict=False)), np.int64, len(words) - 1))
            for n in range(3, min(self.longest, len(words)) + 1):
                runs = (crc32(b" ".join(words[i:i + n])) % self.buckets for i in range(len(words) - n + 1))
                found.append(np.fromiter(runs, np.int64, len(words) - n + 1))
            return np.concatenate(found)

        return buckets_of


def _bytes(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(filled(text).cast("binary").alias("text"))


def _keep_frequent(counts: Counter, most: int) -> None:
    """Forget the rare entries of a counter that has grown to four times ``most``."""
    if len(counts) > 4 * most:
        kept = nlargest(2 * most, counts.items(), key=lambda item: item[1])
        counts.clear()
        counts.update(dict(kept))


def _frequent(docs: DataFrame, text: str, pairs: bool, most: int) -> list:
    """The words (or pairs) that occur most often in all of ``docs``; rare ones may be missed, which costs time only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                words = words_of(value.as_py())
                counts.update(map(b" ".join, zip(words, words[1:], strict=False)) if pairs else words)
                _keep_frequent(counts, most)
        found = counts.most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())], ["feature", "n"])

    counted = _bytes(docs, text).mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "feature").limit(most).collect()
    return [tuple(bytes(r.feature).split(b" ")) if pairs else bytes(r.feature) for r in rows]


def learn_features(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS, most: int = FREQUENT) -> Features:
    """The features of a corpus with its ``most`` frequent words, and pairs where runs are longer than one word."""
    return Features(longest, buckets, tuple(_frequent(docs, text, False, most)),
                    tuple(_frequent(docs, text, True, most)) if longest > 1 else ())


def bucket_totals(docs: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of, total = features.lookup(), np.zeros(features.buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(buckets_of(words_of(value.as_py())), minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = _bytes(docs, text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(features.buckets, np.int64)
    out[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat that a feature in each bucket speaks for the target; each bucket counts once more than met."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, features: Features, gain: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets_of = features.lookup()

        def sums(texts: Iterable) -> Iterator[tuple[int, int, int]]:
            for text in texts:
                words = words_of(text.as_py())
                found = buckets_of(words)
                yield len(words), len(found), int(gain[found].sum())

        for batch in batches:
            values = np.array(list(sums(batch)), np.int64).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], ["n_words", "n_features", "weight"])

    return docs.withColumn("_sums", weighed(filled(text).cast("binary"))).withColumns(
        {name: F.col(f"_sums.{name}") for name in ("n_words", "n_features", "weight")}).drop("_sums")


def with_noise(weighed: DataFrame, seed: int, key: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score``: the weight plus noise that depends on ``seed`` and the key alone (Gumbel noise, in
    thousandths), so that the highest scores are a sample with odds by weight."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def draw(spark: SparkSession, scored: DataFrame, percent: int, least_words: int, key: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the ``percent`` highest scores among texts of ``least_words`` words or
    more, null for all others. Equal scores go by the smaller key, null keys last."""
    rows = stored(spark, scored.withColumn("_enough", F.col("n_words") >= least_words), "importance-scores")
    ranked = placed(spark, rows, "_enough", [F.desc("score"), F.asc_nulls_last(key)], "importance")
    drawn = F.col("_enough") & (F.col("at") < F.floor(F.col("size") * percent / 100))
    return ranked.withColumn("rank", F.when(drawn, F.col("at") + 1)).drop("_enough", "at", "size")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null: not drawn).

    ``docs(doc_id, text)`` is the corpus and ``target(text)`` what it should resemble; other columns are ignored. Null
    and empty texts have no features and weight 0, and are too short to be drawn. Repeated rows each get a rank of
    their own. An empty corpus stays empty; an empty target favours the corpus's rare words. Texts may be of any length.
    """
    docs = docs.select("doc_id", "text")
    features = learn_features(docs, longest=longest, buckets=buckets)
    gain = gains(bucket_totals(docs, features), bucket_totals(target, features))
    scored = with_noise(weigh(docs, features, gain).drop("text"), seed)
    return draw(docs.sparkSession, scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")


def resample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`resample` of the ``documents`` table towards the ``benchmark`` table."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
