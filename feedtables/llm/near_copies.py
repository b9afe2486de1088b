"""Groups of near copies: texts whose weighted sets of five-word shingles agree to 0.8 or more.

A shingle weighs its number of occurrences times the mean inverse document frequency of its words. Improved
consistent weighted sampling draws shingles from each text so that two texts draw the same one with a probability
equal to their weighted Jaccard similarity. The samples are cut into bands; texts that share a band are compared
sample by sample in their bucket, and likely pairs are verified with the exact similarity of the whole texts. At first
each text is paired with the central and the most similar one of each bucket only. Then the texts that still have a likely
partner in another class get five times as many samples, which tell 0.7 from 0.8, and all pairs of them follow that are
likely by these. Connected texts form a class.

Exact copies are merged first, so a text that very many documents share is one text from there on. Texts that share
no band with another are never moved again. Buckets with very many texts are dealt into blocks. The central text of
the whole bucket joins each block at first; then all blocks meet in pairs, apart from texts in the central text's
class, which are connected already. So the size of a bucket decides how many tasks compare it, not who meets whom.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled, numbered, picked, stored
from feedtables.llm.frequencies import document_frequencies, place, words_of
from feedtables.operators.graph import connected_components
from feedtables.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two texts with a similarity of 0.8 share one of 24 bands of 4 samples with a probability of 0.999997.
BANDS, BAND_SAMPLES = 24, 4
SAMPLES = BANDS * BAND_SAMPLES
#: Pairs that agree in a smaller share of the 96 samples are hardly 0.8 similar: 2.7 standard deviations below it.
LIKELY = 0.69
#: Samples of texts with likely partners in other classes, and the share in which a pair must agree: 3 standard deviations
#: below 0.8.
LONG_SAMPLES, LONG_LIKELY = 5 * SAMPLES, 0.745
#: A bucket with more texts is dealt into blocks of about this size.
LARGE_BUCKET = 5_000
#: Random draws for the sampling; a shingle and a sample choose one of these rows by a hash.
DRAWS = 2**14


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """For consistent weighted sampling with r, c ~ Gamma(2, 1) and beta ~ U(0, 1): r, beta, ln c - r + r*beta, and an odd
    multiplier per sample."""
    rng = np.random.default_rng(20_240_229)
    r, c, beta = rng.gamma(2, 1, DRAWS) + 1e-6, rng.gamma(2, 1, DRAWS), rng.random(DRAWS)
    multipliers = rng.integers(0, 2**63, (LONG_SAMPLES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    return *(x.astype(np.float32) for x in (r, beta, np.log(c) - r + r * beta)), multipliers


def _digest(raw: bytes) -> bytes:
    return blake2b(raw, digest_size=8).digest()


class Shingles:
    """Texts as weighted sets of hashed shingles."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(np.float32)
        self.known: dict[str, int] = {}
        self.hashes, self.weights = np.zeros(1024, np.uint64), np.zeros(1024, np.float32)

    def _number(self, word: str) -> int:
        if len(self.known) == len(self.hashes):
            self.hashes, self.weights = (np.concatenate([x, np.zeros_like(x)]) for x in (self.hashes, self.weights))
        n = self.known[word] = len(self.known)
        raw = word.encode()
        self.hashes[n] = int.from_bytes(_digest(raw), "little")
        self.weights[n] = self.idf[place(word)]
        return n

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct shingles and their weights. A text with fewer than five words is one shingle,
        and so is a text without words."""
        words = words_of(text.lower())
        if len(self.known) > 400_000:
            self.known = {}
        if not words:
            return np.array([int.from_bytes(_digest(b"\n" + text.encode()), "little")], np.uint64), np.ones(1, np.float32)
        numbers = list(map(self.known.get, words))
        if None in numbers:
            numbers = [self.known[word] if word in self.known else self._number(word) for word in words]
        width = min(SHINGLE_WORDS, len(words))
        count = len(words) - width + 1
        numbers = np.array(numbers)
        hashes, weights = self.hashes.take(numbers), self.weights.take(numbers)
        mixed, total = np.zeros(count, np.uint64), np.zeros(count, np.float32)
        for i in range(width):
            mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            total += weights[i:i + count]
        order = mixed.argsort()
        found = mixed[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        times = np.diff(first, append=count).astype(np.float32)
        return found[first], total[order[first]] / np.float32(width) * times

    def samples(self, text: str, count: int = SAMPLES) -> np.ndarray:
        """For each of ``count`` samples, a hash of the shingle and quantised weight that it draws."""
        hashes, weights = self.of(text)
        r, beta, offset, multipliers = _draws()
        multipliers = multipliers[:count]
        logs, every = np.log(weights), np.arange(count)
        least, out = np.full(count, np.inf, np.float32), np.zeros(count, np.uint64)
        for start in range(0, len(hashes), 256):       # so few that the tables of numbers stay in the cache
            part = hashes[start:start + 256]
            row = part * multipliers
            row >>= np.uint64(50)
            row = row.view(np.int64)
            rates = r.take(row, mode="clip")            # rows are in range; this skips the check
            t = logs[start:start + 256] / rates
            t += beta.take(row, mode="clip")
            np.floor(t, out=t)
            value = offset.take(row, mode="clip")
            rates *= t
            value -= rates
            best = value.argmin(axis=1)
            found, steps = value[every, best], t[every, best].astype(np.int64).view(np.uint64)
            better = found < least
            least[better] = found[better]
            out[better] = (part[best] + steps * np.uint64(0xD6E8FEB86659FD93))[better]
        return out

    def similarity(self, one: str, other: str) -> float:
        """Weighted Jaccard similarity of two whole texts."""
        (a, x), (b, y) = self.of(one), self.of(other)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = float(np.minimum(x[i], y[j]).sum(dtype=np.float64))
        return shared / (float(x.sum(dtype=np.float64)) + float(y.sum(dtype=np.float64)) - shared)


def _cut(samples: np.ndarray) -> pa.Array:
    """A row of samples as binary, two bytes each."""
    return pa.array([row.tobytes() for row in (samples >> np.uint64(20)).astype(np.uint16)], pa.binary())


def _signatures(rows: DataFrame, frequencies) -> DataFrame:
    """``rows(row, text)`` -> ``row``, a digest of the text, a key per band, which ends in the band's number, and the samples."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(frequencies.value)
        for batch in batches:
            samples = np.array([shingles.samples(text.as_py()) for text in batch.column(2)], np.uint64).reshape(-1, SAMPLES)
            keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(samples), 1), np.uint64)
            for i in range(BAND_SAMPLES):
                keys = (keys ^ samples[:, i::BAND_SAMPLES]) * np.uint64(0xD6E8FEB86659FD93)
                keys ^= keys >> np.uint64(32)
            keys = (keys & ~np.uint64(31)) | np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.ListArray.from_arrays(np.arange(len(samples) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel()), _cut(samples)],
                ["row", "digest", "keys", "samples"])

    return rows.select("row", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "text").mapInArrow(
        sign, "row long, digest binary, keys array<long>, samples binary")


def _long_samples(rows: DataFrame, frequencies) -> DataFrame:
    """``rows(row, text)`` -> ``(row, samples)`` with more samples; the first ones are those of :func:`_signatures`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(frequencies.value)
        for batch in batches:
            samples = [shingles.samples(text.as_py(), LONG_SAMPLES) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _cut(np.array(samples, np.uint64).reshape(-1, LONG_SAMPLES))], ["row", "samples"])

    return rows.select("row", "text").mapInArrow(sign, "row long, samples binary")


def _central(samples: np.ndarray) -> int:
    """The text that most others were made from: it agrees most with the bucket's majority. A value that more than half
    of the texts have is the median."""
    middle = len(samples) // 2
    return int((samples == np.partition(samples, middle, axis=0)[middle]).sum(axis=1).argmax())


def _best_pairs(samples: np.ndarray, classes: np.ndarray, blocks: np.ndarray | None = None, key: int = 0) -> Iterator[tuple[int, int]]:
    """Each text of a bucket with the central one, and, unless these two are surely near copies, with the most similar
    one before it, if that is likely a near copy. Copies that were edited in different places are all near their
    original, but not always near each other. In a large bucket, texts are compared with those only that have no
    such partner, or are among the first."""
    center = _central(samples)
    near = (samples == samples[center]).mean(axis=1)
    for i in np.flatnonzero(near >= LIKELY).tolist():
        if i != center:
            yield min(i, center), max(i, center)
    kept = np.zeros(len(samples), np.int64)
    n = 0
    for i in range(len(samples)):
        found = bool(near[i] >= SIMILARITY)
        if n and not found:
            agree = (samples[kept[:n]] == samples[i]).mean(axis=1)
            best = int(agree.argmax())
            found = agree[best] >= LIKELY
            if found:
                yield int(kept[best]), i
        if not found or n < LARGE_BUCKET:
            kept[n] = i
            n += 1


def _open(samples: np.ndarray, classes: np.ndarray, blocks: np.ndarray, likely: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text of a cell, those before it that are likely near copies and in another class, and in which samples each
    of them agrees. Where two blocks meet, each has a cell of its own for the pairs within it."""
    two = blocks.min() != blocks.max()
    for i in range(1, len(samples)):
        apart = classes[:i] != classes[i]
        other = np.flatnonzero(apart & (blocks[:i] != blocks[i]) if two else apart)
        agree = samples[other] == samples[i]
        found = agree.mean(axis=1) >= likely
        if found.any():
            yield i, other[found], agree[found]


def _open_texts(samples: np.ndarray, classes: np.ndarray, blocks: np.ndarray, key: int) -> Iterator[tuple[int, int]]:
    """Each text of a cell that has a likely near copy in another class, as a pair with itself."""
    marked = np.zeros(len(samples), bool)
    for i, others, _ in _open(samples, classes, blocks, LIKELY):
        marked[i] = marked[others] = True
    for i in np.flatnonzero(marked).tolist():
        yield i, i


def _open_pairs(samples: np.ndarray, classes: np.ndarray, blocks: np.ndarray, key: int) -> Iterator[tuple[int, int]]:
    """All pairs of a cell that are likely by their long samples and in different classes. Texts that share several bands
    meet in the bucket of each; the first of these bands gives the pair."""
    for i, others, agree in _open(samples, classes, blocks, LONG_LIKELY):
        bands = agree[:, :SAMPLES].reshape(-1, BANDS, BAND_SAMPLES).all(axis=2)
        for j in others[bands.argmax(axis=1) == key & 31].tolist():
            yield j, i


def _dealt(placed: DataFrame) -> DataFrame:
    """Texts in order of their cells: the bucket's key and the two blocks that meet."""
    cell = ["key", "low", "high"]
    return placed.select(*cell, "row", "samples", "class", "block").repartition(*cell).sortWithinPartitions(*cell, "row")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For each cell of :func:`_dealt`: the key, and the rows, samples, classes and blocks of its texts."""

    def arrays() -> tuple[int, list[int], np.ndarray, np.ndarray, np.ndarray]:
        rows, samples, classes, blocks = zip(*texts, strict=True)
        return cell[0], rows, np.frombuffer(b"".join(samples), np.uint16).reshape(len(rows), -1), np.array(classes), np.array(blocks)

    cell, texts = None, []
    for batch in batches:
        for key, low, high, *text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (key, low, high) != cell:
                if texts:
                    yield arrays()
                cell, texts = (key, low, high), []
            texts.append(text)
    if texts:
        yield arrays()


def _block(texts: str):
    """A block for the row, and the number of blocks, in a bucket with so many texts."""
    count = F.ceil(F.col(texts) / LARGE_BUCKET).cast("int")
    return F.pmod(F.xxhash64("key", "row"), F.greatest(count, F.lit(1))).cast("int"), count


def _large_buckets(signed: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(key, center, own, inner, outer)`` of the large buckets: the central text, its class, and how many texts are in
    that class and outside it. There are few such buckets, so their keys are sent to every task."""

    def central(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows, samples, classes, _ in _cells(batches):
            majority = np.partition(samples, len(samples) // 2, axis=0)[len(samples) // 2]
            i = _central(samples)
            yield pa.RecordBatch.from_pylist([{"key": key, "score": int((samples[i] == majority).sum()), "center": rows[i], "own": int(classes[i])}])

    large = signed.select("row", "samples", "class", F.explode("keys").alias("key")).join(
        F.broadcast(sizes.filter(F.col("texts") > LARGE_BUCKET)), "key")
    block = _block("texts")[0]
    centers = _dealt(large.select("*", block.alias("block"), block.alias("low"), block.alias("high"))).mapInArrow(
        central, "key long, score long, center long, own long")
    best = centers.groupBy("key").agg(F.max(F.struct("score", "center", "own")).alias("best")).select("key", "best.center", "best.own")
    best = stored(signed.sparkSession, best, "central-texts")
    inside = F.col("class") == F.col("own")
    return signed.select("class", F.explode("keys").alias("key")).join(F.broadcast(best), "key").groupBy("key", "center", "own").agg(
        F.count_if(inside).alias("inner"), F.count_if(~inside).alias("outer"))


def _candidates(signed: DataFrame, choose, every: bool) -> DataFrame:
    """``signed(row, keys, samples, class)`` -> distinct pairs (a, b) that ``choose`` picks among the texts that share a
    band and aren't all in one class. In a large bucket, each block outside the central text's class meets that class,
    and with ``every`` also each other block."""
    spark = signed.sparkSession
    banded = signed.select("row", "class", F.explode("keys").alias("key"))
    sizes = banded.groupBy("key").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
    sizes = stored(spark, sizes.filter("low <> high").select("key", "texts"), "buckets")
    large = stored(spark, _large_buckets(signed, sizes), "large-buckets")
    members = banded.join(sizes.join(F.broadcast(large), "key", "left"), "key")

    (inner, inners), (outer, outers) = _block("inner"), _block("outer")
    inside = F.col("class") == F.col("own")
    block = F.when(F.col("own").isNull(), 0).when(inside, inner).otherwise(inners + outer)
    met = F.when(F.col("own").isNull(), F.array(F.lit(0))).when(inside, F.sequence(inners, inners + outers - 1)).otherwise(
        F.sequence(F.lit(0), (inners + outers if every else inners) - 1))
    placed = members.select("row", "key", block.alias("block"), F.explode(met).alias("other")).select(
        "row", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows, samples, classes, blocks in _cells(batches):
            found = [(rows[i], rows[j]) for i, j in choose(samples, classes, blocks, key)] if len(rows) > 1 else []
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return _dealt(placed.join(signed.select("row", "samples", "class"), "row")).mapInArrow(compare, "a long, b long").distinct()


def _verified(texts: DataFrame, pairs: DataFrame, frequencies, similarity: float) -> DataFrame:
    """The pairs whose whole texts reach the similarity."""

    @F.arrow_udf("double")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingles = Shingles(frequencies.value)
        for one, other in batches:
            yield pa.array([shingles.similarity(a.as_py(), b.as_py()) for a, b in zip(one, other, strict=True)])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    known = stored(texts.sparkSession, picked(texts, needed, "left_semi"), "candidates")
    both = pairs.join(known.select(F.col("row").alias("a"), F.col("text").alias("one")), "a").join(
        known.select(F.col("row").alias("b"), F.col("text").alias("other")), "b")
    return both.withColumn("similarity", similar("one", "other")).filter(F.col("similarity") >= similarity).select("a", "b", "similarity")


def near_copy_classes(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``rows(row, text)``, a stored table with unique rows -> ``(row, class_row, links)``.

    ``class_row`` is the least row of the class, and ``links`` the number of verified links of the row's text to
    different texts (links within a class that others already connect aren't all verified). Equal texts are in one class whatever they hold.
    """
    spark = rows.sparkSession
    frequencies = spark.sparkContext.broadcast(document_frequencies(rows))
    signed = stored(spark, _signatures(rows, frequencies), "signatures")
    firsts = stored(spark, signed.groupBy("digest").agg(F.min("row").alias("first")), "first-copies")
    copies = signed.select("row", "digest").join(firsts, "digest").select("row", "first")
    # The comparisons read their texts several times, so these are stored instead of joined anew each time.
    texts = signed.select("row", "keys", "samples").join(firsts.select(F.col("first").alias("row")), "row", "left_semi")
    texts = stored(spark, texts, "texts")

    links = _verified(rows, stored(spark, _candidates(texts.withColumn("class", F.col("row")), _best_pairs, False), "pairs"), frequencies, similarity)
    links = stored(spark, links, "links")
    classes = _classes(links)
    texts = stored(spark, texts.join(classes, "row", "left").withColumn("class", F.coalesce("class", "row")), "classed-texts")
    still_open = stored(spark, _candidates(texts, _open_texts, True).select(F.col("a").alias("row")), "open-texts")
    longer = stored(spark, _long_samples(picked(rows, still_open, "left_semi"), frequencies), "long-samples")
    longer = stored(spark, texts.drop("samples").join(longer, "row"), "open-signatures")
    open_pairs = _candidates(longer, _open_pairs, True)
    more = _verified(rows, stored(spark, open_pairs, "open-pairs"), frequencies, similarity)
    links = links.unionByName(stored(spark, more, "more-links")).dropDuplicates(["a", "b"])

    degrees = links.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count("*").alias("links"))
    linked = stored(spark, _classes(links).join(degrees, "row").withColumnRenamed("row", "first"), "classes")
    return copies.join(linked, "first", "left").select(
        "row", F.coalesce("class", "first").alias("class_row"), F.coalesce("links", F.lit(0)).alias("links"))


def _classes(links: DataFrame) -> DataFrame:
    """``(row, class)`` of all linked rows; the class is its least row."""
    ends = links.select(F.explode(F.array("a", "b")).alias("row"), F.col("a").alias("hub"))
    return connected_components(ends, ends, "row", "hub").withColumnRenamed("component", "class")


def drop_near_copies(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one document for each class of near copies.

    Null texts are empty texts and so copies of each other; of repeated rows one stays; an empty table stays empty. The
    columns, whatever their names, are those of ``docs``.
    """
    rows = numbered(docs.sparkSession, docs.select(F.struct("*").alias("doc")), "row", "documents")
    classes = near_copy_classes(rows.select("row", filled(F.col("doc")[text]).alias("text")), similarity)
    gone = classes.filter("row <> class_row").select("row")
    return picked(rows, gone, "left_anti").select("doc.*")


def near_copy_report(docs: DataFrame) -> DataFrame:
    """One row per document: its class (the id of the document that stays), the class's size, its text's number of
    verified links, and whether it stays."""
    rows = numbered(docs.sparkSession, docs.select("doc_id", filled("text").alias("text")), "row", "documents")
    classes = stored(docs.sparkSession, near_copy_classes(rows.select("row", "text")).join(rows.select("row", "doc_id"), "row"), "report")
    sizes = stored(docs.sparkSession, classes.groupBy("class_row").agg(
        F.count("*").alias("class_size"), F.max(F.when(F.col("row") == F.col("class_row"), F.col("doc_id"))).alias("class_id")), "sizes")
    return classes.join(sizes, "class_row").select(
        "doc_id", "class_id", "class_size", "links", (F.col("row") == F.col("class_row")).alias("kept"))


def near_copy_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`near_copy_report` of the ``documents`` table."""
    return near_copy_report(read_table(spark, base_dir, "documents"))
