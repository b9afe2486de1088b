"""Remove every byte that belongs to a passage of a given width which also starts somewhere else in the corpus.

Equal windows of 200 bytes contain the same 32-byte grams, so the gram with the least hash, their anchor, is the same
and at the same place. Grams that are anchors only once in the corpus can't belong to a repeated window, which leaves
most text out. For each other anchor, a document hands out its context: the bytes of all windows with that anchor.
Contexts with equal anchors meet in one shard. A shard sorts its suffixes with numpy by Larsson and Sadakane's
refinement: ranks for a number of bytes give ranks for twice as many, and suffixes that stand alone are left out of
the next sort. Suffixes whose ranks for the full width agree, and that start at different places, are repeated.

An anchor that stands in very many places would make a shard too large, be it in many documents or often in a few. Its
windows are spread over all shards by a digest of their bytes instead, and meet there. Exact copies of a document are repeated as a whole and need no contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from feedtables.llm.common import filled, numbered, picked, stored
from feedtables.sources.tables import read_table

WIDTH, GRAM = 200, 32
#: Bytes of a document that are hashed at a time, and bytes of contexts whose suffixes are sorted at a time.
PIECE, SHARD = 1_000_000, 200_000
#: Occurrences of one anchor that a shard takes (7 MB of contexts); the windows of more frequent anchors are spread.
FREQUENT = 20_000
#: Bits for a place in the text whose suffixes are sorted.
PLACE_BITS = 24

_SPANS_TYPE = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
_SPANS = _SPANS_TYPE.simpleString()


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and the powers of an odd number and of its inverse, modulo 2**64."""
    values = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    size = PIECE + 2 * WIDTH
    return values, *(np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 2**64)))


def _hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    values, powers, inverses = _powers()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * powers[:len(raw)], out=sums[1:])
    out = (sums[width:] - sums[:-width]) * inverses[:len(raw) - width + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, and the first and last place where these windows start."""
    parts, grams = [], WIDTH - GRAM + 1
    for start in range(0, max(len(raw) - WIDTH + 1, 0), PIECE):
        hashes = _hashes(raw[start:start + PIECE + WIDTH - 1], GRAM)
        # the place in the low bits settles ties and tells which gram is the least
        least = (hashes & ~np.uint64(2**21 - 1)) | np.arange(len(hashes), dtype=np.uint64)
        done = 1
        while done < grams:
            step = min(done, grams - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        place = least & np.uint64(2**21 - 1)
        last = np.flatnonzero(np.append(place[1:] != place[:-1], True))
        parts.append((hashes[place[last]].view(np.int64), np.append(0, last[:-1] + 1) + start, last + start))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _by_names(group: np.ndarray, following: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order by (group, following), and for each place in it whether the pair differs from the one before."""
    if 3 * bits <= 63:                           # a plain sort of packed numbers is the fastest
        packed = (group << 2 * bits) | (following << bits) | np.arange(len(group))
        packed.sort()
        order, pairs = packed & (2**bits - 1), packed >> bits
    else:
        pairs = (group << 32) | following
        order = np.argsort(pairs)
        pairs = pairs[order]
    return order, np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]


def window_names(text: np.ndarray) -> np.ndarray:
    """For each place, a number that is equal for equal ``WIDTH`` bytes from there on (the text is padded with zeros).

    The number is the suffix's rank by these bytes: the first place of its group in the suffix order.
    """
    n = len(text)
    if n >= 2**PLACE_BITS:
        raise ValueError(f"{n} bytes are too many to sort at once; the limit is {2**PLACE_BITS - 1}")
    bits = (n + WIDTH).bit_length()
    padded = np.concatenate([text, np.zeros(WIDTH, np.uint8)]).astype(np.int64)
    depth = 5
    high, low = np.zeros(n, np.int64), padded[4:n + 4]
    for i in range(4):
        high = (high << 8) | padded[i:n + i]
    packed = (((high << 8) | low).view(np.uint64) << np.uint64(PLACE_BITS)) | np.arange(n, dtype=np.uint64)
    packed.sort()
    order, heads = (packed & np.uint64(2**PLACE_BITS - 1)).view(np.int64), packed >> np.uint64(PLACE_BITS)
    new = np.append(True, heads[1:] != heads[:-1])[:n]
    rank = np.zeros(n + WIDTH, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while depth < WIDTH:
        alone = new & np.append(new[1:], True)
        order = order[~alone]                    # only groups with several suffixes are sorted again
        step = min(depth, WIDTH - depth)
        group = rank[order]
        by_name, new = _by_names(group, rank[order + step], bits)
        order, group, places = order[by_name], group[by_name], np.arange(len(order))
        opens = np.append(True, group[1:] != group[:-1])[:len(group)]
        rank[order] = group + np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(opens, places, 0))
        depth += step
    return rank[:n]


class Shard:
    """Contexts of whole anchors, and where they stand. Each place of the corpus starts a window of one context only."""

    def __init__(self) -> None:
        self.size = 0
        self.contexts: list[bytes] = []
        self.sources: list[list[tuple[int, int]]] = []
        self.found: list[np.ndarray] = []        # columns row, start, end

    def add(self, group: dict[bytes, list[tuple[int, int]]]) -> None:
        """The contexts of one anchor. One context is repeated as a whole or not at all."""
        if len(group) == 1:
            (context, places), = group.items()
            if len(places) > 1:
                self.found.append(np.array([(row, start, start + len(context)) for row, start in places]))
            return
        self.contexts += group
        self.sources += group.values()
        self.size += sum(map(len, group))

    def spans(self) -> pa.RecordBatch:
        """Rows (row, start, end) of the repeated windows, as runs within their contexts."""
        if self.contexts:
            sizes = np.array([len(context) for context in self.contexts])
            names = window_names(np.frombuffer(b"".join(self.contexts), np.uint8))
            owner = np.repeat(np.arange(len(sizes)), sizes - WIDTH + 1)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - WIDTH + 1) - (sizes - WIDTH + 1), sizes - WIDTH + 1)
            window = names[np.repeat(np.cumsum(sizes) - sizes, sizes - WIDTH + 1) + offset]
            copies = np.array([len(places) for places in self.sources])
            hit = np.flatnonzero((np.bincount(window)[window] > 1) | (copies[owner] > 1))
            cut = np.append(True, (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]]))[:len(hit)]
            first, last = hit[cut], hit[np.append(cut[1:], True)[:len(hit)]]
            places = np.array([place for places in self.sources for place in places])
            begins, many = (np.cumsum(copies) - copies)[owner[first]], copies[owner[first]]
            run = np.repeat(np.arange(len(first)), many)
            source = places[begins[run] + np.arange(len(run)) - (np.cumsum(many) - many)[run]]
            self.found.append(np.column_stack([source[:, 0], source[:, 1] + offset[first][run], source[:, 1] + offset[last][run] + WIDTH]))
        rows = np.concatenate([np.zeros((0, 3), np.int64), *self.found])
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1].astype(np.int32)), pa.array(rows[:, 2].astype(np.int32))],
                                          ["row", "start", "end"])


def _anchor_table(texts: DataFrame) -> DataFrame:
    """``texts(row, text)`` -> ``(row, anchor, times)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found, times = np.unique(anchors(np.frombuffer(text.as_py(), np.uint8))[0], return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row)), pa.array(found), pa.array(times)], ["row", "anchor", "times"])

    return texts.select("row", F.col("text").cast("binary")).mapInArrow(find, "row long, anchor long, times long")


def _in_shards(candidates: DataFrame) -> DataFrame:
    """Spans by the contexts of the anchors in column ``some``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, some in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found, first, last = anchors(np.frombuffer(text, np.uint8))
                shared = np.isin(found, some)
                contexts: dict[tuple[int, bytes], list[int]] = {}
                for anchor, start, end in zip(found[shared].tolist(), first[shared].tolist(), last[shared].tolist(), strict=True):
                    contexts.setdefault((anchor, text[start:end + WIDTH]), []).append(start)
                if contexts:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([a for a, _ in contexts], pa.int64()), pa.array([row] * len(contexts), pa.int64()),
                        pa.array(list(contexts.values()), pa.list_(pa.int32())), pa.array([c for _, c in contexts], pa.binary())],
                        ["anchor", "row", "starts", "context"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, group, last = Shard(), {}, None
        for batch in batches:
            for anchor, row, starts, context in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if anchor != last and group:
                    shard.add(group)
                    group = {}
                    if shard.size > SHARD:
                        yield shard.spans()
                        shard = Shard()
                last = anchor
                group.setdefault(context, []).extend((row, start) for start in starts)
        if group:
            shard.add(group)
        yield shard.spans()

    handed = candidates.filter(F.size("some") > 0).select("row", F.col("text").cast("binary"), "some").mapInArrow(
        cut, "anchor long, row long, starts array<int>, context binary")
    return handed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "row long, start int, end int")


def _spread(candidates: DataFrame) -> DataFrame:
    """Spans by the windows of the anchors in column ``many``, which meet by a digest of their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, many in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                raw = np.frombuffer(text, np.uint8)
                found, first, last = anchors(raw)
                shared = np.isin(found, many)
                starts = np.concatenate([np.arange(a, b + 1, dtype=np.int32) for a, b in zip(first[shared], last[shared], strict=True)])
                for part in np.array_split(starts, len(starts) // PIECE + 1):
                    windows: dict[bytes, list[int]] = {}
                    for i in part.tolist():
                        windows.setdefault(_digest(text[i:i + WIDTH]), []).append(i)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(list(windows), pa.binary()), pa.array([row] * len(windows), pa.int64()),
                        pa.array(list(windows.values()), pa.list_(pa.int32()))], ["digest", "row", "starts"])

    windows = candidates.filter(F.size("many") > 0).select("row", F.col("text").cast("binary"), "many").mapInArrow(
        cut, "digest binary, row long, starts array<int>")
    twice = windows.groupBy("digest").agg(F.sum(F.size("starts")).alias("n")).filter("n > 1").select("digest")
    return windows.join(twice, "digest").select("row", F.explode("starts").alias("start")).withColumn("end", F.col("start") + WIDTH)


def _digest(window: bytes) -> bytes:
    return blake2b(window, digest_size=16).digest()


def _shared_anchors(found: DataFrame) -> DataFrame:
    """``found(row, anchor, times)`` -> per row the anchors that stand elsewhere too: ``some`` for shards, ``many`` to be spread."""
    again = found.groupBy("anchor").agg(F.sum("times").alias("all")).filter("all > 1")
    frequent = F.col("all") > FREQUENT
    return found.join(again, "anchor").groupBy("row").agg(
        F.collect_list(F.when(~frequent, F.col("anchor"))).alias("some"), F.collect_list(F.when(frequent, F.col("anchor"))).alias("many"))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``rows(row, text)``, a stored table with unique rows -> ``(row, text, spans)`` of the texts in which something is
    repeated: the maximal spans of bytes (start, end) that repeated windows cover."""
    spark = rows.sparkSession
    digests = rows.select("row", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").alias("size")).filter(F.col("size") >= WIDTH)
    groups = stored(spark, digests.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "copies")
    texts = picked(rows, groups.select(F.col("first").alias("row")), "left_semi")
    found = stored(spark, _anchor_table(texts), "anchors")
    candidates = stored(spark, picked(rows, _shared_anchors(found), "inner"), "candidates")
    spans = stored(spark, _in_shards(candidates).unionByName(_spread(candidates)), "spans")
    joined = candidates.select("row", "text").join(spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "row")
    copied = digests.join(groups.filter("copies > 1").select("digest"), "digest").select("row")
    whole = rows.join(copied, "row").select("row", "text", F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))).alias("spans"))
    return joined.join(copied, "row", "left_anti").select("row", "text", _united("spans")).unionByName(whole)


def _united(spans: str):
    """The spans of a list, with those that touch or overlap made one."""

    @F.arrow_udf(_SPANS_TYPE)
    def unite(lists: pa.Array) -> pa.Array:
        out = []
        for row in lists.to_pylist():
            merged: list[dict] = []
            for span in sorted(row, key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            out.append(merged)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return unite(F.col(spans)).alias(spans)


def without_spans(text: str = "text", spans: str = "spans"):
    """The bytes of the text outside the spans (binary)."""
    n = F.size(spans)
    raw = F.col(text).cast("binary")
    pieces = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(
        raw, F.coalesce(F.get(F.col(spans), i - 1)["end"], F.lit(0)) + 1,
        F.coalesce(F.get(F.col(spans), i)["start"], F.octet_length(text)) - F.coalesce(F.get(F.col(spans), i - 1)["end"], F.lit(0))))
    return F.unhex(F.array_join(F.transform(pieces, lambda piece: F.hex(piece)), ""))


def remove_repeats(docs: DataFrame, text: str = "text", kept: str = "kept", removed: str = "removed") -> DataFrame:
    """``docs`` with the bytes that stay of each whole text in column ``kept`` (binary; a cut can fall inside a character)
    and the removed spans of bytes in column ``removed``.

    Null texts are empty; texts under 200 bytes stay; of repeated rows nothing stays if they are longer. An empty table
    stays empty; columns that already have the new names are replaced.
    """
    rows = numbered(docs.sparkSession, docs.select(F.struct("*").alias("doc"), filled(text).alias("text")), "row", "documents")
    spans = repeated_spans(rows.select("row", "text"))
    cut = spans.select("row", "spans", without_spans().alias("rest"))
    columns = [F.col("doc")[name].alias(name) for name in docs.columns if name not in (kept, removed)]
    return rows.join(cut, "row", "left").select(
        *columns, F.coalesce("rest", F.col("text").cast("binary")).alias(kept), F.coalesce("spans", F.array().cast(_SPANS)).alias(removed))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and a digest of the bytes that stay."""
    rows = numbered(docs.sparkSession, docs.select("doc_id", filled("text").alias("text")), "row", "documents")
    length = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    cut = repeated_spans(rows.select("row", "text")).select(
        "row", length.alias("n_removed"), F.size("spans").alias("n_spans"), F.sha2(without_spans(), 256).alias("kept_sha256"))
    whole = rows.select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "digest").alias("kept_sha256"))


def repeat_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`repeat_report` of the ``documents`` table."""
    return repeat_report(read_table(spark, base_dir, "documents"))
