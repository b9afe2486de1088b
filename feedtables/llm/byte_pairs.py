"""Byte-level byte-pair encoding and decoding of whole texts.

A task gathers the distinct words of its texts and replays the merges over all of them at once: an index
leads from each pair's rank to the places where the pair stands, ranks are taken in ascending order, and a
merge touches only the pairs of its two neighbours. Encoded words are kept for the following texts. No text
is shuffled, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled
from feedtables.llm.letters import splitter
from feedtables.sources.tables import read_table

#: Splits a text into the words that are encoded separately (the pattern published with the rank files).
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded words that a task keeps (about 40 MB); beyond it, it starts anew.
KEPT_WORDS = 150_000
#: Code points of text whose identifiers are handed back at once. A chunk's words take about 100 MB.
CHUNK_CHARS = 2_000_000


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word, by merging the lowest-ranked adjacent pair first, leftmost first."""
    text = b"\0".join(words) + b"\0"           # the byte after a word is its end, never part of a pair
    after = list(range(1, len(text) + 1))      # start of the next symbol
    before = list(range(-1, len(text)))        # start of the symbol before, -1 at the start of a word
    pair = [-1] * len(text)                    # rank of the pair that starts here
    ends = bytearray(len(text) + 1)
    places: dict[int, list[int]] = {}
    rank_of = ranks.get
    start = 0
    for word in words:
        end = start + len(word)
        ends[end] = 1
        before[start] = -1
        for i in range(start, end - 1):
            rank = rank_of(text[i:i + 2])
            if rank is not None:
                pair[i] = rank
                places.setdefault(rank, []).append(i)
        start = end + 1
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        found = places.pop(rank, ())
        for k, i in enumerate(sorted(found)):
            if pair[i] != rank:
                continue                       # a neighbour's merge took one of the two symbols
            gone = after[i]
            follower = after[i] = after[gone]
            pair[i] = pair[gone] = -1
            touched = []
            if not ends[follower]:
                before[follower] = i
                touched.append((i, after[follower]))
            if before[i] >= 0:
                touched.append((before[i], follower))
            lower = False
            for at, stop in touched:
                new = rank_of(text[at:stop])
                pair[at] = -1 if new is None else new
                if new is not None:
                    if new not in places:
                        places[new] = []
                        heapq.heappush(queue, new)
                    places[new].append(at)
                    lower |= new < rank
            if lower:                          # that pair comes before the rest of this rank
                places[rank] = sorted(found)[k + 1:]
                heapq.heappush(queue, rank)
                break
    out, start = [], 0
    for word in words:
        end, ids = start + len(word), []
        while start < end:
            ids.append(ranks[text[start:after[start]]])
            start = after[start]
        out.append(ids)
        start = end + 1
    return out


class Merges:
    """The same merges with numpy: all places of a rank are merged at once."""

    END = 2**31 - 1                            # stands after each word and is part of no pair

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.letters = np.array([ranks.get(bytes([b]), self.END) for b in range(256)], np.int64)
        pairs = {(left << 32) | right: rank for token, rank in ranks.items() for i in range(1, len(token))
                 if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None}
        pairs[2**63 - 1] = self.END            # above all others, so that every search ends within the table
        known, merged = (np.fromiter(values, np.int64, len(pairs)) for values in (pairs.keys(), pairs.values()))
        order = np.argsort(known)
        self.pairs, self.merged = known[order], merged[order]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, END where they don't merge."""
        pair = (left << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.END)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as 32-bit integers, by merging the lowest-ranked pair first, leftmost first."""
        end = self.END
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        token = self.letters[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        token[ends] = end
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        pair = np.append(self._rank(token[:-1], token[1:]), end)       # rank of the pair that starts at each place
        stays = np.ones(len(token), bool)
        places: dict[int, list[int]] = {}
        again: list[int] = []
        found = np.flatnonzero(pair != end)
        for at, rank in zip(found.tolist(), pair[found].tolist(), strict=True):
            places.setdefault(rank, []).append(at)
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(places.pop(rank))
            at = at[pair[at] == rank]          # elsewhere a neighbour's merge took one of the two symbols
            gone = after[at]
            if (pair[gone] == rank).any():     # three equal symbols or more: the leftmost two merge
                free, taken = [], -1
                for i, follower in zip(at.tolist(), gone.tolist(), strict=True):
                    if i != taken:
                        free.append(i)
                        taken = follower
                at = np.array(free)
                gone = after[at]
            follower = after[gone]
            token[at], after[at], before[follower] = rank, follower, at
            stays[gone], pair[gone] = False, end
            for first, second in ((before[at], at), (at, follower)):
                new = pair[first] = self._rank(token[first], token[second])
                for i, value in zip(first[new != end].tolist(), new[new != end].tolist(), strict=True):
                    if value < rank:           # it comes before the word's other pairs of this rank
                        again.append(i)
                    if value not in places:
                        places[value] = []
                        heapq.heappush(queue, value)
                    places[value].append(i)
        ids = token[stays].astype(np.int32)
        stops = np.flatnonzero(ids == end).tolist()
        out = [ids[start:stop].tobytes() for start, stop in zip([0, *(stop + 1 for stop in stops)], stops, strict=False)]
        odd = np.unique(np.searchsorted(ends, again)).tolist()
        for i, one in zip(odd, replay_merges([words[i] for i in odd], self.ranks), strict=True):
            out[i] = np.array(one, np.int32).tobytes()
        return out


class Encoder:
    """Words to token ids, with the words met so far."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = np.full(max(self.ranks.values(), default=-1) + 2, b"", object)     # the last place is no token
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.merges = Merges(self.ranks)
        self.split = splitter(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        split = [self.split(text) for text in texts]
        new = []
        for word in dict.fromkeys(word for words in split for word in words if word not in self.known):
            raw = word.encode()
            if raw in self.ranks:
                self.known[word] = np.array([self.ranks[raw]], np.int32).tobytes()
            else:
                new.append((word, raw))
        if new:
            self.known.update(zip((word for word, _ in new), self.merges.replay([raw for _, raw in new]), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length (one text may be longer)."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
           pattern: str = WORDS) -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids`` (array of int).

    ``rank_file`` is a .tiktoken file, read once by the driver and sent to the tasks (its size doesn't depend on
    the data). Strings that name special tokens are ordinary text. A null or empty text gives an empty array;
    repeated rows each get theirs; an empty table stays empty; a column that is already named ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_file))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value, pattern)
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.list_(pa.int32()))
            for chunk in _chunks(batch):
                found = encoder.encode(chunk)
                starts = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                yield pa.ListArray.from_arrays(starts, np.concatenate(found))
        encoder.known = {}                     # the worker lives on and would hold them while it waits

    return docs.withColumn(ids, encoded(filled(text)))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in column ``decoded`` (binary).

    The inverse of :func:`encode`. A null or empty array gives no bytes, and so do null ids and ids that the
    vocabulary lacks. A column that is already named ``decoded`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_file))

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _encoder(ranks.value, WORDS).tokens
        none = len(tokens) - 1
        for batch in batches:
            out = []
            for row in batch:
                found = row.values.fill_null(none).to_numpy() if row.is_valid else np.zeros(0, np.int32)
                out.append(b"".join(tokens[np.where((found >= 0) & (found < none), found, none)].tolist()))
            yield pa.array(out, pa.binary())

    return docs.withColumn(decoded, joined(F.col(ids)))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode it again: token count, digest of the ids and digest of the decoded bytes."""
    coded = decode(encode(docs.select("doc_id", "text"), rank_file), rank_file)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`token_digests` of the ``documents`` table. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base_dir, "documents"), os.path.join(folder, RANK_FILE))
