"""Token counts of whole texts for a vocabulary of words with end marks, without producing the tokens.

Each distinct word is a linked list of symbols; a heap yields its lowest-ranked adjacent pair until none is
left. A word's count is its initial symbols less its merges. Counts of words already met are kept by the
Python worker. No text is shuffled, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from feedtables.llm.common import filled
from feedtables.llm.letters import splitter
from feedtables.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Counted words that a task keeps (about 50 MB); beyond it, it starts anew.
KEPT_WORDS = 400_000


def count_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges: the lowest rank first, leftmost first."""
    after = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(symbols) - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
            if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue                                   # one of the two was merged meanwhile
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, (symbols[a], symbols[b])))
    return len(symbols) - merges


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable Latin-1 characters
    stand for themselves, the others for the letters from U+0100 on, in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(0x100 + rest.index(b)) for b in range(256)]


class Counter:
    """Token counts by a vocabulary file of the tokenizers library (byte-pair merges with a word-end suffix)."""

    def __init__(self, vocabulary_file: str) -> None:
        spec = json.loads(vocabulary_file)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.words = splitter(split["pattern"]["Regex"])
        # whole strings that are one token wherever they stand in a text
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.normalize = normalizers.Sequence([
            normalizers.NFC(), normalizers.Lowercase()]).normalize_str  # white space is between words, so it can stay
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        return count_symbols(symbols, self.ranks)

    def count(self, text: str) -> int:
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        parts = self.special.split(text)
        total, known = len(parts) - 1, self.known
        for part in parts:
            for word in self.words(self.normalize(part)) if part else ():
                n = known.get(word)
                if n is None:
                    n = known[word] = self.count_word(word)
                total += n
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary_file: str) -> Counter:
    return Counter(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``count`` (long).

    Counts are those of the tokenizers library without begin and end tokens; strings that name special tokens
    count as one token, as they do there by default. A null or empty text counts 0; repeated rows each get their
    count; an empty table stays empty; a column that is already named ``count`` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in batch], pa.int64())
        counter.known = {}                     # the worker lives on and would hold them while it waits

    return docs.withColumn(count, counted(filled(text)))


def length_report(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a model's context of ``limit`` tokens."""
    counted = count_tokens(docs.select("doc_id", "text"), vocabulary_file)
    return counted.select("doc_id", F.octet_length(filled("text")).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def length_report_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`length_report` of the ``documents`` table. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_report(read_table(spark, base_dir, "documents"), os.path.join(folder, VOCABULARY_FILE))
