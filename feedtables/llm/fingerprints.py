"""Fingerprints of documents from the terms that are neither common nor rare.

A fingerprint is a list of digests. Each is taken over the sorted distinct terms of a text that belong to one
lexicon: the first over all terms of a band of inverse document frequency, the others over random subsets of
that band, from an eighth of it down to a few thousandths. A change of the text leaves those digests alone whose
lexicon misses it. Where a lexicon holds about one term of a text, the share of equal digests is the share of terms
that two texts have in common. No text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtables.llm.common import filled
from feedtables.llm.frequencies import PLACES, document_frequencies, words_of

#: Band of the inverse document frequency, as a share of its greatest possible value.
BAND = (0.1, 0.95)
#: Shares of the band's terms in each random lexicon; there are ``REPEATS`` lexicons of each.
SHARES, REPEATS = [2.0**-n for n in range(3, 13)], 12


@lru_cache(maxsize=1)
def _memberships() -> list[list[int]]:
    """The random lexicons of each place of the frequency table, and so of each term. One draw for each repeat tells how far
    down the sizes a term stays: a smaller lexicon is a random part of the next larger one."""
    draws = np.random.default_rng(20_250_117).random((PLACES, REPEATS), np.float32)
    held = np.concatenate([draws < share for share in SHARES], axis=1)
    ends = np.cumsum(held.sum(axis=1)).tolist()
    members = np.nonzero(held)[1].tolist()
    return [members[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Lexicons:
    """The terms of the band and their random subsets."""

    def __init__(self, frequencies: np.ndarray) -> None:
        n = max(int(frequencies[-1]), 2)
        idf = np.log(n / np.maximum(frequencies[:-1], 1)) / math.log(n)
        self.in_band = ((idf >= BAND[0]) & (idf <= BAND[1])).tobytes()
        self.members = _memberships()

    def fingerprint(self, text: str) -> str:
        terms = [word.encode() for word in sorted(set(words_of(text.lower())))]
        if not terms:
            return ""
        placed = [(term, crc32(term) % PLACES) for term in terms]
        chosen = [x for x in placed if self.in_band[x[1]]] or placed     # all, if they are only very common or very rare
        sums = [0] * (len(SHARES) * REPEATS)
        for term, at in chosen:
            for k in self.members[at]:
                sums[k] = crc32(term, sums[k])
        whole = blake2b(b" ".join([term for term, _ in chosen]), digest_size=8).hexdigest()
        return "-".join([whole, *[f"{x & 0xFFFF:04x}" if x else "" for x in sums]])


def fingerprint(docs: DataFrame, columns: dict[str, str], frequencies: np.ndarray | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a fingerprint for each column of texts: ``columns`` leads from texts to new columns.

    ``frequencies`` are those of the corpus (:func:`document_frequencies`), by default of column ``text``. Equal
    texts have equal fingerprints; a null text or one without words has an empty one. Repeated rows each get theirs;
    an empty table stays empty; columns that already have the new names are replaced.
    """
    counts = document_frequencies(docs, text) if frequencies is None else frequencies
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("string")
    def printed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicons = Lexicons(shared.value)
        for batch in batches:
            yield pa.array([lexicons.fingerprint(value.as_py()) for value in batch], pa.string())

    return docs.withColumns({name: printed(filled(source)) for source, name in columns.items()})


def likeness(one: str, other: str) -> Column:
    """Estimated share of terms that two fingerprinted texts have in common (0 to 1).

    It is the share of equal digests among the lexicons that hold terms of either text, at those lexicon sizes
    where half of the lexicons or fewer do (at the smallest size for texts with very many terms).
    """
    def digests(name: str) -> Column:
        return F.slice(F.split(name, "-"), 2, len(SHARES) * REPEATS)

    def estimate(pairs: Column) -> Column:
        def counts(i: Column) -> Column:
            held = F.filter(F.slice(pairs, i * REPEATS + 1, F.lit(REPEATS)), lambda p: F.concat(
                F.coalesce(p["a"], F.lit("")), F.coalesce(p["b"], F.lit(""))) != "")
            return F.struct(F.size(held).alias("held"), F.size(F.filter(held, lambda p: F.coalesce(p["a"] == p["b"], F.lit(False)))).alias("equal"))

        sizes = F.transform(F.sequence(F.lit(0), F.lit(len(SHARES) - 1)), counts)
        sparse = F.filter(sizes, lambda s, i: (s["held"] <= REPEATS // 2) | (i == len(SHARES) - 1))
        return F.aggregate(sparse, F.struct(F.lit(0).alias("held"), F.lit(0).alias("equal")), lambda acc, s: F.struct(
            (acc["held"] + s["held"]).alias("held"), (acc["equal"] + s["equal"]).alias("equal")),
            lambda acc: F.when(acc["held"] > 0, acc["equal"] / acc["held"]).otherwise(0.0))

    # As the element of an array, the pairs are split once and not again for each lexicon size.
    split = F.array(F.arrays_zip(digests(one).alias("a"), digests(other).alias("b")))
    return F.when(F.col(one) == F.col(other), 1.0).otherwise(F.element_at(F.transform(split, estimate), 1))
