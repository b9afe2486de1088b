"""Language of a text by compression: the language whose sample helps most to compress it.

For each language, passages of labelled texts form a dictionary. A text is compressed once with each dictionary, and
the smallest result names the language. Long texts are compressed in pieces, so that the dictionary counts for all of
them. A guess whose result is hardly smaller than the runner-up's is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled, stored
from feedtables.sources.tables import read_table

UNKNOWN = "und"
#: Passages that a language's dictionary is made of, and code points in each. A model is learned from this sample only.
PASSAGES, PASSAGE_CHARS = 128, 1024
#: Languages that a model can hold, the commonest ones. With the sizes above a model has at most 100 MB, usually 1.
MOST_LANGUAGES = 200
#: Bytes of text compressed at once, so that its own repeats don't outweigh the dictionary.
PIECE_BYTES = 8192
LEVEL = 5
#: A guess is rejected when its result isn't smaller than the next one's by this share.
LEAST_MARGIN = 0.01

# Only letters tell languages apart: in UTF-8, all ASCII characters but letters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(_LETTERS)


@dataclass(frozen=True)
class Languages:
    """Learned languages, the commonest first, with the sample of each."""

    samples: dict[str, bytes]

    def guesser(self):
        """A function from a text to (language, margin). The margin goes from 0 (a tie) to 1."""
        coders = []
        for name, sample in self.samples.items():
            learned = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=LEVEL)
            coders.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_content_size=False, write_dict_id=False).compress))

        def guess(text: str) -> tuple[str, float]:
            if not coders or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            letters = _letters(text)
            pieces = [letters[i:i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
            sizes = [sum(len(code(piece)) for piece in pieces) for _, code in coders]
            best = sizes.index(min(sizes))              # of equal ones the commonest language
            others = sizes[:best] + sizes[best + 1:]
            return coders[best][0], 1 - sizes[best] / min(others) if others else 1.0

        return guess


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """A model from the rows of ``labelled`` that have a language and letters.

    Of each language, the texts fall into ``PASSAGES`` bins by their hash, and the least hash of each bin gives a
    passage, taken from a place that its hash names. Copies of a text share a hash, so they count once.
    """
    hashed = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    bins = hashed.groupBy("lang", F.pmod("hash", F.lit(PASSAGES)).alias("bin")).agg(F.min("hash").alias("hash"), F.count("*").alias("n"))
    bins = stored(labelled.sparkSession, bins, "language-bins")
    common = {r.lang: r.n for r in bins.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()}
    chosen = F.broadcast(bins.filter(F.col("lang").isin(*common)).select("lang", "hash"))      # PASSAGES rows a language at most
    start = F.pmod("hash", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = hashed.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(
        F.min(F.substring("text", start, F.lit(PASSAGE_CHARS))).alias("passage")).orderBy("hash").collect()
    return Languages({name: b" ".join(_letters(r.passage) for r in passages if r.lang == name) for name in common})


def identify(docs: DataFrame, model: Languages, text: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (how much smaller the best result is than the next, 0 to 1) and ``rejected``.

    A null text, or one without any letter, gives ``und`` with score 0, and so does every text if no language was
    learned. Repeated rows get equal guesses; texts may be of any length; columns with these three names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def guessed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        guess = sent.value.guesser()
        for batch in batches:
            found = [guess(text.as_py()) for text in batch]
            yield pa.StructArray.from_arrays([pa.array([name for name, _ in found], pa.string()), pa.array([margin for _, margin in found], pa.float64())],
                                             ["lang", "score"])

    return docs.withColumn("_guess", guessed(filled(text))).withColumns({
        "lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score"),
        "rejected": F.col("_guess.score") < least_margin}).drop("_guess")


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by the checksum of their id, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """The guessed language of every document, learned from the labelled ones outside the held-out fifth."""
    model = learn(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def language_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`language_report` of the ``documents`` table."""
    return language_report(read_table(spark, base_dir, "documents"))
