"""How many documents each word occurs in, over all documents, in a table of fixed size.

Words share the table's places by their checksum. The table is as large for any corpus, so it can be sent to every
task; a place that several rare words share overstates their number a little, and for every document alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.common import filled

#: Places of the table (2 MB of longs).
PLACES = 2**18

words_of = re.compile(r"\w+").findall


def place(word: str) -> int:
    return zlib.crc32(word.encode()) % PLACES


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Documents per place, and after the last place the number of all documents. Null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(PLACES + 1, np.int64), {}
        for batch in batches:
            for value in batch.column(0):
                found = set(words_of(value.as_py().lower()))
                if len(known) > 500_000:
                    known.clear()
                for word in found.difference(known):
                    known[word] = place(word)
                places = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
                total[places] += 1          # once for places that occur twice
                total[PLACES] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "documents"])

    counted = docs.select(filled(text).alias("text")).mapInArrow(count, "place long, documents long")
    summed = counted.groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(PLACES + 1, np.int64)
    out[summed["place"].to_numpy()] = summed["documents"].to_numpy()
    return out
