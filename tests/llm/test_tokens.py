"""Token ids and counts against the public tokenizer libraries."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedtables.llm import byte_pairs, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANK_FILE = os.path.join(FOLDER, byte_pairs.RANK_FILE)
VOCABULARY_FILE = os.path.join(FOLDER, token_counts.VOCABULARY_FILE)

#: Made-up texts with the cases that tokenizers treat specially.
TEXTS = [
    None, "", " ", "   \n\n  x", "Hello world, it's 2024!", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "ΑΣ ΟΔΟΣ İstanbul ẞ", "é é ﬁ",
    "<|endoftext|> and <|startoftext|>x<|endoftext|>", "<|ENDOFTEXT|>", "日本語のテキスト 🙂🙂👩‍👩‍👧", "\x00\x01\t\r\n", "tab\tand nbsp em",
    "letters of a newer Unicode version \u0558a \ua7ceb 1\U00011de0",
    "l'été n'est we'll I'D", "x" * 3000, "word " * 2000, "Hello world, it's 2024!"]


def random_texts(n):
    rng = random.Random(5)
    letters = "aaabcdeeeghinorst   \n,.'1289éßÈ中́"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANK_FILE, "rb"))}
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_replayed_merges_equal_the_library(library):
    texts = random_texts(3000)
    encoder = byte_pairs.Encoder(open(RANK_FILE, "rb").read(), byte_pairs.WORDS)
    assert [x.tolist() for x in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_a_new_pair_of_lower_rank_is_merged_first():
    ranks = {bytes([b]): i for i, b in enumerate(b"abcd")} | {b"ab": 9, b"abc": 5, b"cab": 6, b"bca": 7}
    encoding = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    words = [b"abcabcab", b"cabcabd", b"ababab", b"dabc"]
    expected = [encoding.encode_ordinary(w.decode()) for w in words]
    assert byte_pairs.replay_merges(words, ranks) == expected
    assert [np.frombuffer(ids, np.int32).tolist() for ids in byte_pairs.Merges(ranks).replay(words)] == expected


def test_encode_and_decode_rows(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("decoded", F.lit(1))
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANK_FILE), RANK_FILE).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "Hello world"), (None, None)], "doc_id long, text string")
    first, second = sorted(byte_pairs.token_digests(docs, RANK_FILE).collect(), key=lambda r: r.doc_id or 9)
    ids = library.encode_ordinary("Hello world")
    assert first.n_tokens == len(ids)
    assert first.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert first.decoded_sha256 == hashlib.sha256(b"Hello world").hexdigest()
    assert second.n_tokens == 0 and second.decoded_sha256 == second.ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_pairs.token_digests(docs.limit(0), RANK_FILE).collect() == []


def test_ids_without_a_token_decode_to_nothing(spark):
    rows = spark.createDataFrame([([39, None, -1, 999_999, 39],), (None,), ([],)], "token_ids array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode(rows, RANK_FILE).collect()] == [b"HH", b"", b""]


def test_counts_equal_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY_FILE)
    texts = TEXTS + random_texts(2000)
    docs = spark.createDataFrame(list(enumerate(texts)), "n_bytes long, text string")
    for row in token_counts.count_tokens(docs, VOCABULARY_FILE).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    report = token_counts.length_report(docs.withColumnRenamed("n_bytes", "doc_id"), VOCABULARY_FILE)
    assert {r.doc_id: r.n_bytes for r in report.collect()} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert {r.doc_id for r in report.filter("over_limit").collect()} <= {14, 15}
