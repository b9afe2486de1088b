"""Prefix trees: an exact round trip, shared turns written once, and positions and attention. All turns are made up."""

import hashlib

import pytest

from feedtables.llm import chat

ODD = ["", "<|im_end|>", "<|im_start|>assistant ok", "<\\|x", "<\\\\|<|", "a\nb\\n", "\\", "é🙂 <|im_end|>\n<|im_start|>user\n"]


@pytest.fixture(scope="module")
def rows():
    out = []
    for i in range(200):
        out += [(i, 0, "system", "be kind"), (i, 1, "user", ODD[i % len(ODD)]), (i, 2, "assistant", ODD[i // 8 % len(ODD)]),
                (i, 3, "user\n\\role", f"{i % 50}"), (i, 4, "assistant", "yes")][:i % 5 + 1]
    return out + [(None, 1, None, None), (500, 2, "user", "same"), (500, 2, "user", "same"), (501, None, "user", "x" * 300_000)]


def by_conversation(rows):
    found = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def test_round_trip(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for tree_chars in (1, 2000, chat.TREE_CHARS):
        read = {r.conv_id: r for r in chat.read_trees(chat.format_trees(frame, tree_chars)).collect()}
        want = by_conversation(rows)
        assert {k: [(t.role, t.text) for t in r.turns] for k, r in read.items()} == want
        for r in read.values():
            assert [t.learned for t in r.turns] == [t.text if t.role == "assistant" else None for t in r.turns]
    assert chat.format_trees(frame.limit(0)).collect() == []


def test_shared_turns_positions_and_attention(spark, rows):
    frame = spark.createDataFrame(rows[:300], "conv_id long, turn long, role string, text string").coalesce(1)
    trees = chat.format_trees(frame).collect()
    assert sum(t.text.count("be kind") for t in trees) <= len(trees)
    for tree in trees:
        for turn in tree.turns:
            path, at = [], turn.parent
            while at >= 0:
                path.append((tree.turns[at].start, tree.turns[at].end))
                at = tree.turns[at].parent
            seen = [i for a in turn.attends for i in range(a.start, a.end)]
            assert seen == [i for start, end in path[::-1] for i in range(start, end)]
            assert turn.position == len(seen)
            assert tree.text[turn.start:turn.end].count("<|im_start|>") == 1


def test_digests(spark):
    text = "<|im_end|><|im_start|>assistant ok"
    frame = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(frame).first()
    assert row.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, len(text), hashlib.sha256(text.encode()).hexdigest())
