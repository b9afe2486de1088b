"""Format conversations for training as prefix trees.

Conversations that begin with the same turns share these turns in the output. Their texts are written once,
depth first: a turn comes after the turn before it and before all else that follows that one. Every turn carries
the position of its first character in its conversation and the intervals of the text that it may attend to
(the turns before it), so a model sees each conversation as if it stood alone.

A turn reads ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end. Control strings inside a
text get a backslash after their ``<``, which :func:`read_trees` takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: A tree is closed after the conversation with which its text reaches this many characters.
TREE_CHARS = 1_000_000
#: Whose texts are learned.
LEARNED = "assistant"

_INTERVALS = "array<struct<start:int,end:int>>"
TREES = ("text string, turns array<struct<start:int,end:int,position:int,parent:int,"
         f"attends:{_INTERVALS},loss:struct<start:int,end:int>>>, conversations array<struct<conv_id:bigint,turn:int>>")
CONVERSATIONS = "conv_id bigint, formatted_chars bigint, turns array<struct<role:string,text:string,learned:string>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Tree:
    """Text and turns of one prefix tree. Conversations come in an order that keeps shared beginnings together."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []      # turns of the last conversation, and their numbers

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self._write(role, text)
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1] if self.path else -1})

    def _write(self, role: str, text: str) -> None:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        start, end = self.size, self.size + len(head) + len(body) + len(END)
        parent = self.path[-1][1] if self.path else -1
        attends, position = [], 0
        if parent >= 0:
            before = self.turns[parent]
            position = before["position"] + before["end"] - before["start"]
            attends = [dict(x) for x in before["attends"]]
            if attends and attends[-1]["end"] == before["start"]:
                attends[-1]["end"] = before["end"]
            else:
                attends.append({"start": before["start"], "end": before["end"]})
        loss = {"start": start + len(head), "end": end - len(END)} if role == LEARNED else None
        self.path.append(((role, text), len(self.turns)))
        self.turns.append({"start": start, "end": end, "position": position, "parent": parent, "attends": attends, "loss": loss})
        self.text += [head, body, END]
        self.size = end

    def row(self) -> dict:
        return {"text": "".join(self.text), "turns": self.turns, "conversations": self.conversations}


def format_trees(conversations: DataFrame, tree_chars: int = TREE_CHARS) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` -> one row per tree: ``text``, its ``turns`` and, for each of its
    ``conversations``, the number of the last turn.

    Turns are ordered by ``turn``, then role and text; repeated rows stay. A null role or text is empty; rows with a
    null ``conv_id`` form one conversation. An empty table gives no trees. A beginning that very many conversations
    share is written once in each tree, and trees have a bounded size, so no task gets all of them.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))      # sorts shared beginnings together
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = spark_schema(TREES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        for batch in batches:
            for row in range(len(batch)):
                conv_id, turns = (column[row].as_py() for column in batch.columns)
                tree.add(conv_id, [(t["role"], t["text"]) for t in turns])
                if tree.size >= tree_chars:
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree = Tree()
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return ordered.select("conv_id", "turns").mapInArrow(build, TREES)


def spark_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of columns given as in a CREATE TABLE."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(ddl))


def read_trees(trees: DataFrame) -> DataFrame:
    """The conversations of :func:`format_trees`, read back from its text: ``conv_id``, ``formatted_chars`` and the
    ``turns`` with role, text and the part that is learned (null for other roles)."""
    schema = spark_schema(CONVERSATIONS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                text, nodes, found = tree["text"], tree["turns"], []
                for conversation in tree["conversations"]:
                    turns, size, at = [], 0, conversation["turn"]
                    while at >= 0:
                        node = nodes[at]
                        role, body = text[node["start"] + len(START):node["end"] - len(END)].split("\n", 1)
                        learned = node["loss"] and unescape(text[node["loss"]["start"]:node["loss"]["end"]])
                        turns.append({"role": unescape_role(role), "text": unescape(body), "learned": learned})
                        size += node["end"] - node["start"]
                        at = node["parent"]
                    found.append({"conv_id": conversation["conv_id"], "formatted_chars": size, "turns": turns[::-1]})
                yield pa.RecordBatch.from_pylist(found, schema)

    return trees.mapInArrow(read, CONVERSATIONS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and digest each: its turns, and the text that is learned."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: t["learned"]), "")
    return read_trees(format_trees(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
