"""Chats as training text, with turns that several chats begin with written only once.

Chats are sorted by their turns, so those that begin alike follow each other. Each writes only the
turns that the one before it doesn't share. Read in this order, the turns are a prefix tree, depth
first. A turn keeps its position within its own chat and the stretches of text before it that
belong to its ancestors, which are all that it may attend to.

The text is cut into packs of a bounded size. A pack is complete in itself: turns that its chats
share with those of an earlier pack are written again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACK_CHARS = 1_000_000

#: What a turn of each role begins and ends with. Other roles are named in the text.
TURNS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]", "[/TURN]")
#: A control string in a text gets one backslash more after its first character, and loses it again when read.
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST\]|ROLE\]|TURN\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|ROLE\]|TURN\]|s>))")

PACK_SCHEMA = ("text string, segments array<struct<parent int, start int, end int, text_start int, text_end int, loss boolean, position int, "
               "attends array<struct<start int, end int>>>>, chats array<struct<conv_id long, leaf int>>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What comes before the text, the escaped text, and what comes after it."""
    if role in TURNS:
        return TURNS[role][0], escape(text), TURNS[role][1]
    return OTHER[0] + escape(role) + OTHER[1], escape(text), OTHER[2]


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    for role, (before, after) in TURNS.items():
        if formatted.startswith(before) and formatted.endswith(after):
            return role, unescape(formatted[len(before):len(formatted) - len(after)])
    role, _, text = formatted.removeprefix(OTHER[0]).partition(OTHER[1])
    return unescape(role), unescape(text.removesuffix(OTHER[2]))


class Pack:
    """Chats in sorted order as one text with its turns' places."""

    def __init__(self):
        self.texts: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.chats: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the latest chat and their segments

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            before, text, after = format_turn(*turn)
            parent = self.path[-1][1] if self.path else -1
            above = self.segments[parent] if self.path else None
            attends = [dict(a) for a in above["attends"]] if above else []
            if above and attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = above["end"]
            elif above:
                attends.append({"start": above["start"], "end": above["end"]})
            start, inner = self.size, self.size + len(before)
            self.size = inner + len(text) + len(after)
            self.texts += [before, text, after]
            self.path.append((turn, len(self.segments)))
            self.segments.append({"parent": parent, "start": start, "end": self.size, "text_start": inner, "text_end": inner + len(text),
                                  "loss": turn[0] == "assistant", "position": above["position"] + above["end"] - above["start"] if above else 0,
                                  "attends": attends})
        self.chats.append({"conv_id": conv_id, "leaf": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"text": "".join(self.texts), "segments": self.segments, "chats": self.chats}


def _arrow_schema(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def format_chats(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of all chats in ``conversations (conv_id, turn, role, text)``.

    A pack has its ``text``, its ``segments`` and its ``chats``. A segment is a turn: its parent
    segment (-1: none), its place in the text and that of its bare text, whether the loss counts
    for the bare text, its position in its chat, and the places that it attends to beside itself.
    A chat names its last segment. Places and positions are in characters.

    Turns are in the order of ``turn``, null first, then role and text. Null roles and texts are
    empty. Repeated rows are turns of their own.
    """
    empty = F.lit("")
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    chats = conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(turns.alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    # Equal chats are told apart by their id, so a chat that many repeat can be split between tasks.
    ordered = chats.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")
    schema = T.DataType.fromDDL(PACK_SCHEMA)

    def run(batches):
        arrow, pack = _arrow_schema(schema), Pack()
        for batch in batches:
            for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                pack.add(conv_id, [(t["role"], t["text"]) for t in own.as_py()])
                if pack.size >= pack_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], arrow)
                    pack = Pack()
        if pack.chats:
            yield pa.RecordBatch.from_pylist([pack.row()], arrow)

    return ordered.mapInArrow(run, schema)


def read_chats(packs: DataFrame) -> DataFrame:
    """``(conv_id, turns, loss_texts, formatted_chars)`` of every chat, read from the packs' text.

    ``turns`` has each turn's role and text, ``loss_texts`` what the loss counts for, unescaped.
    """
    schema = T.DataType.fromDDL("conv_id long, turns array<struct<role string, text string>>, loss_texts array<string>, formatted_chars long")

    def run(batches):
        arrow = _arrow_schema(schema)
        for batch in batches:
            for pack in batch.to_pylist():
                text, segments, rows, size = pack["text"], pack["segments"], [], 0
                for chat in pack["chats"]:
                    own, at = [], chat["leaf"]
                    while at >= 0:
                        own.append(segments[at])
                        at = segments[at]["parent"]
                    own.reverse()
                    turns = [parse_turn(text[s["start"]:s["end"]]) for s in own]
                    rows.append({"conv_id": chat["conv_id"], "turns": [{"role": r, "text": t} for r, t in turns],
                                 "loss_texts": [unescape(text[s["text_start"]:s["text_end"]]) for s in own if s["loss"]],
                                 "formatted_chars": sum(s["end"] - s["start"] for s in own)})
                    size += rows[-1]["formatted_chars"]
                    if size > 4 * PACK_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return packs.mapInArrow(run, schema)
