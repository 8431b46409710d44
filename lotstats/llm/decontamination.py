"""Benchmark decontamination: which words of a document repeat a benchmark's questions or answers.

Every run of ten consecutive words of a benchmark item is a window (an item with fewer words is
one window). All windows go into one Aho-Corasick automaton, which passes over each document's
folded words once, however many windows there are. Hits are mapped back to the original text.

The automaton is built from a block of benchmark items with a fixed bound on its size. A larger
benchmark is worked off in several blocks, one pass over the documents each, so neither the
broadcast nor a worker's memory grows with the benchmark.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.words import fold, words
from lotstats.session import checkpoint_root

WINDOW_WORDS = 10
#: Characters of benchmark text per automaton. Each text character is in up to ten windows.
BLOCK_CHARS = 400_000

_SPAN = T.StructType([T.StructField(n, T.IntegerType()) for n in ("first_word", "last_word", "start", "end")])
_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("leaked_spans", T.ArrayType(_SPAN)),
           T.StructField("leaked_items", T.ArrayType(T.StringType()))]


def item_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> dict[str, set[str]]:
    """Window text -> ids of the items that hold it. Windows begin and end with a space."""
    found: dict[str, set[str]] = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            key = b" " + b" ".join(own[i:i + size]) + b" "
            found.setdefault(key.decode("latin-1"), set()).update([] if item_id is None else [item_id])
    return found


def build_automaton(windows: dict[str, set[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, ids in windows.items():
        automaton.add_word(text, (text.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Inclusive word ranges, sorted, with overlapping and touching ones joined."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def scan_text(text: str | None, automaton: ahocorasick.Automaton | None, earlier: list[dict], items: set[str]) -> tuple[int, list[dict], list[str]]:
    """Number of words, leaked spans and ids of leaked items; ``earlier`` and ``items`` are those of earlier passes."""
    folded = fold(text)
    own = folded.split()
    if automaton is None or not own:
        return len(own), earlier, sorted(items)
    line = b" " + b" ".join(own) + b" "
    hits = [(end, n, ids) for end, (n, ids) in automaton.iter(line.decode("latin-1"))]
    if not hits:
        return len(own), earlier, sorted(items)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    last = np.searchsorted(spaces, [h[0] for h in hits]) - 1
    ranges = {(int(e) - n + 1, int(e)) for e, (_, n, _) in zip(last, hits)}
    for _, _, ids in hits:
        items |= ids
    merged = merge_ranges([*ranges, *((s["first_word"], s["last_word"]) for s in earlier)])
    inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != 0x20, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # start and end byte of each word in turn
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return len(own), [{"first_word": a, "last_word": b, "start": int(chars[edges[2 * a]]), "end": int(chars[edges[2 * b + 1]])}
                      for a, b in merged], sorted(items)


def _pass(documents: DataFrame, items: list[tuple[str | None, str | None]], follows: bool) -> DataFrame:
    windows = documents.sparkSession.sparkContext.broadcast(item_windows(items))

    def start():
        automaton = build_automaton(windows.value) if windows.value else None

        def compute(texts: pa.Array, *before: pa.Array) -> list[pa.Array]:
            rows = zip(texts, *before) if follows else ((t, None, None) for t in texts)
            found = [scan_text(t.as_py(), automaton, s.as_py() if s else [], set(i.as_py()) if i else set()) for t, s, i in rows]
            spans = pa.list_(pa.struct([(f.name, pa.int32()) for f in _SPAN.fields]))
            return [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], spans),
                    pa.array([f[2] for f in found], pa.list_(pa.string()))]

        return compute

    return append_columns(documents, ["text", *["leaked_spans", "leaked_items"] * follows], _FIELDS, start)


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` (with a ``text``) plus ``n_words``, ``leaked_spans`` and ``leaked_items``.

    ``benchmark`` has ``item_id`` and ``text``. A span gives its first and last word, and its
    start and end as character offsets into the original text; spans don't overlap. Every row of
    ``documents`` comes back once, repeated rows too. A null or empty text has no words and no
    leaks. A benchmark item without text has no window; one without an id marks spans, but isn't
    listed. An empty benchmark finds nothing. Columns named like the new ones are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    found = documents
    for block in range(blocks):
        own = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        found = _pass(found, [tuple(r) for r in own.collect()], follows=block > 0)
        if block < blocks - 1:  # else all automata would be in memory at once
            checkpoint_root(documents.sparkSession)
            found = found.checkpoint()
    return found


def leaked_words(spans: str = "leaked_spans"):
    """Number of a document's words that are inside a leaked span."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
