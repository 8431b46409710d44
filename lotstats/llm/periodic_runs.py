"""Passages that repeat themselves: runs of words with a period, found through synchronising positions.

A run is a stretch of words that reads the same a period further on, at least four times over, and
can't be extended. Periods are looked for at dyadic scales. At scale t, the positions kept are those
whose next t words have the lowest hash for t words before or after. Which positions these are
depends only on the 2 t words that follow, so equal passages keep equal positions. In a run with a
period from t to 2 t, a kept position and its next one with the same 2 t words are exactly one
period apart. Such pairs propose runs, and comparing the words beyond them gives the ends.

Where the text repeats itself with a period of up to t / 4, equal hashes would keep every position.
These regions are the runs of the smaller scales; they are left out, and nothing is lost by it: at
least one position in every t words of a run remains, unless the run belongs to a smaller period.

The texts of a batch are worked on as one sequence, with a word of its own after each, so no run
reaches from one text into the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns

#: Times that a run repeats its period, at least.
REPEATS = 4
#: Words that a reported run has, at least.
LEAST_WORDS = 6
#: Words handled as one sequence; a single text may have more.
SEQUENCE_WORDS = 1 << 19
#: Words compared at a time when runs are extended.
COMPARED = 1 << 22

_NONE = np.uint64(2**64 - 1)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes, below 2 ** 63."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x7F4A7C15F39CC060))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values: of the end of one block and the start of the next."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, _NONE)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def synchronising_positions(hashes: np.ndarray, scale: int, repetitive: np.ndarray) -> np.ndarray:
    """Positions whose next ``scale`` words, or the ones after those, have the lowest hash in reach."""
    keys = np.where(repetitive, _NONE, hashes)
    lowest = window_minimum(keys, scale + 1)
    return np.flatnonzero(((lowest == keys[:len(lowest)]) | (lowest == keys[scale:])) & (lowest != _NONE))


def equal_steps(words: np.ndarray, start: np.ndarray, period: np.ndarray, step: int, limit: int) -> np.ndarray:
    """From each start, how many words in a row equal the word a period on, going by ``step``; ``limit`` at most."""
    found = np.zeros(len(start), np.int64)
    rows = max(1, COMPARED // limit)
    for i in range(0, len(start), rows):
        at = start[i:i + rows, None] + step * np.arange(limit)
        other = at + period[i:i + rows, None]
        inside = (at >= 0) & (other < len(words))
        same = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, other, 0)])
        found[i:i + rows] = np.where(same.all(1), limit, same.argmin(1))
    return found


def _runs_at(words: np.ndarray, scale: int, kept: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs with a period from ``scale`` to twice that."""
    order = np.argsort(context, kind="stable")
    place, same = kept[order], context[order[1:]] == context[order[:-1]]
    first, period = place[:-1][same], np.diff(place)[same]
    near = (period >= scale) & (period < 2 * scale)
    first, period = first[near], period[near]
    if not len(first):
        return np.empty((0, 3), np.int64)
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    # Pairs of one run overlap: they are one proposal.
    new = np.concatenate([[True], (period[1:] != period[:-1]) | (first[1:] > first[:-1] + 2 * scale)])
    last = first[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(first) - 1]])] + 2 * scale
    first, period = first[new], period[new]
    start = first - equal_steps(words, first - 1, period, -1, scale)
    end = last + equal_steps(words, last, period, 1, scale) + period
    return np.stack([start, end - start, period], 1)[end - start >= REPEATS * period]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in ``words``, numbers that stand for words.

    ``words`` holds one text after the other, longest first; ``lengths`` are theirs, with the closing
    word of each. At each scale, the texts too short for its runs are left out.
    """
    ends = np.cumsum(lengths)
    hashes, found, scale = _mix(words.astype(np.uint64), np.zeros(len(words), np.uint64)), [], 1
    while len(ends) and (long := np.searchsorted(-lengths, -REPEATS * scale)):
        size = int(ends[long - 1])
        hashes = hashes[:size - scale + 1]
        repetitive = np.zeros(len(hashes) + 1, np.int64)
        for start, length, period in (runs.T for runs in found):
            fits = (REPEATS * period <= scale) & (length >= scale) & (start + length <= size)
            np.add.at(repetitive, start[fits], 1)
            np.add.at(repetitive, (start + length)[fits] - scale + 1, -1)
        kept = synchronising_positions(hashes, scale, np.cumsum(repetitive[:-1]) > 0)
        found.append(_runs_at(words[:size], scale, kept, _mix(hashes[kept], hashes[kept + scale])))
        hashes, scale = _mix(hashes[:-scale], hashes[scale:]), 2 * scale
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, the runs of at least ``LEAST_WORDS`` words, by start and period."""
    number = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) + 1 for i in order], np.int64)
    begin = np.cumsum(lengths) - lengths
    sequence = np.empty(int(lengths.sum()), np.int64)
    for i, at in zip(order, begin):
        sequence[at:at + len(texts[i])] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i]))
    sequence[begin + lengths - 1] = -1 - np.arange(len(texts))
    runs = find_runs(sequence, lengths)
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cut = np.searchsorted(runs[:, 0], begin)
    found = [np.empty(0)] * len(texts)
    for i, at, a, b in zip(order, begin, cut, [*cut[1:], len(runs)]):
        found[i] = runs[a:b] - [at, 0, 0]
    return found


def collapse(own: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with each run cut to its first period."""
    if len(runs):
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(own)


def strongest(runs: np.ndarray) -> int | None:
    """Row of the run that repeats its period most often, exactly; of equal ones the first."""
    if not len(runs):
        return None
    return max(range(len(runs)), key=lambda i: (Fraction(int(runs[i, 1]), int(runs[i, 2])), -i))


def _sequences(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The texts' words, in lists that have about ``SEQUENCE_WORDS`` words together."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace").split())
        size += len(held[-1])
        if size >= SEQUENCE_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` (with a ``text``) plus ``word_runs``, ``strongest_run`` and ``collapsed``.

    Words are what ASCII white space separates, numbered from 0. ``word_runs`` lists start, length
    and period of each run by start and period, ``strongest_run`` is the one with the most
    repetitions (null without runs), and ``collapsed`` the text's words joined by single spaces, each
    run cut to its first period. A null, empty or blank text has no runs and collapses to an empty
    one. Every row comes back once, repeated rows too. Columns named like the new ones are replaced.
    """
    names = ("start", "length", "period")
    run = T.StructType([T.StructField(n, T.LongType()) for n in names])
    arrow = pa.struct([(n, pa.int64()) for n in names])

    def compute(texts: pa.Array) -> list[pa.Array]:
        runs, best, collapsed = [], [], []
        for held in _sequences(texts):
            for own, found in zip(held, runs_of_texts(held)):
                rows, top = [dict(zip(names, r)) for r in found.tolist()], strongest(found)
                runs.append(rows)
                best.append(None if top is None else rows[top])
                collapsed.append(collapse(own, found).decode("utf-8"))
        return [pa.array(runs, pa.list_(arrow)), pa.array(best, arrow), pa.array(collapsed, pa.string())]

    fields = [T.StructField("word_runs", T.ArrayType(run)), T.StructField("strongest_run", run), T.StructField("collapsed", T.StringType())]
    return append_columns(documents, ["text"], fields, lambda: compute)
