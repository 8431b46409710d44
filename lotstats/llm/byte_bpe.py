"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

A text is cut into pieces by the vocabulary's split pattern. Most pieces are tokens themselves:
a minimal perfect hash over the vocabulary finds those with one probe. Any other piece starts as
a linked list of bytes, and a heap gives the pair of neighbours with the lowest rank to merge
next, so a piece of n bytes takes n log n steps however long it is. No merge crosses a piece, so
each distinct word of a group of texts is cut and looked up once, and pieces met lately keep their ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that more white space or the end follows. Before any other space, ``SPLIT_PATTERN`` always begins a new piece.
_WIDE_SPACE = r" (?:[\s\x0b\x1c-\x1f\x85\p{Z}]|\z)"
#: Words that ``SPLIT_PATTERN`` leaves whole. Other scripts' words may be whole too, but take the pattern itself to tell.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ɏ]+$"
#: Pieces whose ids a worker remembers. When they are this many, those not met again until there are as many new ones are forgotten.
REMEMBERED_PIECES = 200_000
#: Bytes of text whose words are looked up together.
GROUP_BYTES = 16_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ranks, from a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks aren't 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class PerfectHash:
    """A hash without collisions or gaps: token -> slot, with a seed for each bucket of tokens.

    A seed below 0 names its bucket's only slot.
    """

    seeds: list[int]
    slots: list[int]

    @classmethod
    def build(cls, tokens: list[bytes]) -> PerfectHash:
        size = len(tokens)
        buckets: list[list[int]] = [[] for _ in range(size // 4 + 1)]
        for i, token in enumerate(tokens):
            buckets[xxhash.xxh3_64_intdigest(token) % len(buckets)].append(i)
        seeds, slots = [0] * len(buckets), [-1] * size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        singles = [b for b in order if len(buckets[b]) == 1]
        for b in (b for b in order if len(buckets[b]) > 1):
            seed = 1
            while True:
                places = [xxhash.xxh3_64_intdigest(tokens[i], seed) % size for i in buckets[b]]
                if len(set(places)) == len(places) and all(slots[p] < 0 for p in places):
                    break
                seed += 1
            seeds[b] = seed
            for p, i in zip(places, buckets[b]):
                slots[p] = i
        free = (p for p, i in enumerate(slots) if i < 0)
        for b, p in zip(singles, list(free)):
            seeds[b], slots[p] = -p - 1, buckets[b][0]
        return cls(seeds, slots)

    def probe(self, token: bytes) -> int:
        """The id that ``token`` has if it is in the vocabulary at all."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % len(self.seeds)]
        return self.slots[-seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % len(self.slots)]


class ByteBpe:
    """Encodes and decodes with ``tokens``, which hold each single byte and are in merge order."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.hash = PerfectHash.build(tokens)

    def lookup(self, piece: bytes) -> int | None:
        found = self.hash.probe(piece)
        return found if self.tokens[found] == piece else None

    def prepare(self) -> ByteBpe:
        """Builds, once per worker process, what is quicker to make there than to send."""
        if hasattr(self, "known"):
            return self
        self.bytes = [self.lookup(bytes([b])) for b in range(256)]
        self.pairs = {}
        for i, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left = self.lookup(token[:cut])
                if left is not None and (right := self.lookup(token[cut:])) is not None:
                    self.pairs[left << 32 | right] = i
        self.known = PieceIds(self.encode_pieces, self.pattern)
        return self

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token, merging the lowest rank first and the leftmost of equals."""
        ids = [self.bytes[b] for b in piece]
        size, rank_of = len(ids), self.pairs.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(ids, ids[1:])] + [-1]  # of each part with the one after it
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), 1 << 32)
            if ranks[i] != rank:
                continue  # one of the two has been merged meanwhile
            j = after[i]
            ids[i], ids[j], ranks[i], ranks[j] = rank, -1, -1, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                ranks[i] = new = rank_of(rank << 32 | ids[k], -1)
                if new >= 0:
                    heappush(heap, new << 32 | i)
            h = before[i]
            if h >= 0:
                ranks[h] = new = rank_of(ids[h] << 32 | rank, -1)
                if new >= 0:
                    heappush(heap, new << 32 | h)
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as packed 32-bit integers."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        return [array("i", self.merge(r) if (whole := self.lookup(r)) is None else [whole]).tobytes() for r in raw]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _joined(words: pa.Array, separator: str) -> str:
    """A space and the words with ``separator`` between them."""
    return " " + pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), separator)[0].as_py()


class PieceIds:
    """Ids of whole texts from those of their pieces, which ``encode_pieces`` gives as packed 32-bit integers."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], pattern: str):
        self.encode_pieces, self.split = encode_pieces, regex.compile(pattern).findall
        self.by_words = pattern == SPLIT_PATTERN
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, pieces))
        new = {p for p, ids in zip(pieces, found) if ids is None}
        again = new.intersection(self.older)
        self.recent.update(zip(again, map(self.older.__getitem__, again)))
        first = list(new - again)
        self.recent.update(zip(first, self.encode_pieces(first)))
        found = [self.recent[p] if ids is None else ids for p, ids in zip(pieces, found)]
        if len(self.recent) > REMEMBERED_PIECES:
            self.older, self.recent = self.recent, {}
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and how many each has. A null text has none."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(texts)]
        found = [self._encode_group(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if a < b]
        return (np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in found)]), np.concatenate([np.empty(0, np.int64), *(n for _, n in found)]))

    def _encode_group(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A text is its beginning up to the first space, cut by itself, and words that each begin with a space.
        whole = pc.match_substring_regex(texts, _WIDE_SPACE) if self.by_words else pa.array([True] * len(texts))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets = parts.offsets.to_numpy()
        chunks, begins = parts.flatten(), offsets[:-1] - offsets[0]
        is_word = np.ones(len(chunks), bool)
        is_word[begins] = False
        words = chunks.filter(pa.array(is_word)).dictionary_encode()
        heads = [self.split(h) for h in pc.if_else(whole, texts, chunks.take(pa.array(begins))).to_pylist()]
        latin = pc.match_substring_regex(words.dictionary, _LATIN_WORD)
        pieces = _joined(words.dictionary.filter(latin), "\n ").split("\n") if latin.true_count else []
        first = len(pieces)
        place = np.argsort(np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable"))  # of each distinct word, with Latin ones first
        if first < len(latin):
            pieces += self.split(_joined(words.dictionary.filter(pc.invert(latin)), " "))
        starts = [*range(first), *(i for i, p in enumerate(pieces[first:], first) if p[0] == " ")]
        starts += (len(pieces) + np.cumsum([0, *map(len, heads)])).tolist()
        packed = self.look_up([*pieces, *chain.from_iterable(heads)])
        bounds = np.cumsum([0, *map(len, packed)])[starts]  # of the ids of each distinct word, then of each beginning
        unit = np.empty(len(chunks), np.int64)
        unit[is_word], unit[begins] = place[words.indices.to_numpy()], len(latin) + np.arange(len(texts))
        ids = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(packed))]).take(pa.array(unit))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
        return np.frombuffer(ids.buffers()[2], np.int32)[:ends[-1]], np.diff(ends[np.append(begins, len(chunks))])


def encode_texts(documents: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` plus ``token_ids``, the ids of the whole ``text``.

    ``vocabulary`` is the path of a rank file, read once and sent to the workers. A null or empty
    text has no ids. Special tokens' strings are ordinary text. A column ``token_ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(vocabulary), pattern))

    def start():
        bpe = shared.value.prepare()

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, lengths = bpe.known.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), pa.array(ids))]

        return compute

    return append_columns(documents, ["text"], [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], start)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes that its ``token_ids`` stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def start():
        tokens = shared.value

        def compute(rows: pa.Array) -> list[pa.Array]:
            values, decoded = rows.values.to_numpy(zero_copy_only=False), []
            for row, (a, b) in enumerate(zip(rows.offsets.to_pylist(), rows.offsets.to_pylist()[1:])):
                decoded.append(b"".join(map(tokens.__getitem__, values[a:b].tolist())) if rows[row].is_valid else b"")
            return [pa.array(decoded, pa.binary())]

        return compute

    return append_columns(encoded, ["token_ids"], [T.StructField("decoded", T.BinaryType())], start)
