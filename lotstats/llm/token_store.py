"""Files of token ids, compressed by a grammar and readable from any position.

Documents are written in ascending order of their ids, cut into shards of about a million tokens.
In each shard, Re-Pair replaces frequent pairs of neighbouring ids by new symbols, over and over.
A shard keeps its rules, the number of ids that each symbol stands for, and the remaining symbols,
so a reader finds a position by adding up lengths and expands only the symbols it needs.

The shards are rows of Parquet files with packed little-endian integers, which Spark commits only
when a write has succeeded, in any store it can reach.
"""

from __future__ import annotations

from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotstats.llm.byte_bpe import SPLIT_PATTERN, PieceIds

SHARD_TOKENS = 1_000_000
#: A pair that occurs less often in a shard gets no rule.
MIN_PAIR_COUNT = 16
#: Re-Pair ends when a pass over a shard saves less than this part of it.
LEAST_SAVING = 0.01
#: Pairs replaced in one pass at most; the next pass takes up what is left.
PAIRS_A_PASS = 4096
#: Symbols are stored in 16 bits, so rules end where these do.
SYMBOLS = 1 << 16
#: New pieces of text whose bytes are turned into the model's characters in one call.
PIECES_A_CALL = 1_000
#: Texts that are encoded in one call: the more, the fewer words are looked up again.
TEXTS_A_CALL = 4_000

SHARD_SCHEMA = ("part int, shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "base int, rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, last: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules and remaining symbols for ``ids``, all below ``base``. No rule reaches over a true ``last``."""
    rules = np.empty((0, 2), np.uint32)
    symbols, last = ids.astype(np.uint32), last.copy()
    while len(symbols) > 1 and base + len(rules) < SYMBOLS:
        keys = (symbols[:-1] << 16 | symbols[1:])[~last[:-1]]
        keys.sort()
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        counts = np.diff(bounds)
        often = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:min(PAIRS_A_PASS, SYMBOLS - base - len(rules))]
        chosen = _without_overlaps(keys[bounds[often]].tolist())
        if not len(chosen):
            break
        before = len(symbols)
        symbols, last = _replace(symbols, last, chosen, base + len(rules))
        rules = np.concatenate([rules, np.stack([chosen >> 16, chosen & 0xFFFF], 1)])
        if before - len(symbols) < LEAST_SAVING * before:
            break
    return rules, symbols


def _without_overlaps(pairs: list[int]) -> np.ndarray:
    """The pairs, most frequent first, whose symbols come either always first or always second."""
    role: dict[int, int] = {}
    chosen = []
    for pair in pairs:
        a, b = pair >> 16, pair & 0xFFFF
        if (a == b and a not in role) or (a != b and role.get(a, 1) == 1 and role.get(b, 2) == 2):
            role[a], role[b] = (3, 3) if a == b else (1, 2)
            chosen.append(pair)
    return np.array(chosen, np.uint32)


def _replace(symbols: np.ndarray, last: np.ndarray, pairs: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray]:
    # A small table has a row for each first symbol of a pair and a column for each second one; 0 stands for all others.
    row, column = np.zeros(SYMBOLS, np.int32), np.zeros(SYMBOLS, np.int32)
    firsts, seconds = np.unique(pairs >> 16), np.unique(pairs & 0xFFFF)
    width = len(seconds) + 1
    row[firsts], column[seconds] = np.arange(1, len(firsts) + 1) * width, np.arange(1, width)
    made = np.zeros((len(firsts) + 1) * width, np.uint16)
    made[row[pairs >> 16] + column[pairs & 0xFFFF]] = np.arange(first_new, first_new + len(pairs))
    new = made[row[symbols[:-1]] + column[symbols[1:]]]
    at = np.flatnonzero((new > 0) & ~last[:-1])
    # Only a pair of equal symbols can overlap itself: of such a run, every other place counts.
    begins = np.concatenate([[True], at[1:] != at[:-1] + 1])[:len(at)]
    even = (np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0
    at = at[even]
    symbols[at], last[at] = new[at], last[at + 1]
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    return symbols[keep], last[keep]


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids the symbol of each rule stands for."""
    lengths = np.ones(base + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[base + i] = lengths[a] + lengths[b]
    return lengths[base:]


class ShardReader:
    """Ids of a shard from its rules, expansion lengths and symbols."""

    def __init__(self, base: int, rules: bytes, lengths: bytes, symbols: bytes):
        pairs = np.frombuffer(rules, "<u2").reshape(-1, 2).tolist()
        self.symbols = np.frombuffer(symbols, "<u2").astype(np.int64)
        self.lengths = np.concatenate([np.ones(base, np.int64), np.frombuffer(lengths, "<u4").astype(np.int64)])
        expanded: list[np.ndarray] = []
        one = lambda s: expanded[s - base] if s >= base else np.array([s], np.uint32)
        for a, b in pairs:
            expanded.append(np.concatenate([one(a), one(b)]))
        self.table = np.concatenate([np.arange(base, dtype=np.uint32), *expanded])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.ends = np.cumsum(self.lengths[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``, expanding only the symbols that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        own = self.symbols[a:b]
        lengths = self.lengths[own]
        offsets = np.cumsum(lengths) - lengths
        ids = self.table[np.repeat(self.begins[own] - offsets, lengths) + np.arange(lengths.sum())]
        skip = start - (self.ends[a] - lengths[0])
        return ids[skip:skip + stop - start]


class PieceEncoder:
    """The library's ids of texts. A worker process keeps the pieces that it knows from one task to the next."""

    def __init__(self, tokenizer: str, pattern: str):
        self.definition, self.pattern = tokenizer, pattern

    def prepare(self) -> PieceIds:
        if not hasattr(self, "known"):
            tokenizer = Tokenizer.from_str(self.definition)
            self.model, self.normalizer = tokenizer.model, tokenizer.normalizer
            self.to_characters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str  # one for each byte
            self.known = PieceIds(self.encode_pieces, self.pattern)
        return self.known

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        packed: list[bytes] = []
        for i in range(0, len(pieces), PIECES_A_CALL):
            part = pieces[i:i + PIECES_A_CALL]
            if self.normalizer:
                part = list(map(self.normalizer.normalize_str, part))
            ends = list(accumulate(len(p.encode()) for p in part))
            characters = self.to_characters("".join(part))[0][0]
            # Pieces are cut already, so only the model is asked.
            packed += [array("I", [t.id for t in self.model.tokenize(characters[a:b])]).tobytes() for a, b in zip([0, *ends], ends)]
        return packed


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str, pattern: str = SPLIT_PATTERN,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the ids of every whole ``text`` and ``end_id`` after each, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizers file whose model is byte-level BPE and cuts texts by
    ``pattern``: no merge crosses a piece, so a piece is encoded once however often it occurs. A
    null text is empty; rows with equal ids follow each other; null ids come first. ``path`` is a
    new folder that the whole cluster reaches.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    base = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    if base > SYMBOLS:
        raise ValueError(f"ids up to {base - 1} don't fit into 16 bits")
    shared = documents.sparkSession.sparkContext.broadcast(PieceEncoder(definition, pattern))

    def shards(batches):
        known, part, end = shared.value.prepare(), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        waiting: list[tuple[int, bytes]] = []
        number = first = size = 0

        def flush():
            nonlocal number, first, size, waiting
            lengths = np.array([len(ids) // 4 for _, ids in waiting], np.int64)
            ids = np.frombuffer(b"".join(ids for _, ids in waiting), "<u4")
            last = np.zeros(len(ids), bool)
            last[np.cumsum(lengths) - 1] = True
            rules, symbols = compress(ids, last, base)
            columns = [[part], [number], [first], [len(ids)], [[d for d, _ in waiting]], [lengths.tolist()], [base], [rules.astype("<u2").tobytes()],
                       [expansion_lengths(rules, base).astype("<u4").tobytes()], [symbols.astype("<u2").tobytes()]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
            names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
            number, first, size, waiting = number + 1, first + len(ids), 0, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_A_CALL):
                rows = batch.slice(i, TEXTS_A_CALL)
                ids, lengths = known.encode(rows.column(1))
                packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
                for doc_id, a, b in zip(rows.column(0).to_pylist(), [0, *ends], ends):
                    waiting.append((doc_id, packed[a:b] + end))
                    size += (b - a) // 4 + 1
                    if size >= shard_tokens:
                        yield flush()
        if waiting:
            yield flush()

    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of each document in the files at ``path``.

    ``start`` is the number of ids before the document in the whole set; ``ids`` are packed
    little-endian unsigned 32-bit integers and hold the end id.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each part that was written.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                reader = ShardReader(*(shard[n] for n in ("base", "rules", "lengths", "symbols")))
                ends = np.cumsum(shard["doc_tokens"])
                starts = ends - shard["doc_tokens"]
                for i in range(0, len(ends), 1000):
                    packed = reader.read(starts[i], ends[i:i + 1000][-1]).astype("<u4").tobytes()
                    cuts = (4 * (ends[i:i + 1000] - starts[i])).tolist()
                    ids = list(map(packed.__getitem__, map(slice, [0, *cuts], cuts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard["doc_ids"][i:i + 1000], pa.int64()), pa.array(starts[i:i + 1000] + shard["first_token"] + shard["part_start"]),
                         pa.array((ends - starts)[i:i + 1000]), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return shards.join(F.broadcast(offsets), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
