"""Documents that share most of their word n-grams: a Jaccard join with Bayesian pruning.

Texts with the same words are one class and are compared once. Each class gets a MinHash
signature; classes that agree on a band of it are candidates. Their signatures are compared some
values at a time, and a pair is dropped as soon as the chance that its similarity reaches the
threshold, given the matches so far, is below a tolerance. The pairs that remain are verified on
their whole n-gram sets.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.linking import Metric, candidates, count_links, place_pairs
from lotstats.llm.words import words
from lotstats.session import checkpoint_root

NGRAM_WORDS = 5
SIMILARITY = 0.8
HASHES = 128
#: Five values make a band: a pair at the threshold misses all 25 bands once in 20,000 times.
BAND_VALUES = 5
STEP = 32
#: Similarity to a leader from which a text belongs to its cell.
LED = 0.6
#: Similarities that bounds are rounded to.
GRID = 20
TOLERANCE = 1e-4

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64)


class WordHashes(dict):
    """Word -> 64-bit hash, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def ngrams(self, own: list[bytes], size: int = NGRAM_WORDS) -> np.ndarray:
        """Sorted hashes of a text's n-grams; a text of fewer words is one n-gram."""
        if len(self) > 500_000:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, own), np.uint64, len(own))
        size = min(size, len(own))
        if not size:
            return hashes
        mixed = np.zeros(len(own) - size + 1, np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashes[i:len(own) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def minhash(ngrams: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(ngrams), 2048):
        mixed = ngrams[i:i + 2048, None] * _FACTORS + _TERMS
        lowest = np.minimum(lowest, (mixed >> np.uint64(32)).astype(np.uint32).min(0))
    return lowest


@cache
def chance(matches: int, compared: int, similarity: float) -> float:
    """Posterior chance of at least this similarity, with every similarity equally likely before."""
    n = compared + 1
    return sum(comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(matches + 1))


@cache
def fewest_matches(compared: int, similarity: float, least_chance: float) -> int:
    """The fewest matches that leave at least this chance of the similarity."""
    return next((m for m in range(compared + 1) if chance(m, compared, similarity) >= least_chance), compared + 1)


@cache
def _fewest(compared: int) -> np.ndarray:
    """The fewest matches that keep a pair alive, for each similarity of the grid."""
    return np.array([fewest_matches(compared, k / GRID, TOLERANCE) for k in range(GRID + 1)])


@cache
def _surely() -> np.ndarray:
    """The highest similarity of the grid that is all but certain, for each number of matches."""
    return np.array([max(k / GRID for k in range(GRID + 1) if k == 0 or chance(m, HASHES, k / GRID) >= 1 - 1e-3) for m in range(HASHES + 1)])


def plausible(left: np.ndarray, right: np.ndarray, similarity: np.ndarray | float) -> np.ndarray:
    """Which pairs of signature rows may reach the similarity, which is rounded down to the grid."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    wanted = np.broadcast_to(np.floor(np.maximum(similarity, 0) * GRID + 1e-9).astype(np.int64), len(left))
    for i in range(0, HASHES, STEP):
        matches[alive] += (left[alive, i:i + STEP] == right[alive, i:i + STEP]).sum(1)
        alive = alive[matches[alive] >= _fewest(i + STEP)[wanted[alive]]]
    found = np.zeros(len(left), bool)
    found[alive] = True
    return found


def _metric(similarity: float) -> Metric:
    """1 - J is a distance, so it obeys the triangle inequality."""
    return Metric(most=lambda left, right: 1 - _surely()[(left == right).sum(1)], within=lambda left, right, limits: plausible(left, right, 1 - limits),
                  link=1 - similarity, home=1 - min(LED, similarity) + 1e-9)


def shared_ngrams(left: list[np.ndarray], right: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``left[i]`` and ``right[j]`` for the rows ``(i, j)`` of ``pairs``."""
    if len(pairs) <= 8 * (len(left) + len(right)):
        return np.array([len(np.intersect1d(left[i], right[j], assume_unique=True)) for i, j in pairs], np.int64)
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = uses[column] > 1
    column, owner = (np.cumsum(uses > 1) - 1)[column[useful]], owner[useful]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, width = np.zeros((len(left), len(right))), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        total += holds[:len(left)] @ holds[len(left):].T
    return total[pairs[:, 0], pairs[:, 1]].astype(np.int64)


def _links(similarity: float):
    def links(left: list, right: list) -> np.ndarray:
        """Rows hold a signature and the packed n-grams."""
        a, b = (np.frombuffer(b"".join(r[0] for r in side), np.uint8).reshape(len(side), -1) for side in (left, right))
        pairs = np.stack(np.meshgrid(np.arange(len(a)), np.arange(len(b)), indexing="ij"), -1).reshape(-1, 2)
        pairs = pairs[plausible(a[pairs[:, 0]], b[pairs[:, 1]], similarity)]
        sets = [[np.frombuffer(r[1], np.uint64) for r in side] for side in (left, right)]
        found = np.zeros((len(a), len(b)), bool)
        if len(pairs):
            common = shared_ngrams(*sets, pairs)
            sizes = [np.array([len(s) for s in side]) for side in sets]
            union = sizes[0][pairs[:, 0]] + sizes[1][pairs[:, 1]] - common
            found[pairs[:, 0], pairs[:, 1]] = common >= similarity * union - 1e-9
        return found
    return links


def _signatures(documents: DataFrame) -> DataFrame:
    """``(doc_id, words_id, signature, buckets)``, null but for the id where a text has no words."""
    fields = [T.StructField("words_id", T.BinaryType()), T.StructField("signature", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType()))]

    def start():
        hashes = WordHashes()

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, signatures, buckets = [], [], []
            for text in texts:
                own = words(text.as_py())
                if not own:
                    ids.append(None), signatures.append(None), buckets.append(None)
                    continue
                lowest = minhash(hashes.ngrams(own))
                ids.append(blake2b(b" ".join(own), digest_size=16).digest())
                signatures.append(lowest.astype(np.uint8).tobytes())
                buckets.append([xxhash.xxh3_64_intdigest(lowest[i:i + BAND_VALUES].tobytes(), i) - 2**63
                                for i in range(0, HASHES - BAND_VALUES + 1, BAND_VALUES)])
            return [pa.array(ids, pa.binary()), pa.array(signatures, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]

        return compute

    return append_columns(documents.select("doc_id", "text"), ["text"], fields, start).drop("text")


def _with_ngrams(texts: DataFrame) -> DataFrame:
    def start():
        hashes = WordHashes()
        return lambda column: [pa.array([hashes.ngrams(words(t.as_py())).tobytes() for t in column], pa.binary())]

    return append_columns(texts, ["text"], [T.StructField("ngrams", T.BinaryType())], start).drop("text")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for each row of ``documents (doc_id, text)``.

    Two documents link if the Jaccard similarity of their sets of five-word n-grams is at least
    ``similarity``. ``n_links`` counts a document's links; ``class_id`` is the smallest doc_id that
    links lead to. A text of fewer than five words is one n-gram. One without words, or null,
    links with nothing and is its own class. Repeated rows count as copies. ``doc_id`` is an
    integer; a null one gets the class null.
    """
    checkpoint_root(documents.sparkSession)
    signed = _signatures(documents).checkpoint()
    worded = F.col("words_id").isNotNull() & F.col("doc_id").isNotNull()
    classes = signed.filter(worded).groupBy("words_id").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    # The class's first document brings the signature; rows that repeat it whole are merged.
    rows = (signed.select(F.col("doc_id").alias("id"), "signature", "buckets").join(classes.drop("words_id"), "id")
            .dropDuplicates(["id"]).checkpoint())
    cells, pairs = candidates(rows, _metric(similarity))
    placed = place_pairs(cells, pairs).checkpoint()
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(placed.select("id").distinct(), "id").dropDuplicates(["id"])
    members = _with_ngrams(texts).join(rows.select("id", "weight", "signature"), "id")
    linked = count_links(placed, members, _links(similarity), ["signature", "ngrams"])
    found = classes.join(linked, "id", "left").select(
        "words_id", F.coalesce("component", "id").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    alone = signed.filter(~worded).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return signed.filter(worded).join(found, "words_id").select("doc_id", "class_id", "n_links").unionByName(alone)
