"""Importance resampling: the documents that look most like a target, drawn at random by weight.

Words and runs of words are hashed to a fixed number of buckets. A bucket's gain is the log of how
much more frequent it is in the target than in the documents. A document's weight is the mean gain
of its features, looked up in an array. Gumbel noise from a hash of its id makes the highest scores
a random draw in which a document's chance follows its weight, and which is the same in every run.

The lowest score that is drawn is found by distributed quickselect: each round counts how many rows
lie below, at and above a few random pivots, and goes on between the two that enclose the wanted
place. Only the rows that win are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.words import words
from lotstats.operators.ordering import with_position
from lotstats.session import checkpoint_root

BUCKETS = 10_000
#: Longest run of words that is a feature.
FEATURE_WORDS = 1
LEAST_WORDS = 20
#: Whole percent of the eligible documents that are drawn.
PERCENT = 10
SEED = 2024
#: Gains, weights and scores are in thousandths of a natural logarithm.
SCALE = 1000
PIVOTS = 32


class FeatureBuckets(dict):
    """Feature -> bucket, worked out when first asked for."""

    def __init__(self, buckets: int, longest: int):
        super().__init__()
        self.buckets, self.longest = buckets, longest

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = crc32(feature) % self.buckets
        return bucket

    def of(self, own: list[bytes]) -> np.ndarray:
        """Buckets of all runs of one to ``longest`` consecutive words, repeats included."""
        if len(self) > 500_000:
            self.clear()
        runs = own if self.longest == 1 else [b" ".join(own[i:i + n]) for n in range(1, self.longest + 1) for i in range(len(own) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = FEATURE_WORDS) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket. Each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = FeatureBuckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features.of(words(text.as_py())), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the documents, rounded down."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([floor(SCALE * log(((t + 1) * all_documents) / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def start():
        gains = shared.value
        features = FeatureBuckets(len(gains), longest)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = []
            for text in texts:
                own = words(text.as_py())
                at = features.of(own)
                found.append((len(own), len(at), int(gains[at].sum()) // len(at) if len(at) else 0))
            return [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]

        return compute

    return append_columns(documents, ["text"], [T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")], start)


def noise(doc_id: str, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.ln(-F.ln(share))).cast("bigint")


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int] | None:
    """The ``k``-th smallest pair ``(low, id)`` of ``rows``, or none if there are fewer.

    Each round takes random rows of the range that is left as pivots and counts, in one pass, the
    rows between and at them. What the driver holds is a few pivots, whatever the number of rows.
    """
    key, left = F.struct("low", "id"), rows
    while k > 0:
        found = sorted({(r.low, r.id) for r in left.orderBy(F.rand()).limit(pivots).collect()})
        if not found:
            return None
        marks = F.array([F.struct(F.lit(low).cast("bigint").alias("low"), F.lit(i).cast("bigint").alias("id")) for low, i in found])
        #: 2 i is the gap below pivot i, 2 i + 1 the pivot itself.
        place = F.aggregate(marks, F.lit(0), lambda n, mark: n + (key > mark).cast("int") + (key >= mark).cast("int"))
        counts = dict(left.groupBy(place.alias("place")).count().collect())
        for at in range(2 * len(found) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        else:
            return None
        if at % 2:
            return found[at // 2]
        if at:
            left = left.filter(key > marks[at // 2 - 1])
        if at < 2 * len(found):
            left = left.filter(key < marks[at // 2])
    return None


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = FEATURE_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for each row of ``documents (doc_id, text)``.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are drawn, rounded
    down: those with the highest scores, and the smaller ``doc_id`` of equal ones. ``rank`` counts
    them from 1 and is null for all others. A text without words has no features and the weight 0.
    Repeated rows count each. ``doc_id`` is an integer; a row without one has no score and is never
    drawn. Without a target text, documents of frequent words weigh least.
    """
    checkpoint_root(documents.sparkSession)
    own = documents.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(own, buckets, longest), bucket_counts(target, buckets, longest))
    scored = _weigh(own, gains, longest).drop("text").withColumn("score", F.col("weight") + noise("doc_id", seed)).checkpoint()
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    rows = scored.filter(eligible).select((-F.col("score")).alias("low"), F.col("doc_id").alias("id"))
    k = rows.count() * percent // 100
    last = kth_key(rows, k)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    wins = eligible & ((F.col("score") > -last[0]) | ((F.col("score") == -last[0]) & (F.col("doc_id") <= last[1])))
    ranked = with_position(documents.sparkSession, scored.filter(wins), [F.desc("score"), F.asc("doc_id")], "rank")
    # Repeated rows can share the last place.
    winners = ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return winners.unionByName(scored.filter(~F.coalesce(wins, F.lit(False))).select(*columns, F.lit(None).cast("bigint").alias("rank")))
