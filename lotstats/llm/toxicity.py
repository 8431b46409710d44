"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each model gives a word its probability after the word before it: the discounted share of that
pair in the class, backed off to the discounted share of the word in the class, backed off to how
many different texts of either class it occurs in. Both models also share most of their weight: the
counts of all texts together. So a rare expression that one class happens to lack counts for neither.

The two log-likelihoods are compared per word, over every run of twenty words, and a text is as
toxic as its worst run: an insult in a long text isn't averaged away. A logistic curve, fitted on
labelled texts that the models haven't seen, turns this evidence into a chance.

The discount rises with the number of toxic texts: what only a few of many say is no evidence of
what they are like. Words are hashed to a fixed number of slots and pairs below a minimum count
are left to the lower levels, so the model that goes to the workers stays small. A text counts
each expression once, so one that repeats a line a thousand times doesn't outvote the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.words import words

#: Labelled rows to learn from at most; of more, a part chosen by a hash of the id is taken.
MAX_LABELLED = 500_000
WORD_BITS = 20
MIN_PAIR_COUNT = 50
MOST_DISCOUNT = 10
#: Weight of the counts of both classes together in either model.
SHARED = 0.97
#: Texts in which a word counts as seen before any was read.
UNSEEN = 0.1
RUN_WORDS = 20
FOLDS = 5
#: Width of the bins in which the evidence of the calibration texts is counted.
BIN = 0.002


class WordSlots(dict):
    """Word -> slot, worked out when first asked for. Slot 0 also stands for a text's start."""

    def __missing__(self, word: bytes) -> int:
        self[word] = slot = xxhash.xxh3_64_intdigest(word) & ((1 << WORD_BITS) - 1)
        return slot

    def pairs(self, text: str | None) -> np.ndarray:
        """For each word, the slot of the word before it and its own, as one integer."""
        if len(self) > 500_000:
            self.clear()
        own = words(text)
        slots = np.fromiter(map(self.__getitem__, own), np.int64, len(own))
        return np.concatenate([[0], slots[:-1]]).astype(np.int64) << WORD_BITS | slots if len(own) else slots


@dataclass
class ToxicityModel:
    """Log of toxic over ordinary probability: of the pairs kept, and for any other of its word."""

    pairs: np.ndarray
    pair_ratio: np.ndarray
    word_ratio: np.ndarray
    base_rate: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, pairs: np.ndarray) -> float | None:
        """The highest mean log ratio of a run of words, or none for a text without words."""
        if not len(pairs):
            return None
        ratio = self.word_ratio[pairs & ((1 << WORD_BITS) - 1)]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            ratio = np.where(self.pairs[at] == pairs, self.pair_ratio[at], ratio)
        sums = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
        run = min(RUN_WORDS, len(pairs))
        return float((sums[run:] - sums[:-run]).max() / run)

    def score(self, pairs: np.ndarray) -> float:
        """Chance of the label 1. A text without words has that of all labelled texts."""
        if not len(pairs):
            return self.base_rate
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(pairs) + self.intercept, -500, 500))))


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``(text, toxic, fold)`` of the documents with a label 0 or 1; fold = crc32 of the id, mod 5.

    The labels are at most ``max_rows`` and so can be sent to where the texts are.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    rows = known.count()
    if rows > max_rows:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", fold("doc_id").alias("fold"))


def fold(doc_id: str):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def _count_expressions(texts: DataFrame) -> DataFrame:
    """``(is_pair, slot, ordinary, toxic)``: texts of each class with a word or pair, added up per batch."""
    def run(batches):
        slots = WordSlots()
        for batch in batches:
            seen = {(kind, toxic): [np.empty(0, np.int64)] for kind in (False, True) for toxic in (0, 1)}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                pairs = np.unique(slots.pairs(text.as_py()))
                seen[True, toxic].append(pairs)
                seen[False, toxic].append(np.unique(pairs & ((1 << WORD_BITS) - 1)))
            for (kind, toxic), found in seen.items():
                slot, n = np.unique(np.concatenate(found), return_counts=True)
                none = np.zeros(len(slot), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), kind)), pa.array(slot), pa.array(none if toxic else n),
                                                  pa.array(n if toxic else none)], names=["is_pair", "slot", "ordinary", "toxic"])

    return (texts.select("text", "toxic").mapInArrow(run, "is_pair boolean, slot long, ordinary long, toxic long")
            .groupBy("is_pair", "slot").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def fit_models(texts: DataFrame) -> ToxicityModel:
    """Both models from ``(text, toxic)``. Without texts of both classes no word counts as evidence."""
    size = 1 << WORD_BITS
    toxic_texts = texts.agg(F.sum("toxic")).first()[0] or 0
    discount = min(MOST_DISCOUNT, max(1, round(toxic_texts**0.5 / 4)))
    context = F.shiftright("slot", WORD_BITS)
    at = lambda level, slot: F.struct(F.lit(level).alias("level"), slot.alias("slot"))
    levels = F.when(F.col("is_pair"), F.array(
        at("context", context),
        at("pair", F.when(F.col("ordinary") + F.col("toxic") >= MIN_PAIR_COUNT, F.col("slot"))))).otherwise(F.array(at("word", F.col("slot"))))
    counts = (_count_expressions(texts).select("ordinary", "toxic", F.explode(levels).alias("at")).filter("at.slot is not null")
              .groupBy("at.level", "at.slot")
              .agg(F.sum("ordinary"), F.sum("toxic"),
                   F.sum(F.least("ordinary", F.lit(discount))), F.sum(F.least("toxic", F.lit(discount))))).toArrow()
    level, slot, *rest = (counts.column(i).to_numpy() for i in range(6))
    seen, cut = rest[:2], rest[2:]

    def spread(name: str, values: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        out[slot[level == name]] = values[level == name]
        return out

    totals = [n[level == "word"].sum() for n in seen]
    if not all(totals):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.zeros(size), float(totals[1] > 0))
    shared = (spread("word", seen[0] + seen[1]) + UNSEEN) / (sum(totals) + UNSEEN * size)
    left = SHARED + (1 - SHARED) * max(c[level == "word"].sum() / t for c, t in zip(cut, totals))
    words_of = [(1 - SHARED) * np.maximum(spread("word", n) - discount, 0) / t + left * shared for n, t in zip(seen, totals)]
    pairs = np.sort(slot[level == "pair"])
    order = np.argsort(slot[level == "pair"])
    before, own = pairs >> WORD_BITS, pairs & (size - 1)
    n = [x[level == "pair"][order] for x in seen]
    after, rest = [spread("context", x) for x in seen], [spread("context", x) for x in cut]

    def chance(n: np.ndarray, after: np.ndarray, rest: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Discounted share of each pair after its first word, and what is left of it given to ``word``."""
        known = after[before] > 0
        total = np.where(known, after[before], 1)
        return np.maximum(n - discount, 0) / total + np.where(known, rest[before] / total, 1) * word[own]

    common = SHARED * chance(sum(n), sum(after), sum(rest), shared)
    pairs_of = [(1 - SHARED) * chance(*own_class) + common for own_class in zip(n, after, rest, words_of)]
    ratio = lambda both: np.log(both[1] / both[0]).astype(np.float32)
    return ToxicityModel(pairs, ratio(pairs_of), ratio(words_of))


def fit_curve(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through ``(evidence, label, texts)``, by Newton's method."""
    x, y, n = (np.array(v, float) for v in zip(*counts))
    scale = max(np.abs(x).max(), 1e-9)
    design = np.stack([x / scale, np.ones_like(x)], 1)
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + penalty, design.T @ (n * (y - p)) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def _append(documents: DataFrame, name: str, model: ToxicityModel, method: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        slots, value = WordSlots(), getattr(shared.value, method)
        return lambda texts: [pa.array([value(slots.pairs(t.as_py())) for t in texts], pa.float64())]

    return append_columns(documents, ["text"], [T.StructField(name, T.DoubleType())], start)


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Model of ``labels.toxic`` from the texts of ``documents``.

    Fold 0 is never looked at, so it can serve as a test. The language models learn from folds 1
    to 3 and the curve from fold 4. Null labels and labels of absent documents are passed over.
    Without labels, every text gets the score 0.
    """
    texts = labelled_texts(documents, labels, max_labelled)
    model = fit_models(texts.filter(F.col("fold").between(1, FOLDS - 2)))
    held = texts.filter(F.col("fold") == FOLDS - 1)
    counts = [(b * BIN, y, n) for b, y, n in _append(held, "evidence", model, "evidence").filter("evidence is not null")
              .groupBy(F.round(F.col("evidence") / BIN).alias("bin"), "toxic").count().collect()]
    if counts:
        model.base_rate = sum(y * n for _, y, n in counts) / sum(n for *_, n in counts)
        model.slope, model.intercept = fit_curve(counts)
    else:
        model.intercept = 500.0 if model.base_rate else -500.0
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` plus ``toxicity``, from 0 to 1, of the whole ``text``.

    Only the text counts. Null, empty and wordless texts get the share of toxic labels. A column
    ``toxicity`` is replaced; all rows and other columns stay.
    """
    return _append(documents, "toxicity", model, "score")
