"""Near-duplicate vectors, found through binary codes from iterative quantisation.

A rotation of the principal axes is learned on a bounded sample so that the signs of the rotated
coordinates lose as little as possible; the signs are a vector's code. The code is cut into parts,
with a table for each. A vector is entered under its part of the code and under those with one of
its least certain bits turned, so two vectors meet if one part differs in up to two such bits.
Candidates from the tables are then compared by the cosine of the original vectors.

Equal vectors are compared once, and links are counted in blocks, so copies don't multiply.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.linking import Metric, candidates, count_links, place_pairs
from lotstats.session import checkpoint_root

COSINE = 0.95
#: Vectors that the rotation is learned on. All vectors are encoded and compared.
SAMPLE = 20_000
ITERATIONS = 50
#: What a cosine in single precision may be off by.
ROUNDING = 1e-5
#: Tables at least. Longer codes get as many as find this part of the pairs that just reach the wanted cosine.
TABLES = 4
RECALL = 0.99
#: Bits nearest to the other sign that are tried both ways in each table.
TURNED = 4


def learn_rotation(sample: np.ndarray, bits: int, iterations: int = ITERATIONS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are balanced codes of ``bits`` bits."""
    centre = sample.mean(0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:bits].T if len(sample) else np.eye(sample.shape[1], bits)
    if axes.shape[1] < bits:
        axes = np.concatenate([axes, np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1], bits - axes.shape[1])))[0]], 1)
    flat = (sample - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, v = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
        rotation = (u @ v).T
    return centre, axes @ rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; dividing by the largest part first keeps squares from overflowing."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def tables_needed(bits: int, cosine: float, recall: float = RECALL, pairs: int = 20_000) -> int:
    """Tables of ``bits`` bits in which pairs at ``cosine`` meet at least once with the chance ``recall``, by trial on random pairs."""
    left, noise = np.random.default_rng(0).normal(size=(2, pairs, bits))
    right = cosine * left + (1 - cosine**2) ** 0.5 * noise
    differs = (left >= 0) != (right >= 0)
    turned = [np.zeros((pairs, bits), bool) for _ in range(2)]
    for side, values in zip(turned, (left, right)):
        np.put_along_axis(side, np.argsort(np.abs(values), 1)[:, :TURNED], True, 1)
    one, other = (differs & side for side in turned)
    # One bit may be turned on each side: two bits that differ need one of them on either side.
    apart, a, b, both = differs.sum(1), one.sum(1), other.sum(1), (one | other).sum(1)
    meet = np.mean((apart == 0) | (apart == 1) & (both == 1) | (apart == 2) & (both == 2) & (a > 0) & (b > 0))
    return max(TABLES, int(np.ceil(np.log(1 - recall) / np.log(1 - np.clip(meet, 1 / pairs, 1 - 1e-9)))))


def learn_codes(sample: np.ndarray, table_bits: int, cosine: float = COSINE) -> list[tuple[np.ndarray, np.ndarray]]:
    """Centre and projection of each table. Where a vector has too few coordinates for all, further rotations are learned."""
    size, tables = sample.shape[1], []
    width = min(table_bits, size)
    wanted = tables_needed(width, cosine)
    for seed in range(-(-wanted // (size // width))):
        centre, projection = learn_rotation(sample, size, seed=seed)
        tables += [(centre, projection[:, i * width:(i + 1) * width]) for i in range(size // width)]
    return tables[:wanted]


def _codes(vectors: DataFrame, tables: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Adds the vector at length one, in double precision and as a smaller signature, and its buckets."""
    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            units = _unit(np.array(column.to_pylist(), np.float64))
            buckets = []
            for number, (centre, projection) in enumerate(tables):
                values = (units - centre) @ projection
                own = (values >= 0) @ (1 << np.arange(values.shape[1]))
                unsure = np.argsort(np.abs(values), 1)[:, :TURNED]
                buckets.append(np.concatenate([own[:, None], own[:, None] ^ (1 << unsure)], 1) | number << values.shape[1])
            return [pa.array([u.tobytes() for u in units], pa.binary()), pa.array([u.astype(np.float32).tobytes() for u in units], pa.binary()),
                    pa.array(np.concatenate(buckets, 1).tolist(), pa.list_(pa.int64()))]
        return compute

    return append_columns(vectors, ["embedding"], [T.StructField("unit", T.BinaryType()), T.StructField("signature", T.BinaryType()),
                                                   T.StructField("buckets", T.ArrayType(T.LongType()))], start)


def _metric(cosine: float) -> Metric:
    """Angles between vectors, with what single precision may be off by."""
    def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", np.ascontiguousarray(left).view(np.float32), np.ascontiguousarray(right).view(np.float32)).astype(np.float64)

    angle = float(np.arccos(cosine))
    return Metric(most=lambda left, right: np.arccos(np.clip(cosines(left, right) - ROUNDING, -1, 1)),
                  within=lambda left, right, limits: cosines(left, right) + ROUNDING >= np.cos(np.minimum(limits, np.pi)),
                  link=angle, home=float(np.arccos(max(-1.0, cosine - 2 * ROUNDING))))


def _links(cosine: float):
    def links(left: list, right: list) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(r[0] for r in side), np.float64).reshape(len(side), -1) for side in (left, right))
        return a @ b.T >= cosine
    return links


def usable(embedding: str = "embedding"):
    """True for vectors with a direction: not null, no null or non-finite part, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors (vec_id, embedding)``.

    Two vectors link if their cosine is at least ``cosine``. ``component_id`` is the smallest
    vec_id that links lead to. Vectors without a direction link with nothing; so do vectors of a
    length that differs from the most common one. Equal vectors link with each other.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.select("vec_id", "embedding").withColumn("usable", usable() & F.col("vec_id").isNotNull())
    sizes = given.filter("usable").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    given = given.withColumn("usable", F.col("usable") & (F.size("embedding") == sizes["size"]))
    classes = given.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")).checkpoint()
    seen = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").collect()
    # As many bits as tell this many vectors apart, so tables don't fill up as the input grows.
    table_bits = min(56, max(8, int(sizes["count"]).bit_length()))
    tables = learn_codes(_unit(np.array([r[0] for r in seen], np.float64)), table_bits, cosine)
    rows = _codes(classes, tables).select("id", "weight", "unit", "signature", "buckets").checkpoint()
    cells, pairs = candidates(rows.select("id", "signature", "buckets"), _metric(cosine))
    linked = count_links(place_pairs(cells, pairs), rows.select("id", "weight", "unit"), _links(cosine), ["unit"])
    found = classes.join(linked, "id", "left").select(
        "embedding", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    alone = given.filter(~F.col("usable")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return given.filter("usable").join(found, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
