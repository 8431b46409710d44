"""The search for rows that link: small blocks against brute force, and how often rows are copied, on made-up vectors."""

import numpy as np
import pytest

from lotstats.llm import embedding_duplicates, linking


def leaning_vectors(rng, n):
    """Vectors with a common direction (mean cosine 0.85), every fifth with a near copy."""
    common = np.zeros(64)
    common[0] = (64 * 0.85 / 0.15) ** 0.5
    own = common + rng.normal(size=(n - n // 6, 64))
    vectors = np.concatenate([own, own[:n // 6] + rng.normal(size=(n // 6, 64)) * 0.3])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_vectors_that_lean_one_way_are_compared_with_few_others(spark):
    vectors = leaning_vectors(np.random.default_rng(1), 6000)
    cosines = vectors @ vectors.T
    assert 0.8 < np.median(cosines) < 0.9
    tables = embedding_duplicates.learn_codes(vectors, 13)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, embedding array<double>")
    rows = embedding_duplicates._codes(frame, tables).select("id", "signature", "buckets").checkpoint()
    placed = linking.place_pairs(*linking.candidates(rows, embedding_duplicates._metric(0.95)))
    assert placed.count() < 10 * len(vectors)
    got = {r.vec_id: r.n_links for r in embedding_duplicates.near_duplicate_vectors(frame.withColumnRenamed("id", "vec_id")).collect()}
    want = (cosines >= 0.95).sum(1) - 1
    assert sum(want) > 1000 and sum(got.values()) >= 0.99 * sum(want) and all(got[i] <= n for i, n in enumerate(want))


@pytest.mark.parametrize("bucket_rows,block_cells,block_rows", [(20_000, 2_000, 512), (40, 3, 7)])
def test_blocks_lose_and_repeat_no_pair(spark, bucket_rows, block_cells, block_rows):
    """Points on a line, all in one bucket: distances are exact and obey the triangle inequality."""
    places = np.random.default_rng(2).integers(0, 4000, 300)
    value = lambda s: np.ascontiguousarray(s).view(np.int64)[:, 0].astype(float)
    apart = lambda a, b: np.abs(value(a) - value(b))
    metric = linking.Metric(most=apart, within=lambda a, b, limits: apart(a, b) <= limits, link=10, home=25)
    rows = spark.createDataFrame([(i, bytearray(np.int64(p).tobytes()), [1, 2 + i % 2], 1 + i % 3) for i, p in enumerate(places)],
                                 "id long, signature binary, buckets array<long>, weight long")
    cells, pairs = linking.candidates(rows, metric, bucket_rows, block_cells)
    links = lambda a, b: np.abs(np.subtract.outer(*(np.array([int.from_bytes(r[0], "little") for r in s]) for s in (a, b)))) <= 10
    found = {r.id: (r.n_links, r.component) for r in linking.count_links(linking.place_pairs(cells, pairs, block_rows), rows, links, ["signature"]).collect()}
    linked = np.abs(np.subtract.outer(places, places)) <= 10
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    for _ in group:
        group = np.minimum(group, np.where(linked, group, 300).min(1))
    weight = 1 + np.arange(300) % 3
    assert found == {i: (int(linked[i] @ weight), int(group[i])) for i in range(300) if linked[i].any()}
