"""Finding which rows are alike without listing the pairs.

Rows that share a bucket may link. Within a bucket, rows close to a leader form a cell with it, so a
group of near copies becomes one cell. Two cells are compared only if they share a bucket and their
centres are so close that members could link; then every member of one is compared with every member
of the other, in blocks of bounded size. Each row is in one cell, so each pair is compared at most once.
A block returns only how many links each row has and which rows hang together. A group of n copies so
costs n rows here, not n * n, and no bucket or cell has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstats.operators.identity import connected_components
from lotstats.session import checkpoint_root

#: Rows of a bucket that one task takes while leaders are chosen. A larger bucket is dealt to several.
BUCKET_ROWS = 20_000
#: Cells of a bucket on either side of a block of comparisons between centres.
BLOCK_CELLS = 2_000
#: Rows on either side of a block of pairs.
BLOCK_ROWS = 512
#: Signatures compared at a time.
CHUNK = 20_000

#: (payloads, payloads) -> matrix that is true where two rows link
Links = Callable[[list, list], np.ndarray]


class Metric(NamedTuple):
    """Distance between signatures. It has to obey the triangle inequality, or links are lost."""

    #: (signatures, signatures) -> what the distance is at most, row by row
    most: Callable[[np.ndarray, np.ndarray], np.ndarray]
    #: (signatures, signatures, limits) -> whether the distance may be within the limit, row by row
    within: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    #: Distance up to which rows link.
    link: float
    #: Distance up to which a row belongs to a leader; not below ``link``.
    home: float


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the first row of each, from batches sorted by ``keys``."""
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        columns = [table.column(k).to_numpy() for k in keys]
        return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        first = tuple(batch.column(k)[0].as_py() for k in keys)
        rest.append(batch)
        if last is not None and first == last == ends:
            continue  # still inside one long group
        table = pa.Table.from_batches(rest)
        begin = starts(table)
        if len(begin) > 1:
            yield table.slice(0, begin[-1]), begin[:-1]
        rest, last = table.slice(begin[-1]).to_batches(), ends
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, starts(table)


def signature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Binary values of equal length as a matrix of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _led(rows: DataFrame, metric: Metric) -> DataFrame:
    """``(id, cell, distance)``: rows that belong to a leader of one of their buckets.

    The first row of a bucket leads; rows that belong to it are done, the others go on with a new leader.
    """
    def run(batches):
        for table, begin in whole_groups(batches, ["bucket", "part"]):
            ids, signatures = table.column("id").to_numpy(), signature_matrix(table.column("signature"))
            group = np.repeat(np.arange(len(begin)), np.diff([*begin, len(ids)]))
            active = np.arange(len(ids))
            while len(active):
                first = np.concatenate([[True], group[active][1:] != group[active][:-1]])
                leader, active = active[first][np.cumsum(first) - 1][~first], active[~first]
                distance = np.concatenate([np.empty(0), *(metric.most(signatures[active[i:i + CHUNK]], signatures[leader[i:i + CHUNK]])
                                                          for i in range(0, len(active), CHUNK))])
                own = distance <= metric.home
                if own.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[active[own]]), pa.array(ids[leader[own]]), pa.array(distance[own])],
                                                     names=["id", "cell", "distance"])
                active = active[~own]

    return rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "id").mapInArrow(run, "id long, cell long, distance double")


def _blocks(rows: DataFrame, key: str, own: str, most: int) -> DataFrame:
    """``rows`` with ``low``, ``high`` and ``is_low``: each pair of rows of a ``key`` meets in one pair of blocks."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key, F.ceil(F.col("n") / most).alias("blocks"))
    return (rows.join(sizes, key).withColumn("own", F.pmod(F.xxhash64(own), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("is_low")))


def _near_cells(places: DataFrame, centres: DataFrame, metric: Metric, block_cells: int) -> DataFrame:
    """``(a, b)``, a < b: cells of one bucket whose members could link, from ``places (bucket, cell)`` and ``centres (cell, signature, radius)``."""
    def run(batches):
        for table, begin in whole_groups(batches, ["bucket", "low", "high"]):
            cells, radius, side = (table.column(c).to_numpy() for c in ("cell", "radius", "is_low"))
            signatures, across = signature_matrix(table.column("signature")), table.column("low").to_numpy() != table.column("high").to_numpy()
            ends = np.repeat([*begin[1:], len(cells)], np.diff([*begin, len(cells)]))
            left, step = np.arange(len(cells)), 1
            while len(left := left[left + step < ends[left]]):
                a = left[~across[left] | (side[left] != side[left + step])]
                for i in range(0, len(a), CHUNK):
                    x, y = a[i:i + CHUNK], a[i:i + CHUNK] + step
                    near = metric.within(signatures[x], signatures[y], metric.link + radius[x] + radius[y])
                    if near.any():
                        yield pa.RecordBatch.from_arrays([pa.array(cells[x[near]]), pa.array(cells[y[near]])], names=["a", "b"])
                step += 1

    return (_blocks(places, "bucket", "cell", block_cells).join(centres, "cell")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "cell")
            .mapInArrow(run, "a long, b long").distinct())


def candidates(rows: DataFrame, metric: Metric, bucket_rows: int = BUCKET_ROWS, block_cells: int = BLOCK_CELLS) -> tuple[DataFrame, DataFrame]:
    """Cells ``(id, cell)`` of the rows that may link, and pairs ``(a, b)`` of cells to compare, from ``rows (id, signature, buckets)``.

    A pair with a = b stands for the pairs within a cell. Of two rows that link and share a bucket,
    the cells are always among the pairs: their centres are no further apart than the link and both radii.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.select("id", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = placed.join(sizes, "bucket").select("id", "bucket", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / bucket_rows)).alias("part")).checkpoint()
    led = _led(shared.join(rows.select("id", "signature"), "id"), metric).groupBy("id").agg(F.min(F.struct("cell", "distance")).alias("home"))
    cells = (shared.select("id").distinct().join(led, "id", "left")
             .select("id", F.coalesce("home.cell", "id").alias("cell"), F.coalesce("home.distance", F.lit(0.0)).alias("distance")).checkpoint())
    found = cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n"))
    centres = found.select("cell", "radius").join(rows.select(F.col("id").alias("cell"), "signature"), "cell")
    places = shared.join(cells, "id").select("bucket", "cell").distinct()
    within = found.filter("n > 1").select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    return cells.select("id", "cell"), _near_cells(places, centres, metric, block_cells).union(within).checkpoint()


def join_up(edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id that each id of the edges ``(a, b)`` can reach."""
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("key")).union(edges.select("b", "b")).distinct()
    return connected_components(members).withColumnRenamed("node", "id")


def place_pairs(cells: DataFrame, pairs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(cell, visit, low, high, id, is_low)``: the blocks of pairs in which each row of ``cells`` is compared.

    Of two cells, the smaller one's rows visit the larger one. All visitors of a cell share its
    blocks, so a large cell isn't copied once for each of many small ones.
    """
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    sized = (pairs.filter("a != b").join(sizes.select(F.col("cell").alias("a"), F.col("n").alias("n_a")), "a")
             .join(sizes.select(F.col("cell").alias("b"), F.col("n").alias("n_b")), "b"))
    visits = sized.select(F.when(F.col("n_a") >= F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("host"),
                          F.when(F.col("n_a") >= F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("cell"))
    guests = visits.join(cells, "cell").select(F.col("host").alias("cell"), "id")
    blocks = F.ceil(F.col("n") / block_rows)
    facing = (guests.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("guest_blocks"))
              .join(sizes.select("cell", blocks.alias("home_blocks")), "cell"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    homes = cells.join(facing, "cell").select("cell", F.lit(True).alias("visit"), own("home_blocks").alias("low"), each("guest_blocks").alias("high"), "id",
                                              F.lit(True).alias("is_low"))
    visitors = guests.join(facing, "cell").select("cell", F.lit(True), each("home_blocks"), own("guest_blocks"), "id", F.lit(False))
    alone = _blocks(cells.join(pairs.filter("a = b").select(F.col("a").alias("cell")), "cell"), "cell", "id", block_rows)
    return homes.union(visitors).union(alone.select("cell", F.lit(False), "low", "high", "id", "is_low"))


def count_links(placed: DataFrame, rows: DataFrame, links: Links, payload: list[str]) -> DataFrame:
    """``(id, n_links, component)`` of the linked rows, from the blocks of ``place_pairs`` and ``rows (id, weight, *payload)``.

    ``n_links`` adds up the weights of the linked rows.
    """
    keys = ["cell", "visit", "low", "high"]

    def run(batches):
        for table, begin in whole_groups(batches, keys):
            ids, weights, left = (table.column(c).to_numpy() for c in ("id", "weight", "is_low"))
            visit, first, second = (table.column(c).to_numpy() for c in keys[1:])
            within = ~visit & (first == second)
            columns = [table.column(c).to_pylist() for c in payload]
            found = []
            for start, end in zip(begin, [*begin[1:], len(ids)]):
                members = np.arange(start, end)
                low = members[left[start:end]]
                high = low if within[start] else members[~left[start:end]]
                if len(low) and len(high) and (len(low) > 1 or high is not low):
                    matrix = links([[c[i] for c in columns] for i in low], [[c[i] for c in columns] for i in high])
                    found += _summary(ids, weights, low, high, matrix)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["a", "b", "n"])

    counted = (placed.join(rows.select("id", "weight", *payload), "id").repartition(*keys).sortWithinPartitions(*keys, "id")
               .mapInArrow(run, "a long, b long, n long").checkpoint())
    return (counted.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
            .join(join_up(counted.select("a", "b").distinct()), "id"))


def _summary(ids: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, matrix: np.ndarray) -> list[tuple[int, int, int]]:
    """For each linked row: its id, the smallest id it hangs together with in this block, and its links' weight."""
    if high is low:
        matrix = matrix & ~np.eye(len(low), dtype=bool)
    if not matrix.any():
        return []
    a, b, top = ids[low].copy(), ids[high].copy(), np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(matrix, b, top).min(1))
        new_b = np.minimum(b, np.where(matrix, new_a[:, None], top).min(0))
        if high is low:
            new_a = new_b = np.minimum(new_a, new_b)
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    sides = [(low, a, matrix @ weights[high])] + ([] if high is low else [(high, b, weights[low] @ matrix)])
    return [(int(ids[i]), int(m), int(n)) for rows, label, links in sides for i, m, n in zip(rows, label, links) if n]
