"""Approximate nearest neighbours through a few stable projections and a kd-tree.

Every vector is projected on a handful of random Gaussian directions. Such
projections are 2-stable: if two vectors are at distance d, their squared
projected distance is d squared times a chi-square variable with as many
degrees of freedom as there are directions. Neighbours in the projection are
visited from near to far and verified on the original vectors. The search stops
once the next one lies so far out that, by the chi-square law, a vector closer
than the k-th best found would have shown up earlier with a set probability.

The projected space is cut by a kd-tree into cells, which are dealt over the
cluster. A query first searches its own cell; the distance found there and the
stopping rule then tell which other cells it has to visit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptima.llm.staging import shuffle_width, staged

#: Number of projections; an even number, for the closed form of the chi-square law.
DIRECTIONS = 8
#: Probability that a true neighbour is visited before the search stops.
CONFIDENCE = 0.97
SEED = 7
#: Vectors of a block, the part of a cell that one task holds in memory at a time.
BLOCK_VECTORS = 16_384
#: Vectors that the cells are fitted on, and the most cells there are. Larger cells have more blocks.
SAMPLE_VECTORS = 20_000
MAX_CELLS = 1024
LEAF_VECTORS = 128

_FOUND = "query_id long, vec_id long, distance double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with ``probability``."""

    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class KdTree:
    """Leaves of a kd-tree over points: their members and bounding boxes.

    Splits halve the points along the widest side, by place in the sorted
    order, so even equal points end up in leaves of the wanted size.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members: list[np.ndarray] = []
        todo = [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) > leaf_size:
                part = points[rows]
                axis = int(np.argmax(part.max(0) - part.min(0)))
                order = rows[np.argpartition(part[:, axis], len(rows) // 2)]
                todo += [order[: len(rows) // 2], order[len(rows) // 2 :]]
            elif len(rows):
                self.members.append(rows)
        self.low = np.array([points[rows].min(0) for rows in self.members])
        self.high = np.array([points[rows].max(0) for rows in self.members])

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from ``point`` to each leaf's box."""
        return box_gaps(self.low, self.high, point)


def box_gaps(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - point, point - high), 0.0) ** 2).sum(-1)


def _search(
    query: np.ndarray, query_id: int, shadow: np.ndarray, bound: float, k: int, stop: float,
    vectors: np.ndarray, ids: np.ndarray, shadows: np.ndarray, tree: KdTree,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``k`` nearest found in a block, nearest first, ties by id.

    ``bound`` is a squared distance within which ``k`` neighbours are known already.
    """
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    gaps = tree.gaps(shadow)
    for leaf in np.argsort(gaps, kind="stable"):
        if gaps[leaf] > stop * bound:
            break
        rows = tree.members[leaf]
        near = ((shadows[rows] - shadow) ** 2).sum(1) <= stop * bound
        rows = rows[near & (ids[rows] != query_id)]
        if not len(rows):
            continue
        best = np.concatenate([best, ((vectors[rows] - query) ** 2).sum(1)])
        best_ids = np.concatenate([best_ids, ids[rows]])
        order = np.lexsort((best_ids, best))[:k]
        best, best_ids = best[order], best_ids[order]
        if len(best) == k:
            bound = min(bound, float(best[-1]))
    return best_ids, best


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column, all of one length, as rows of a matrix in double precision."""
    if not len(column):
        return np.empty((0, 0))
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _searcher(k: int, stop: float):
    """A task: rows come sorted by block, a block's vectors before the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ready = None, [], None
        for batch in batches:
            blocks = np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1)
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks, axis=0) != 0).any(1) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if block != tuple(blocks[a]):
                    block, parts, ready = tuple(blocks[a]), [], None
                piece = batch.slice(a, b - a)
                rows = piece.column(3).to_numpy(), _matrix(piece.column(5)), _matrix(piece.column(6))
                if not asks[a]:
                    parts.append(rows)
                    continue
                if not parts:
                    continue
                if ready is None:
                    ids, vectors, shadows = (np.concatenate(x) for x in zip(*parts))
                    ready = vectors, ids, shadows, KdTree(shadows, LEAF_VECTORS)
                for query_id, bound, query, shadow in zip(rows[0], piece.column(4).to_numpy(), rows[1], rows[2]):
                    near_ids, near = _search(query, query_id, shadow, bound, k, stop, *ready)
                    found += [(query_id, i, d) for i, d in zip(near_ids.tolist(), np.sqrt(near).tolist())]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                ["query_id", "vec_id", "distance"],
            )

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction.

    Null vectors, zero vectors, and those with null or non-finite components
    are left out, and so are rows without a ``vec_id``.
    """
    numbers = F.col("embedding").cast("array<double>")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .filter(F.exists("embedding", lambda x: x != 0)).filter(~F.coalesce(bad, F.lit(True)))
    )


def _cells(usable: DataFrame, size: int) -> Callable[[DataFrame], DataFrame]:
    """Fit cells on a sample of the vectors; the result projects any vectors and places each in its cell."""
    directions = np.random.default_rng(SEED).standard_normal((size, DIRECTIONS))
    total = usable.count()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    points = np.array(sample["embedding"].tolist()).reshape(-1, size) @ directions
    depth = min(max(total // BLOCK_VECTORS, 1).bit_length() - 1, MAX_CELLS.bit_length() - 1)
    # Splits in heap order: node i has an axis and a value, its children are 2i + 1 and 2i + 2.
    splits = np.zeros((2**depth - 1, 2))
    groups = {0: points}
    for node in range(len(splits)):
        part = groups.pop(node)
        axis = int(np.argmax(part.max(0) - part.min(0))) if len(part) else 0
        value = float(np.median(part[:, axis])) if len(part) else 0.0
        splits[node] = axis, value
        groups[2 * node + 1], groups[2 * node + 2] = part[part[:, axis] <= value], part[part[:, axis] > value]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1))
            shadows = matrix @ directions if len(matrix) else np.empty((0, DIRECTIONS))
            node = np.zeros(len(matrix), np.int64)
            for _ in range(depth):
                axis, value = splits[node, 0].astype(int), splits[node, 1]
                node = 2 * node + 1 + (shadows[np.arange(len(node)), axis] > value)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(matrix) + 1) * DIRECTIONS, pa.int32()), pa.array(shadows.ravel())
            )
            yield pa.record_batch(
                [batch.column(0), batch.column(1), lists, pa.array(node)], ["vec_id", "embedding", "shadow", "cell"]
            )

    kind = "vec_id long, embedding array<double>, shadow array<double>, cell long"
    return lambda vectors: vectors.mapInArrow(place, kind)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``; a query need not be one of the vectors. Returns ``query_id``, ``rank``
    (from 1, nearest first, ties to the smaller id), ``vec_id`` and ``score``, the
    distance of the original vectors in double precision. A vector is no
    neighbour of a query with its own id. Vectors without a direction take no
    part (:func:`usable_vectors`), nor do those whose length is not the one that
    most vectors of the sample have. With fewer than ``k`` candidates, all are
    returned; without vectors, the result is empty. Repeated queries count once.
    """
    stop = chi_square_quantile(CONFIDENCE, DIRECTIONS)
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = lengths["size"]
    fits = F.size("embedding") == size
    in_cells = _cells(usable.filter(fits), size)
    placed = staged(in_cells(usable.filter(fits)), "vectors")
    cell_counts = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}
    blocks = {cell: n // BLOCK_VECTORS + 1 for cell, n in cell_counts.items()}
    cells = sorted(blocks)
    per_side = [F.min(F.col("shadow")[i]).alias(f"low{i}") for i in range(DIRECTIONS)]
    per_side += [F.max(F.col("shadow")[i]).alias(f"high{i}") for i in range(DIRECTIONS)]
    sides = placed.groupBy("cell").agg(*per_side).orderBy("cell").collect()
    boxes = np.array([list(row)[1:] for row in sides], np.float64).reshape(-1, 2, DIRECTIONS)

    # Null for cells without vectors, which only a query can be in.
    n_blocks = F.get(F.array(*[F.lit(blocks.get(c)).cast("int") for c in range(max(cells) + 1)]), F.col("cell").cast("int"))
    base = placed.select(
        "cell", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"), F.lit(False).alias("asks"), "vec_id",
        F.lit(0.0).alias("bound"), "embedding", "shadow",
    )
    first = in_cells(usable_vectors(queries).filter(fits)).dropDuplicates(["vec_id"])

    width = shuffle_width(vectors.sparkSession)

    def visit(visits: DataFrame) -> DataFrame:
        both = base.unionByName(visits).repartition(max(width, sum(blocks.values())), "cell", "block")
        return both.sortWithinPartitions("cell", "block", "asks").mapInArrow(_searcher(k, stop), _FOUND)

    at_home = first.filter(n_blocks.isNotNull()).select(
        "cell", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"), F.lit(True).alias("asks"), "vec_id",
        F.lit(float("inf")).alias("bound"), "embedding", "shadow",
    )
    reach = visit(at_home).groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.max("distance") ** 2).otherwise(float("inf")).alias("bound")
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every block of every cell that the stopping rule does not rule out."""
        for batch in batches:
            shadows, bounds = _matrix(batch.column(2)), batch.column(3).to_numpy()
            for start in range(0, len(batch), 256):
                owners, at_cells, at_blocks = [], [], []
                for i in range(start, min(start + 256, len(batch))):
                    for c in np.flatnonzero(box_gaps(boxes[:, 0], boxes[:, 1], shadows[i]) <= stop * bounds[i]):
                        for block in range(blocks[cells[c]]):
                            owners.append(i)
                            at_cells.append(cells[c])
                            at_blocks.append(block)
                rows = batch.take(pa.array(owners, pa.int64()))
                yield pa.record_batch(
                    [
                        pa.array(at_cells, pa.int64()), pa.array(at_blocks, pa.int64()), pa.array([True] * len(owners)),
                        rows.column(0), rows.column(3), rows.column(1), rows.column(2),
                    ],
                    ["cell", "block", "asks", "vec_id", "bound", "embedding", "shadow"],
                )

    bounded = first.join(reach, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "embedding", "shadow", F.coalesce("bound", F.lit(float("inf"))).alias("bound")
    )
    routed = bounded.mapInArrow(
        route, "cell long, block long, asks boolean, vec_id long, bound double, embedding array<double>, shadow array<double>"
    )
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        visit(routed).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
    )
