"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the space again and again, each time by the plane midway
between two random vectors.  Its leaves hold vectors that lie close together.
A query walks all trees at once: one priority queue holds the branches not yet
taken, ordered by how far the query lies on their side, so the most promising
leaf of any tree is opened next.  A leaf's vectors and all queries that opened it
are then compared at once, as one matrix product, and the nearest are measured
exactly.  What a query has seen of the sample bounds how far its neighbours can
be, so few vectors of each leaf are left to rank.

The planes are fitted on a bounded sample.  Every vector is indexed; nothing
but the planes and the sample's leaves is broadcast.  Leaves that grow with the
table are dealt out in parts of bounded size.

How many leaves a query must open depends on the vectors.  So a few queries are
first compared with all vectors, and all queries open as many leaves as it
takes to find nearly all of these true neighbours.  The more evenly vectors are
spread, the more leaves that is, up to all of a tree's.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import takewhile
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.storage import Scratch, prepare

SAMPLE_ROWS = 50_000  # vectors that the planes are fitted on; their leaves grow with the table beyond it
TREES = 8
LEAF_ROWS = 64
PART_ROWS = 4_096  # vectors of a leaf that are compared at once, on average
RECALL = 0.96  # share of the trial queries' true neighbours that lie in opened leaves
TRIALS = 256  # queries compared with all vectors


@dataclass
class Forest:
    """Planes and leaves of all trees; a child below zero is leaf ``-child - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: list[tuple[int, int]]
    roots: list[int]
    leaves: list[list[int]] = field(default_factory=list)
    sample: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> Forest:
        rng = np.random.default_rng(seed)
        normals, offsets, children, leaves = [], [], [], []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                for _ in range(5):
                    a, b = sample[rng.choice(rows, 2, replace=False)].astype(float)
                    normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
                    offset = normal @ (a + b) / 2
                    right = sample[rows] @ normal > offset
                    if 0.1 < right.mean() < 0.9:
                        break
                if 0 < right.sum() < len(rows):
                    node = len(normals)
                    normals.append(normal)
                    offsets.append(offset)
                    children.append((0, 0))
                    children[node] = (grow(rows[~right]), grow(rows[right]))
                    return node
            leaves.append(rows.tolist())
            return -len(leaves)

        roots = [grow(np.arange(len(sample))) for _ in range(trees)]
        width = sample.shape[1]
        return cls(np.array(normals).reshape(-1, width), np.array(offsets), children, roots, leaves, sample)

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector lies on the right of each plane."""
        return vectors @ self.normals.T - self.offsets

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        node = np.tile(self.roots, (len(vectors), 1))
        children = np.array(self.children).reshape(-1, 2)
        while (inner := node >= 0).any():
            row, tree = np.nonzero(inner)
            at = node[row, tree]
            right = np.einsum("ij,ij->i", vectors[row], self.normals[at]) > self.offsets[at]
            node[row, tree] = children[at, right.astype(int)]
        return -node - 1

    def best_first(self, margins: list[float]) -> Iterator[tuple[int, int]]:
        """A query's leaves, best first, each with the number of sample vectors in the leaves before it."""
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        seen: set[int] = set()
        while queue:
            worst, node = heapq.heappop(queue)
            while node >= 0:
                margin, (left, right) = margins[node], self.children[node]
                near, far = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (max(worst, abs(margin)), far))
                node = near
            yield -node - 1, len(seen)
            seen.update(self.leaves[-node - 1])

    def search(self, margins: list[float], rows: int) -> list[int]:
        """Leaves to open for a query until they hold ``rows`` sample vectors or none is left."""
        return [leaf for leaf, _ in takewhile(lambda opened: opened[1] < rows, self.best_first(margins))]

    def reach(self, query: np.ndarray, leaves: list[int], k: int) -> float:
        """A distance within which ``k`` vectors lie for sure, from the sample vectors in ``leaves``."""
        apart = self.sample[np.unique(np.concatenate([self.leaves[leaf] for leaf in leaves]))] - query
        squares = np.einsum("ij,ij->i", apart, apart)
        return float(np.sqrt(np.partition(squares, k - 1)[k - 1])) * (1 + 1e-9) if len(squares) >= k else np.inf

    def rows_needed(self, query: np.ndarray, neighbours: np.ndarray) -> list[int]:
        """Sample vectors to open until the query reaches a leaf with each of ``neighbours``."""
        missing, needed = [set(leaves) for leaves in self.leaves_of(neighbours).tolist()], []
        for leaf, before in self.best_first(self.margins(query).tolist()):
            needed += [before + 1 for leaves in missing if leaf in leaves]
            missing = [leaves for leaves in missing if leaf not in leaves]
            if not missing:
                return needed
        return needed


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared: filled, finite, not zero, and of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def _nearest_of(asked: np.ndarray, a: np.ndarray, point: np.ndarray, b: np.ndarray, k: int, reach: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """The ``k`` points nearest to each question, from one matrix product; none that is further than its ``reach``."""
    found = [(asked[:0], point[:0], np.zeros(0))]
    for start in range(0, len(a), 256):
        part = a[start : start + 256]
        sizes = (part**2).sum(1)[:, None] + (b**2).sum(1)
        rough = sizes - 2 * part @ b.T  # rounded otherwise than the score, so it only narrows the choice
        limits = np.partition(rough, min(k, len(b)) - 1, axis=1)[:, min(k, len(b)) - 1] + 1e-12 * sizes.max(1)
        if reach is not None:
            limits = np.minimum(limits, reach[start : start + 256] ** 2 + 1e-12 * sizes.max(1))
        for i, limit in enumerate(limits):
            near = np.flatnonzero(~(rough[i] > limit))
            if not len(near):
                continue
            apart = part[i] - b[near]
            score = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            best = np.lexsort((point[near], score))[:k]
            found.append((np.full(len(best), asked[start + i]), point[near[best]], score[best]))
    return dict(zip(("asked", "point", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True))


def _true_neighbours(trial: pa.Table, points: DataFrame, k: int) -> DataFrame:
    """(asked, point, score): the ``k`` nearest points of each of up to ``TRIALS`` questions, from comparing all."""
    asked = points.sparkSession.sparkContext.broadcast((trial["asked"].to_numpy(), _matrix(trial["embedding"].combine_chunks())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(_nearest_of(*asked.value, batch.column("point").to_numpy(), _matrix(batch.column("embedding")), k))

    return _best(points.mapInArrow(compare, "asked long, point long, score double"), k)


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy("asked").orderBy("score", "point"))
    return scored.withColumn("nth", order).where(F.col("nth") <= k).drop("nth")


def _rows_to_open(forest: Broadcast[Forest], trial: pa.Table, points: DataFrame, k: int, recall: float) -> int:
    """Sample vectors that queries must open to find the share ``recall`` of the true neighbours of those in ``trial``."""
    true = _true_neighbours(trial, points, k).where("asked <> point").join(points.withColumnRenamed("embedding", "near"), "point")
    near = true.groupBy("asked").agg(F.flatten(F.collect_list("near")).alias("near"))  # k vectors
    asked = near.join(points.sparkSession.createDataFrame(trial), "asked").repartition(TRIALS // 8)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for near, query in zip(batch.column("near").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                yield pa.record_batch({"needed": pa.array(forest.value.rows_needed(np.array(query, float), np.array(near, float).reshape(-1, len(query))), pa.int64())})

    needed = sorted(asked.mapInArrow(measure, "needed long").toArrow()["needed"].to_pylist())
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def _compare_leaf(asked: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """One leaf's part: the vectors in it, and the questions that opened it."""
    if not asked.num_rows or not points.num_rows:
        return pa.table({"asked": pa.array([], pa.int64()), "point": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    a, b = (_matrix(t["embedding"].combine_chunks()) for t in (asked, points))
    return pa.table(_nearest_of(asked["asked"].to_numpy(), a, points["point"].to_numpy(), b, k, asked["reach"].to_numpy()))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries``: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; other columns are ignored.  A query
    is not its own neighbour.  ``score`` is the Euclidean distance in double
    precision, smallest first, ties to the smaller vec_id.  Vectors that are
    null, zero, not finite or of an unusual length take no part.  A query gets
    fewer rows only if there are fewer vectors; no vectors give an empty table.

    About the share ``recall`` of the true neighbours is found, or all of them.

    Equal vectors are indexed and searched once.  Of these, only the ``k + 1``
    smallest vec_ids can be among anyone's nearest.
    """
    spark = prepare(vectors.sparkSession)
    scratch = Scratch(spark, "neighbours")
    rows = usable(vectors)
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    firsts = scratch.keep(rows.distinct().withColumn("nth", order).where(F.col("nth") <= k + 1))
    points = firsts.where("nth = 1").select(F.col("vec_id").alias("point"), "embedding")
    members = firsts.join(points, "embedding").select("point", "vec_id")
    asked = scratch.keep(usable(queries).distinct().withColumnRenamed("vec_id", "query_id")
                         .join(points, "embedding").select("query_id", F.col("point").alias("asked"), "embedding"))

    questions = scratch.keep(asked.select("asked", "embedding").dropDuplicates(["asked"]))
    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE_ROWS).select("embedding").toArrow()
    trial = questions.orderBy(F.xxhash64("asked"), "asked").limit(TRIALS).toArrow()
    if not trial.num_rows:
        return _ranked(spark.createDataFrame([], "asked long, point long, score double"), asked, members, k)
    forest = spark.sparkContext.broadcast(Forest.fit(_matrix(sample["embedding"].combine_chunks())))
    rows_opened = _rows_to_open(forest, trial, points, k + 1, recall)
    parts = -(-points.count() * LEAF_ROWS // (SAMPLE_ROWS * PART_ROWS))  # of a leaf

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves_of(_matrix(batch.column("embedding")))
                row = np.repeat(np.arange(len(leaves)), leaves.shape[1])
                yield pa.record_batch({"leaf": pa.array(leaves.ravel()), "point": batch.column("point").take(pa.array(row)),
                                       "embedding": batch.column("embedding").take(pa.array(row))})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                vectors = _matrix(batch.column("embedding"))
                opened = [forest.value.search(m.tolist(), rows_opened) for m in forest.value.margins(vectors)]
                reach = np.array([forest.value.reach(v, o, k + 1) for v, o in zip(vectors, opened, strict=True)])
                row = pa.array(np.repeat(np.arange(len(opened)), [len(o) for o in opened]))
                yield pa.record_batch({"leaf": pa.array(np.concatenate(opened).astype(np.int64)), "asked": batch.column("asked").take(row),
                                       "embedding": batch.column("embedding").take(row), "reach": pa.array(reach).take(row)})

    number = points.schema["embedding"].dataType.simpleString()
    leaves = points.mapInArrow(index, f"leaf long, point long, embedding {number}").withColumn("part", F.pmod(F.xxhash64("point"), F.lit(parts)))
    opened = questions.mapInArrow(probe, f"leaf long, asked long, embedding {number}, reach double").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    scored = (opened.groupBy("leaf", "part").cogroup(leaves.groupBy("leaf", "part"))
              .applyInArrow(partial(_compare_leaf, k=k + 1), "asked long, point long, score double"))
    return _ranked(_best(scored.dropDuplicates(["asked", "point"]), k + 1), asked, members, k)


def _ranked(scored: DataFrame, asked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query, from the nearest distinct ones of each distinct query."""
    found = (asked.select("query_id", "asked").join(scored, "asked").join(members, "point")
             .where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
