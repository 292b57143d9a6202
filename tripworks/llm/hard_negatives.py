"""Hard negatives for contrastive training, by certified maximum inner product search.

Anchors that point in similar directions form a cluster.  For a candidate at an
angle ``t`` from the cluster's centre, and members at most ``b`` from it, no
member's inner product with the candidate exceeds the product of their lengths
times cos(t - b).  So a cluster's candidates are sorted by this bound once, and
every member walks that one list.  It stops where the bound of all that follows
is below what it still looks for, which certifies that nothing was missed.

Candidates are dealt to parts of equal size, each with its own short lists.
Anchors visit all parts, many anchors at a time, so no task holds more than one
part and one pack of anchors, whatever the size of either table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.storage import Scratch, prepare

PART_ROWS = 8_192  # candidates of a part, on average
PACK_ROWS = 1_024  # anchors that visit a part together
SAMPLE_ROWS = 5_000  # anchors that the cluster centres are fitted on
CLUSTER_ROWS = 64  # of these, in a cluster on average
MAX_CLUSTERS = 64
STRIDE = 1_024  # candidates that a cluster looks at between two checks of the bound
_EXACT = 2.0**53


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding), one row per vec_id: labelled rows with a filled, finite vector of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("one")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*")


def _whole(column: pa.Array, scale: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) * scale)


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; a zero vector has the direction zero."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def centres(sample: np.ndarray, seed: int = 5) -> np.ndarray:
    """Directions of clusters of similar directions."""
    units = _units(sample)[0]
    count = int(np.clip(len(units) // CLUSTER_ROWS, 1, MAX_CLUSTERS))
    found = units[np.random.default_rng(seed).choice(len(units), count, replace=False)] if len(units) else units
    for _ in range(8):
        nearest = (units @ found.T).argmax(1) if len(units) else np.zeros(0, int)
        total = np.zeros_like(found)
        np.add.at(total, nearest, units)
        found = np.where(np.linalg.norm(total, axis=1)[:, None] > 0, _units(total)[0], found)
    return found


def _packs(rows: DataFrame, key: str, most: int, scale: int, *lists: str) -> DataFrame:
    """Rows that lie together by ``key`` packed into few: its value, and the bytes of an array of up to ``most`` rows for each other column."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            made = {key: pa.array([held[0].column(key)[0].as_py()], pa.int64())}
            for name, column in (("ids", "vec_id"), ("labels", "label"), *((c, c) for c in lists)):
                made[name] = pa.array([np.concatenate([b.column(column).to_numpy(zero_copy_only=False) for b in held]).astype(np.int64).tobytes()], pa.binary())
            made["vectors"] = pa.array([np.concatenate([_whole(b.column("embedding"), scale) for b in held]).tobytes()], pa.binary())
            held.clear()
            return pa.record_batch(made)

        for batch in batches:
            keys = batch.column(key).to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)).tolist() if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                while start < end:
                    size = sum(b.num_rows for b in held)
                    if held and (held[0].column(key)[0].as_py() != keys[start] or size == most):
                        yield close()
                        size = 0
                    taken = min(end - start, most - size)
                    held.append(batch.slice(start, taken))
                    start += taken
        if held:
            yield close()

    names = ", ".join(f"{c} binary" for c in ("ids", "labels", *lists, "vectors"))
    return rows.mapInArrow(pack, f"{key} long, {names}")


def _pack_numbers(clusters: DataFrame) -> Column:
    """A number for column ``clusters``' packs: small clusters share one, large ones are dealt to several."""
    sizes = {x["clusters"]: x["count"] for x in clusters.groupBy("clusters").count().collect()}  # MAX_CLUSTERS rows at most
    number, room, firsts, counts = -1, 0, [], []
    for cluster, size in sorted(sizes.items()):
        if size > room:
            number, room = number + 1, PACK_ROWS
        firsts += [F.lit(cluster), F.lit(number)]
        counts += [F.lit(cluster), F.lit(-(-size // PACK_ROWS))]
        number, room = number + -(-size // PACK_ROWS) - 1, room - size
    if not sizes:
        return F.lit(0).cast("long")
    return (F.create_map(*firsts)[F.col("clusters")] + F.pmod(F.xxhash64("vec_id"), F.create_map(*counts)[F.col("clusters")])).cast("long")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= _EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


class Walk:
    """One cluster's list of a part's candidates, sorted by the bound that holds for all of the cluster's members."""

    def __init__(self, members: np.ndarray, candidates: np.ndarray):
        directions, self.lengths = _units(members)
        units, lengths = _units(candidates)
        centre = directions.sum(0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        widest = np.arccos(np.clip(directions @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(units @ centre, -1, 1))
        bounds = lengths * (np.cos(np.clip(angles - widest, 0, np.pi)) + 1e-7)  # more than rounding takes away
        self.order = np.argsort(-bounds, kind="stable")
        self.bounds = bounds[self.order]
        self.members, self.candidates = members, candidates

    def go(self, look: Callable[[int, np.ndarray, np.ndarray], float]) -> None:
        """Every member walks the list: ``look`` takes its number, candidates and their scores, and returns the least score still of use."""
        active = np.arange(len(self.members))
        for start in range(0, len(self.order), STRIDE):
            at = self.order[start : start + STRIDE]
            scores = _products(self.members[active], self.candidates[at])
            least = np.array([look(member, at, row) for member, row in zip(active.tolist(), scores, strict=True)])
            if start + STRIDE < len(self.order):
                active = active[self.lengths[active] * self.bounds[start + STRIDE] >= least]
            if not len(active):
                break


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(scores) > 4 * count:
        limit = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


class _Wanted:
    """The best ``count`` scores seen so far from ``low`` to ``high``."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.low, self.high = count, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> float:
        """Take scores in; returns the least one that would still change the result."""
        fits = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fits):
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores.astype(scores.dtype), scores[fits]])
            best = _best(ids, scores, self.count)
            self.ids, self.scores = ids[best], scores[best]
            if len(best) == self.count:
                self.low = self.scores[-1]
        return self.low


def _visit(anchors: DataFrame, parts: DataFrame, count: int, search: Callable, schema: str) -> DataFrame:
    """Every pack of anchors with every part of the candidates, searched cluster by cluster."""
    visits = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
    renamed = parts.select("part", *(F.col(c).alias(f"part_{c}") for c in parts.columns if c != "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visit in batch.to_pylist():
                read = {c: np.frombuffer(v, float if c.endswith("vectors") else np.int64) for c, v in visit.items() if isinstance(v, bytes)}
                width = len(read["vectors"]) // len(read["ids"])
                for name in ("vectors", "part_vectors"):
                    read[name] = read[name].reshape(-1, width)
                found = search(read)
                if found:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], names=[x.split()[0] for x in schema.split(", ")])

    return visits.join(renamed, "part").mapInArrow(run, schema)


def _positives(count: int) -> Callable:
    def search(read: dict[str, np.ndarray]) -> list[tuple]:
        ids, labels, wanted = read["part_ids"], read["part_labels"], [_Wanted(count) for _ in read["ids"]]
        for cluster in np.unique(read["clusters"]):
            rows = np.flatnonzero(read["clusters"] == cluster)

            def look(member: int, at: np.ndarray, scores: np.ndarray, rows: np.ndarray = rows) -> float:
                i = rows[member]
                same = (labels[at] == read["labels"][i]) & (ids[at] != read["ids"][i])
                return wanted[i].add(ids[at[same]], scores[same])

            Walk(read["vectors"][rows], read["part_vectors"]).go(look)
        return [(np.full(len(w.ids), anchor), w.ids, w.scores.astype(np.int64))
                for anchor, w in zip(read["ids"], wanted, strict=True) if len(w.ids)]

    return search


def _negatives(count: int, low: int, high: int) -> Callable:
    def search(read: dict[str, np.ndarray]) -> list[tuple]:
        """Here each row is an anchor with one of its positives; rows of an anchor lie together."""
        ids, labels, scores_of = read["part_ids"], read["part_labels"], read["positive_score"]
        hundreds, rest = np.divmod(scores_of, 100)
        least, most = hundreds * low - (-rest * low // 100), hundreds * high + rest * high // 100
        wanted = [_Wanted(count, a, b) for a, b in zip(least.tolist(), most.tolist(), strict=True)]
        first = np.flatnonzero(np.diff(read["ids"], prepend=read["ids"][0] - 1))
        last = np.append(first[1:], len(read["ids"]))
        for cluster in np.unique(read["clusters"]):
            rows = np.flatnonzero(read["clusters"][first] == cluster)

            def look(member: int, at: np.ndarray, scores: np.ndarray, rows: np.ndarray = rows) -> float:
                own = range(first[rows[member]], last[rows[member]])
                own = [i for i in own if least[i] <= most[i]]
                if not own:
                    return np.inf
                may = np.flatnonzero((labels[at] != read["labels"][own[0]]) & (scores >= min(wanted[i].low for i in own)) & (scores <= most[own].max()))
                return min(wanted[i].add(ids[at[may]], scores[may]) for i in own)

            Walk(read["vectors"][first[rows]], read["part_vectors"]).go(look)
        return [(np.full(len(w.ids), anchor), np.full(len(w.ids), positive), w.ids, np.full(len(w.ids), score), w.scores.astype(np.int64))
                for anchor, positive, score, w in zip(read["ids"], read["positive_id"], scores_of, wanted, strict=True) if len(w.ids)]

    return search


def _ranked(found: DataFrame, keys: tuple[str, ...], score: str, tie: str, count: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return found.withColumn("rank", order).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, label and embedding; other columns are ignored.
    Vectors are rounded down to multiples of 1 / ``scale``, and a score is the
    exact inner product of these whole multiples, which must fit 64 bits.  An
    anchor's positives are the ``positives`` rows of its label that score
    highest.  For each, the ``negatives`` highest-scoring rows of other labels
    are returned whose score is from ``low`` to ``high`` percent of the
    positive's.  Ties go to the smaller vec_id.

    Rows without a vec_id, a label or a finite vector of the usual length take
    no part.  Rows with the same vec_id count once, as the one with the
    smallest label and vector, and are no partners of each other.  Anchors
    without positives or negatives have no rows; an empty table gives none.
    """
    spark = prepare(vectors.sparkSession)
    scratch = Scratch(spark, "hard-negatives")
    points = scratch.keep(_usable(vectors))
    asked = scratch.keep(_usable(anchors))
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    middles = centres(_whole(sample, scale) if len(sample) else np.zeros((0, 1)))

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = (_whole(batch.column("embedding"), scale) @ middles.T).argmax(1)
                yield batch.append_column("clusters", pa.array(nearest, pa.int64()))

    count = max(1, -(-points.count() // PART_ROWS))
    dealt = points.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    parts = scratch.keep(_packs(dealt.repartition("part").sortWithinPartitions("part"), "part", 4 * PART_ROWS, scale))
    number = asked.schema["embedding"].dataType.elementType.simpleString()
    grouped = scratch.keep(asked.mapInArrow(cluster, f"vec_id long, label long, embedding array<{number}>, clusters long"))
    grouped = grouped.withColumn("pack", _pack_numbers(grouped))

    packed = _packs(grouped.repartition("pack").sortWithinPartitions("pack"), "pack", 4 * PACK_ROWS, scale, "clusters")
    best = _visit(packed, parts, count, _positives(positives), "vec_id long, positive_id long, positive_score long")
    best = scratch.keep(_ranked(best, ("vec_id",), "positive_score", "positive_id", positives).drop("rank"))

    asking = grouped.join(best, "vec_id").repartition("pack").sortWithinPartitions("pack", "vec_id")
    packed = _packs(asking, "pack", 4 * PACK_ROWS * positives, scale, "clusters", "positive_id", "positive_score")
    found = _visit(packed, parts, count, _negatives(negatives, low, high),
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ("anchor_id", "positive_id"), "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
