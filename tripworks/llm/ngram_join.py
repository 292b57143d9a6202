"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The documents' distinct n-grams form a sparse 0/1 matrix, and the overlap of
two documents is an entry of its product with its own transpose.  Only entries
that can reach the threshold are worth computing:

- A set of ``n`` n-grams must share ``ceil(t * n)`` with any partner, so the
  partner holds one of its ``n - ceil(t * n) + 1`` rarest n-grams.  Only these
  columns are joined.  Any order that all documents share gives right results;
  putting frequent n-grams last keeps the joined columns short.
- A pair is discarded when its sizes, or the n-grams left after the first
  shared one, bound the overlap below the threshold.
- The columns fall into fixed blocks.  Two documents share no more of a block
  than the smaller of their counts in it.  The sum over all blocks bounds their
  overlap, so most remaining pairs are discarded without their texts.
- Overlaps are then accumulated exactly, one row times many at once.

Documents with equal sets are one row of the matrix.  A large group of near
copies shares many columns, and all its pairs would be quadratic in number.
So a column is first multiplied with one of its members only; what that links
needs no further comparison, and the remaining pairs between documents not yet
connected are computed at the end.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.components import components
from tripworks.llm.sieve import Sieve
from tripworks.llm.skew import least_count
from tripworks.llm.storage import Scratch, prepare, released
from tripworks.llm.words import Words, slices, utf8

PIVOT_PASSES = 2
FREQUENT_ROWS = 1_000_000  # n-grams whose frequency is broadcast, 16 MB
BLOCKS = 128


Weights = tuple[np.ndarray, np.ndarray]  # frequent n-grams' hashes, sorted, and how frequent each is


def _weights(counts: DataFrame, scratch: Scratch) -> Weights:
    """The most frequent n-grams of ``counts`` (gram, docs): as low a frequency as keeps them within ``FREQUENT_ROWS``."""
    counts = scratch.keep(counts.where("docs > 1"))
    found = counts.where(F.col("docs") >= least_count(counts, "docs", FREQUENT_ROWS)).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["docs"].to_numpy()[order]


def _order(docs: DataFrame, words: int, percent: int, scratch: Scratch) -> Weights:
    """Frequencies that put common n-grams last in the shared order of the columns.

    First come n-grams that recur within a run of texts, then those that many
    documents still have among their rarest.  Only the order depends on these
    counts, never a result.
    """
    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(Words.of(batch.column("text"), lower=True).shingle_sets(words))
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            again = counts > 1
            yield pa.record_batch({"gram": values[again].view(np.int64), "docs": counts[again].astype(np.int64)})

    near = docs.select("text").mapInArrow(recurring, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs"))
    first = _weights(near, scratch)
    rarest = _rows(docs, words, percent, first).select(F.explode("rarest").alias("gram"))
    second = _weights(rarest.groupBy("gram").agg(F.count("*").alias("docs")), scratch)
    grams, which = np.unique(np.concatenate([first[0], second[0]]), return_inverse=True)
    weights = np.zeros(len(grams), np.int64)
    np.maximum.at(weights, which, np.concatenate([first[1], second[1]]))
    return grams, weights


def _rows(docs: DataFrame, words: int, percent: int, order: Weights) -> DataFrame:
    """Per document: its set's size, 128-bit digest, counts by block of columns, and rarest n-grams in the shared order."""
    frequent = docs.sparkSession.sparkContext.broadcast(order)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, weights = frequent.value
        for batch in slices(batches):
            sizes, digests, blocks, kept = [], ([], []), [], []
            for held in Words.of(batch.column("text"), lower=True).shingle_sets(words):
                n = len(held)
                sizes.append(n)
                digests[0].append(np.bitwise_xor.reduce(held))
                digests[1].append(np.sum(held * (held >> np.uint64(32) | np.uint64(1)), dtype=np.uint64))
                blocks.append(np.minimum(np.bincount((held >> np.uint64(57)).astype(np.int64), minlength=BLOCKS), 255).astype(np.uint8).tobytes())
                if len(grams) and n:
                    at = np.minimum(np.searchsorted(grams, held), len(grams) - 1)
                    held = held[np.argsort(np.where(grams[at] == held, weights[at], 0), kind="stable")]
                kept.append(held[: n - -(-percent * n // 100) + 1])
            ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n": pa.array(sizes, pa.int64()),
                "d1": np.array(digests[0], np.uint64).view(np.int64), "d2": np.array(digests[1], np.uint64).view(np.int64),
                "blocks": pa.array(blocks, pa.binary()),
                "rarest": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).view(np.int64))),
            })

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n long, d1 long, d2 long, blocks binary, rarest array<long>")


def _entries(rows: DataFrame, sieve: Sieve) -> DataFrame:
    """(id, n, at, gram): a document's rarest n-grams that may be in ``sieve``, with their place in the shared order."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, grams = batch.column("rarest"), batch.column("rarest").flatten().to_numpy()
            sizes = lists.value_lengths().to_numpy()
            passed = sieve.passes(grams)
            row = np.repeat(np.arange(len(sizes)), sizes)[passed]
            at = (np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[passed]
            yield pa.record_batch({"id": batch.column("doc_id").to_numpy()[row], "n": batch.column("n").to_numpy()[row],
                                   "at": at, "gram": grams[passed]})

    return rows.select("doc_id", "n", "rarest").mapInArrow(entries, "id long, n long, at long, gram long")


def _bounded(pairs: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose counts by block allow the overlap that the threshold needs."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(utf8(batch.column(c))[0], np.uint8).reshape(-1, BLOCKS) for c in ("blocks_a", "blocks_b"))
                most = np.minimum(a, b).sum(1, dtype=np.int64)
                need = percent * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
                may = ((100 + percent) * most >= need) | (a == 255).any(1) | (b == 255).any(1)
                yield batch.select(["a", "b"]).filter(pa.array(may))

    def side(c: str) -> DataFrame:
        return blocks.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("blocks").alias(f"blocks_{c}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(bound, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of ``pairs`` (a, b) whose Jaccard similarity reaches the threshold, by exact overlap counts."""
    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b"):
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            sets = list(Words.of(batch.column("text_b"), lower=True).shingle_sets(words))
            change = np.flatnonzero(np.diff(a, prepend=a[0] - 1))
            linked = np.zeros(len(a), bool)
            pivots = Words.of(batch.column("text_a").take(pa.array(change)), lower=True).shingle_sets(words)
            for pivot, start, end in zip(pivots, change, [*change[1:], len(a)], strict=True):
                sizes = np.array([len(s) for s in sets[start:end]])
                values = np.concatenate(sets[start:end])
                shared = pivot[np.minimum(np.searchsorted(pivot, values), len(pivot) - 1)] == values
                overlap = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes) - sizes)
                linked[start:end] = 100 * overlap >= percent * (len(pivot) + sizes - overlap)
            yield pa.record_batch({"a": a[linked], "b": b[linked]})

    wanted = Sieve(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    texts = scratch.keep(docs.where(wanted.column("doc_id")).dropDuplicates(["doc_id"]))
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(product, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns (doc_id, n_shingles, component_id), one row per row of ``docs``.
    ``component_id`` is the smallest doc_id reachable by links, the document's
    own included.  A text of fewer than ``words`` words has its whole sequence
    as its only n-gram.  A null or empty text, or one without words, has none
    and links with nothing.  A row without a doc_id takes the component
    of documents with an equal set, or none.  Columns other than doc_id and text are ignored.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    rows = scratch.keep(_rows(docs, words, percent, _order(docs, words, percent, scratch)))
    full = rows.where("n > 0 and doc_id is not null")
    classes = scratch.keep(full.groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("id")))

    grams = full.select("doc_id", F.explode("rarest").alias("gram"))
    shared = scratch.keep(grams.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                          .where("low < high").select("gram"))
    entries = scratch.keep(_entries(full, Sieve(shared)).join(shared, "gram").join(classes.select("id"), "id", "left_semi"))
    blocks = full.select("doc_id", "n", "blocks").join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    blocks = scratch.keep(blocks.dropDuplicates(["doc_id"]))

    edges, groups = None, classes.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    left = entries.withColumn("group", F.col("id"))
    for turn in range(PIVOT_PASSES + 1):
        if turn:
            left = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
                *entries.columns, F.coalesce("component", "id").alias("group"))
            open_grams = left.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
            entries = scratch.keep(left.join(open_grams.select("gram"), "gram"))
            left, entries = entries, entries.drop("group")
            if left.isEmpty():
                break
        x = left.select("gram", *(F.col(c).alias(f"x_{c}") for c in ("id", "n", "at", "group")))
        if turn < PIVOT_PASSES:
            first = F.struct(F.lit(0) if turn == 0 else F.xxhash64("x_id", F.lit(turn)), "x_id", "x_n", "x_at", "x_group")
            x = x.groupBy("gram").agg(F.min(first).alias("p")).select("gram", "p.x_id", "p.x_n", "p.x_at", "p.x_group")
        may = (F.col("x_group") != F.col("group")) & (F.col("x_id") < F.col("id") if turn == PIVOT_PASSES else F.lit(True))
        may &= 100 * F.least("x_n", "n") >= percent * F.greatest("x_n", "n")
        most = F.least(F.col("x_n") - F.col("x_at"), F.col("n") - F.col("at"))
        may &= (100 + percent) * most >= percent * (F.col("x_n") + F.col("n"))
        pairs = left.join(x, "gram").where(may).select(F.col("x_id").alias("a"), F.col("id").alias("b")).distinct()
        pairs = scratch.keep(_bounded(pairs, blocks, percent))
        if pairs.isEmpty():
            continue
        with released():
            found = scratch.keep(_linked(pairs, docs, words, percent, Scratch(spark, "candidate-texts")))
        edges = found if edges is None else edges.union(found)
        groups = components(edges, scratch)

    in_class = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "n", "d1", "d2", F.coalesce("component", "id").alias("component_id"))
    return rows.join(in_class, ["n", "d1", "d2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
