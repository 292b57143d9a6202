"""Document scores by cross-entropy difference between two matched language models.

One model is fitted to target texts, one to the whole corpus.  Both are word
bigram models over the same vocabulary, smoothed alike, so a document's losses
per token can be subtracted: below zero, it reads more like the target than
like the corpus.  A document is scored by the models of all other documents, so
those of the target gain nothing from having been counted themselves.

The counts are a distributed table that grows with the corpus.  Texts are put
into blocks of bounded size.  A block sends each of its distinct n-grams once
to be counted, in order and cut into ranges, and gets back their summed counts
in the same order, without the n-grams.  Its documents are then scored by its
own part of the table, so no task and no broadcast holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.sieve import Sieve
from tripworks.llm.storage import Scratch, prepare
from tripworks.llm.words import SPACE, SpanHashes, mix, slices, utf8

BLOCK_BYTES = 16 << 20
SMOOTHING = 5.0  # weight of the shorter n-gram's estimate, in counts
PAIRED = 0.5  # largest share of a probability that comes from pairs, so that a context known for other words costs a bit at most
UNSEEN = 2.0**-20  # probability of a word before any text is seen

_U = np.uint64
_EDGE = _U(1)  # stands at the end of a text and before its beginning
_WORD, _MARK, _SIGN = 1, 2, 3  # letters and digits form words; marks and the signs of scripts without spaces stand alone
_KIND = np.full(256, _WORD, np.uint8)
_KIND[:128] = _MARK
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _WORD
_KIND[0xE3:] = _SIGN
_KIND[SPACE] = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' tokens, lower-cased in ASCII and each text's followed by an edge, and how many each text has."""
    data, offsets = utf8(texts)
    follows = (data & 0xC0) == 0x80  # later bytes of a character
    kind = _KIND[data[np.maximum.accumulate(np.where(follows, 0, np.arange(len(data))))]] if len(data) else data
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[0], kind])[:-1]
    begins = (kind > 0) & ~follows & ((kind != _WORD) | (before != _WORD) | edge[:-1])
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(np.concatenate([begins | (kind == 0), [True]]) | edge)
    ends = stops[np.searchsorted(stops, starts, "right")]
    n = np.diff(np.searchsorted(starts, offsets))
    size = n + (n > 0)
    tokens = np.full(size.sum(), _EDGE)
    tokens[np.arange(len(starts)) + np.repeat(np.cumsum(n > 0) - (n > 0), n)] = SpanHashes(data, lower=True).of(starts, ends)
    return tokens, size


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a text's first token follows the edge of the text before it."""
    return mix(np.roll(tokens, 1) * _U(0x9E3779B97F4A7C15) + tokens)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of rows with about ``BLOCK_BYTES`` of text."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in slices(batches):
        size += int(utf8(batch.column("text"))[1][-1])
        yield batch.append_column("block", pa.array(np.full(batch.num_rows, block)))
        if size >= BLOCK_BYTES:
            block, size = block + 1, 0


def _grams(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate([tokens, _pairs(tokens)])


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Each block's rows, which follow each other."""
    block, parts = None, []
    for batch in batches:
        for part in _runs(batch, "block"):
            if parts and part.column("block")[0].as_py() != block:
                yield block, pa.Table.from_batches(parts)
                parts = []
            block = part.column("block")[0].as_py()
            parts.append(part)
    if parts:
        yield block, pa.Table.from_batches(parts)


def _count(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct n-grams in order, cut into ``shares`` ranges, with their counts in all of its texts and in those of the target."""
    def found(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, size = _tokens(part.column("text"))
        target = np.repeat(part.column("target").to_numpy(zero_copy_only=False), size)
        return _grams(tokens), np.tile(target, 2)

    for block, rows in _by_block(batches):
        keys, target = (np.concatenate(x) for x in zip(*map(found, slices(iter(rows.to_batches()))), strict=True))
        grams, n = np.unique(keys, return_counts=True)
        of_target, t = np.unique(keys[target], return_counts=True)
        both = np.zeros((2, len(grams)), np.int64)
        both[0], both[1, np.searchsorted(grams, of_target)] = n, t
        cuts = np.searchsorted(grams, _limits(shares)).tolist()
        ranges = [slice(first, last) for first, last in zip([0, *cuts], [*cuts, len(grams)], strict=True)]
        yield pa.record_batch({"block": [block] * shares, "share": range(shares), "grams": [_packed(np.diff(grams[x], prepend=_U(0))) for x in ranges],
                               "n": [_packed(both[0, x]) for x in ranges], "t": [_packed(both[1, x]) for x in ranges]})


def _limits(shares: int) -> np.ndarray:
    """Where the ranges of n-grams after the first begin."""
    return np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, after that number of bytes; the first bytes of all come before the second ones."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    width = packed[0]
    values = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1).T
    return values.view("<u8").ravel()


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block's n-grams of a range, in their order, the counts summed over all blocks; and how many the block itself has."""
    def sums(rows: list[dict]) -> pa.RecordBatch:
        parts = [np.cumsum(_unpacked(x["grams"]), dtype=np.uint64) for x in rows]
        grams, at = np.unique(np.concatenate(parts), return_inverse=True)
        own = np.split(at, np.cumsum([len(p) for p in parts])[:-1])
        columns = {c: [x[c] for x in rows] for c in ("block", "share")}
        for c in ("n", "t"):
            counts = [_unpacked(x[c]) for x in rows]
            total = np.bincount(at, np.concatenate(counts), len(grams)).astype(np.int64)
            columns |= {c: [_packed(total[x]) for x in own], f"own_{c}": [int(x.sum()) for x in counts]}
        return pa.record_batch(columns)

    rows: list[dict] = []
    for batch in batches:
        for x in batch.to_pylist():
            if rows and rows[0]["share"] != x["share"]:
                yield sums(rows)
                rows = []
            rows.append(x)
    if rows:
        yield sums(rows)


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where ``column`` changes."""
    values = batch.column(column).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
    for first, last in zip(cuts, cuts[1:]):
        if first < last:
            yield batch.slice(first, last - first)


class _Model:
    """A block's part of the table: counts in the target and in all texts, by n-gram."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, t: np.ndarray, total: np.ndarray):
        self.grams, self.counts, self.total = grams, np.stack([t, n]).astype(float), total

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[:, np.searchsorted(self.grams, keys)]

    def losses(self, tokens: np.ndarray, size: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Each text's summed losses in bits under the target's and the corpus' model of all other texts; ``size`` is its number of tokens."""
        row = np.repeat(np.arange(len(size)), size)
        counted = np.stack([target[row], np.ones(len(row), bool)])  # whether a model counted this text

        def own(keys: np.ndarray) -> np.ndarray:
            _, at, n = np.unique(keys + mix(row.astype(np.uint64) + _U(1)), return_inverse=True, return_counts=True)
            return n[at]

        pairs, mine = _pairs(tokens), own(tokens)
        seen = self.of(tokens)
        word = np.maximum(seen - mine * counted, 0)
        context = np.maximum(np.roll(seen, 1, axis=1) - np.roll(mine, 1) * counted, 0)
        pair = np.maximum(self.of(pairs) - own(pairs) * counted, 0)
        others = np.maximum(self.total[:, None] - size[row] * counted, 0)
        shorter = (word + SMOOTHING * UNSEEN) / (others + SMOOTHING)
        loss = -np.log2((PAIRED * pair + (SMOOTHING + (1 - PAIRED) * context) * shorter) / (context + SMOOTHING))
        return np.stack([np.bincount(row, one, len(size)) for one in loss])


def _score(batches: Iterator[pa.RecordBatch], total: list[int]) -> Iterator[pa.RecordBatch]:
    """Score the texts of each block, which follow the counts of its n-grams in all blocks."""
    for _, rows in _by_block(batches):
        is_text = rows["is_text"].to_numpy().astype(bool)
        counts = rows.select(["n", "t"]).filter(pa.array(~is_text))
        texts = [(x.column("doc_id"), x.column("target").to_numpy(zero_copy_only=False).astype(bool), *_tokens(x.column("text")))
                 for x in slices(iter(rows.select(["doc_id", "target", "text"]).filter(pa.array(is_text)).to_batches()))]
        grams = np.unique(np.concatenate([_grams(tokens) for _, _, tokens, _ in texts]))
        model = _Model(grams, *(np.concatenate([_unpacked(x) for x in counts[c].to_pylist()]) for c in ("n", "t")), np.array(total[::-1], float))
        for ids, target, tokens, size in texts:
            of_target, of_corpus = model.losses(tokens, size, target) / np.maximum(size, 1)
            columns = {name: pa.array(values, mask=size == 0)
                       for name, values in (("target_loss", of_target), ("corpus_loss", of_corpus), ("difference", of_target - of_corpus))}
            yield pa.record_batch({"doc_id": ids, "n_tokens": size, **columns})


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Mean losses per token of every document: (doc_id, n_tokens, target_loss, corpus_loss, difference).

    The target is every document whose id is in ``target_ids`` (doc_id).  The
    lower the difference of the losses, the closer a document is to it.  Words
    and marks are tokens, as is every sign of scripts that don't put spaces
    between words, and the end of a text.  A text without tokens, null or empty
    ones included, counts 0 and has null losses.  Repeated rows are scored one
    by one.  Ids that are null, repeated or unknown change nothing.  If the
    target is empty, its model knows no word.  Other columns are ignored.
    """
    scratch = Scratch(prepare(docs.sparkSession), "language-model")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    ids = scratch.keep(target_ids.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct())
    maybe = Sieve(ids).column("doc_id")
    marked = docs.where(maybe).join(ids.withColumn("target", F.lit(True)), "doc_id", "left").select("doc_id", "text", F.col("target").isNotNull().alias("target"))
    marked = marked.union(docs.where(~maybe).withColumn("target", F.lit(False)))
    blocks = scratch.keep(marked.mapInArrow(_blocks, "doc_id long, text string, target boolean, block long"))
    shares = max(1, blocks.select("block").distinct().count())  # as many as blocks, so that neither grows with the corpus
    grams = blocks.select("text", "target", "block").mapInArrow(partial(_count, shares=shares), "block long, share long, grams binary, n binary, t binary")
    counts = scratch.keep(grams.repartition("share").sortWithinPartitions("share")
                          .mapInArrow(_sum, "block long, share long, n binary, own_n long, t binary, own_t long"))
    total = [(x or 0) // 2 for x in counts.agg(F.sum("own_n"), F.sum("own_t")).first()]  # every token is also in one pair
    rows = counts.drop("own_n", "own_t").withColumn("is_text", F.lit(0)).unionByName(blocks.withColumn("is_text", F.lit(1)), allowMissingColumns=True)
    return (rows.repartition("block").sortWithinPartitions("block", "is_text", "share")
            .mapInArrow(partial(_score, total=total), "doc_id long, n_tokens long, target_loss double, corpus_loss double, difference double"))
