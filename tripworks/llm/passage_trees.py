"""Removal of passages that occur more than once in a corpus, by prefix-partitioned suffix trees.

In a suffix tree over words, each inner node that lies at least ``window`` words
deep is a passage that occurs more than once.  The tree of a whole corpus fits
no machine, but suffixes with different first words never share a node.  So
suffixes are split by a prefix, and each group grows a subtree of its own.
Prefixes are as long as they must be for groups that fit a task: 8 words, then
29 where too many suffixes share these, then the whole window.  The last need
no tree, as the prefix itself is a repeated passage.

A corpus has as many suffixes as words, and only few matter.  Of the 8-word runs
in a window, that with the smallest hash is its anchor.  Equal windows have the
same anchor at the same place.  So suffixes travel together, as the stretch of
text whose windows share an anchor, and only where that anchor's words occur
elsewhere too.  Equal stretches are repeated throughout and are counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.edits import keyed, rewrite
from tripworks.llm.sieve import Sieve
from tripworks.llm.skew import having
from tripworks.llm.storage import Scratch, prepare
from tripworks.llm.words import Words, mix, slices

ANCHOR_WORDS = 8
SPLIT = 4  # longer prefixes that the suffixes of a large group are split by
GROUP_ROWS = 10_000  # stretches of text in a group that one task builds a tree for
TREE_WORDS = 1 << 20  # words of the groups whose trees are built together

_U = np.uint64


class _Stretches:
    """The stretches of several texts whose windows share an anchor: first window, number of windows and anchor, by word."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.words = words = Words.of(batch.column("text"))
        grams, _, at = words.windows(ANCHOR_WORDS)
        span, n = window - ANCHOR_WORDS + 1, len(words.hashes)
        values = np.full(-(-(n + 1) // span) * span + span, np.iinfo(np.uint64).max)
        values[at] = grams >> _U(32) << _U(32) | at.astype(np.uint64)  # equal hashes: the leftmost
        blocks = values.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        start = np.flatnonzero(row[: max(n - window + 1, 0)] == row[window - 1 :])  # windows lie within a text
        anchor = (np.minimum(behind[start], ahead[start + span - 1]) & _U(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row[start], prepend=-1) != 0))
        self.start, self.anchor, self.row = start[first], anchor[first], row[start[first]]
        self.count = np.diff(np.append(first, len(start)))
        gram = np.zeros(n + 1, np.uint64)
        gram[at] = grams
        self.gram = gram[self.anchor].view(np.int64)
        self.id, self.mark = (batch.column(c).to_numpy()[self.row] for c in ("id", "mark"))
        self.at = self.start - words.first[self.row]
        self.place = mix(mix(self.id.view(np.uint64)) + self.mark.view(np.uint64) * _U(3) + self.at.astype(np.uint64)).view(np.int64)


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Every stretch, with hashes of its anchor, its words and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Stretches(batch, window)
            whole = found.words.runs(found.start, found.start + found.count - 1 + window)
            around = mix(whole + (found.anchor - found.start).astype(np.uint64) * _U(5))
            yield pa.record_batch({"id": found.id, "mark": found.mark, "at": found.at, "count": found.count,
                                   "gram": found.gram, "around": around.view(np.int64), "place": found.place})

    return docs.mapInArrow(run, "id long, mark long, at long, count long, gram long, around long, place long")


def _suffixes(docs: DataFrame, window: int, places: Sieve, large: Sieve) -> DataFrame:
    """The words of stretches in ``places``, keyed by the prefix that their suffixes share.

    Where many suffixes share an anchor, the stretch is cut into up to
    ``SPLIT`` parts.  Windows of a part start at most a few words before or
    after each other, so they have most of their words in common, and these
    are the longer prefix.
    """
    span = window - ANCHOR_WORDS + 1
    step = -(-span // SPLIT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _Stretches(batch, window)
            many = large.passes(found.gram)
            wanted = places.passes(found.place)
            parts = []
            for part in range(SPLIT):  # windows with between part * step and (part + 1) * step words before their anchor
                first = np.maximum(found.start, found.anchor - (part + 1) * step + 1)
                last = np.minimum(found.start + found.count - 1, found.anchor - part * step)
                at = np.flatnonzero(wanted & many & (first <= last))
                prefix = found.words.runs(found.anchor[at] - part * step, found.anchor[at] - (part + 1) * step + 1 + window)
                parts.append((at, first[at], last[at], mix(prefix + _U(part + 1)).view(np.int64)))
            at = np.flatnonzero(wanted & ~many)
            parts.append((at, found.start[at], found.start[at] + found.count[at] - 1, found.gram[at]))
            at, first, last, key = map(np.concatenate, zip(*parts, strict=True))
            sizes = last - first + window
            ends = np.concatenate([[0], np.cumsum(sizes)])
            word = np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])
            yield pa.record_batch({
                "key": key, "id": found.id[at], "mark": found.mark[at], "at": found.at[at] + first - found.start[at], "before": found.anchor[at] - first,
                "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.words.hashes[word].view(np.int64)))})

    return docs.mapInArrow(run, "key long, id long, mark long, at long, before long, words array<long>")


def deep_suffixes(words: np.ndarray, starts: np.ndarray, groups: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes lie below a node that is ``window`` words deep and has another suffix below it.

    ``starts`` are their places in ``words``; only suffixes of one of
    ``groups`` share a tree.  The trees are built from the top, word by word
    and all at once.  A suffix alone at its node is a leaf and is left there.
    """
    names, codes = np.unique(words, return_inverse=True)
    alive, node = np.arange(len(starts)), groups
    for depth in range(window):
        _, node, sizes = np.unique(node * len(names) + codes[starts[alive] + depth], return_inverse=True, return_counts=True)
        inner = sizes[node] > 1
        alive, node = alive[inner], node[inner]
    return alive


def _tree_spans(suffixes: DataFrame, window: int) -> DataFrame:
    """Spans of words (id, mark, start, end) that repeated windows cover, from one tree for each key."""
    def spans(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        key, at, before = (rows[c].to_numpy() for c in ("key", "at", "before"))
        words, sizes = rows["words"].combine_chunks(), rows["words"].combine_chunks().value_lengths().to_numpy()
        count = sizes - window + 1
        row = np.repeat(np.arange(len(at)), count)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        group = np.cumsum(np.diff(key, prepend=key[:1]) != 0)[row] * window + before[row] - shift  # equal windows have their anchor at the same place
        deep = np.sort(deep_suffixes(words.flatten().to_numpy(), (np.cumsum(sizes) - sizes)[row] + shift, group, window))
        first = np.flatnonzero((np.diff(deep, prepend=-2) > 1) | (np.diff(row[deep], prepend=-1) != 0))
        last = np.append(first[1:], len(deep))[: len(first)] - 1
        start, end = deep[first], deep[last]
        return pa.record_batch({"id": rows["id"].to_numpy()[row[start]], "mark": rows["mark"].to_numpy()[row[start]],
                                "start": at[row[start]] + shift[start], "end": at[row[start]] + shift[end] + window})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if size > TREE_WORDS:
                key = batch.column("key").to_numpy()
                own = int(np.argmax(key != held[-1].column("key")[-1].as_py())) if key[-1] != held[-1].column("key")[-1].as_py() else len(key)
                held.append(batch.slice(0, own))
                if own == len(key):
                    continue
                yield spans(held)
                held, size, batch = [], 0, batch.slice(own)
            held.append(batch)
            size += len(batch.column("words").flatten())
        if held:
            yield spans(held)

    return suffixes.repartition("key").sortWithinPartitions("key").mapInArrow(run, "id long, mark long, start long, end long")


def _prefix_spans(suffixes: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """The same spans where whole windows are the prefixes: each that two suffixes share is a repeated passage."""
    places = F.sequence(F.lit(0), F.size("words") - window)
    parts = suffixes.select("id", "mark", "at", "words", F.explode(places).alias("shift"))
    prefix = F.slice("words", F.col("shift") + 1, F.lit(window))
    found = parts.select("id", "mark", (F.col("at") + F.col("shift")).alias("start"), F.xxhash64(prefix).alias("a"), F.hash(prefix).alias("b"))
    place = F.struct("id", "mark", "start")
    again = scratch.keep(found.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
                         .where("low < high").select("a", "b", "n"))
    return having(found, again, "a", "b").select("id", "mark", "start", (F.col("start") + window).alias("end"))


def repeated_passages(docs: DataFrame, scratch: Scratch, window: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Spans of words (id, mark, start, end) covered by ``window`` words in a row that also occur elsewhere; spans may overlap."""
    stretches = scratch.keep(_stretches(docs, window))
    shared = scratch.keep(stretches.groupBy("gram").count().where("count > 1").select("gram"))
    alike = scratch.keep(stretches.where(Sieve(shared).column("gram")).groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min("place").alias("place")))
    whole = having(stretches, alike.where("n > 1").select("gram", "around", "n"), "gram", "around").select(
        "id", "mark", F.col("at").alias("start"), (F.col("at") + F.col("count") - 1 + window).alias("end"))

    sizes = scratch.keep(alike.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1"))
    varied = Sieve(sizes.select("gram"))
    places = Sieve(scratch.keep(alike.where(varied.column("gram")).select("place")))
    large = Sieve(sizes.where(F.col("rows") > group_rows).select("gram"))
    suffixes = scratch.keep(_suffixes(docs, window, places, large))
    spans = whole
    too_large = scratch.keep(suffixes.groupBy("key").count().where(F.col("count") > group_rows).select("key"))
    if not too_large.isEmpty():
        among = Sieve(too_large).column("key")
        spans = spans.union(_prefix_spans(suffixes.where(among), window, scratch))
        suffixes = suffixes.where(~among)
    return spans.union(_tree_spans(suffixes, window))


def _cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    words, texts, removed = Words.of(batch.column("text")), [], []
    kept = np.ones(len(words.hashes) + 1, bool)
    for first, found in zip(words.first.tolist(), batch.column("found").to_pylist(), strict=False):
        for span in found or ():
            kept[first + span["start"] : first + span["end"]] = False
    data = words.data.tobytes()
    for i in range(batch.num_rows):
        own = np.arange(words.first[i], words.first[i + 1])
        left = own[kept[own]]
        texts.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
        removed.append(len(own) - len(left))
    return {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed, pa.int64())}


def remove_passages(docs: DataFrame, window: int = 35, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also occur elsewhere in the corpus.

    Returns (row, text, n_words, n_removed), one row per row of ``docs``: all
    its columns but the text as a struct, its remaining words joined by one
    space, its words, and how many of them went.  A match never spans two
    documents, but may overlap itself.  All occurrences go, as judged on the
    input.  Null reads as empty; shorter texts stay.  Equal rows count as
    copies of each other.  ``window`` must be over ``ANCHOR_WORDS`` words.
    """
    scratch = Scratch(prepare(docs.sparkSession), "passage-trees")
    docs = keyed(docs)
    spans = scratch.keep(repeated_passages(docs.select("id", "mark", "text"), scratch, window, group_rows)
                         .groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("found")))
    return rewrite(docs, spans, _cut, "text string, n_words long, n_removed long")
