"""Removal of long byte strings that occur more than once in a corpus.

A suffix array shows repeats as neighbours with a long common prefix, but a
corpus has as many suffixes as bytes.  Two equal strings of ``length`` bytes
also agree on where, within them, the 32 bytes with the smallest hash begin.
So only the suffixes at such anchors are compared, about one in 180, and only
with those whose first 32 bytes are equal.  What precedes an anchor is compared
the same way, backwards.

Suffixes are sorted deep-shallow.  Multikey quicksort compares a few bytes at a
time down to a shallow depth.  Suffixes that still agree there usually go on
agreeing for long, so a blind trie orders them.  It looks only at the bytes
where they are known to differ, and compares each suffix once in full.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.edits import keyed, rewrite
from tripworks.llm.sieve import Sieve
from tripworks.llm.skew import having
from tripworks.llm.storage import Scratch, prepare, released
from tripworks.llm.words import SpanHashes, mix, slices, utf8

ANCHOR_BYTES = 32
ANCHORED_BYTES = 1 << 19  # text searched for anchors at once; each byte takes over a hundred in arrays
STEP = 8  # bytes that multikey quicksort compares at a time
SHALLOW = 64
GROUP_ROWS = 20_000  # anchors with equal first bytes that one task sorts; larger groups are counted window by window


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _trie_order(texts: list[bytes], rows: list[int]) -> list[int]:
    """Order of ``rows`` by text, from a trie whose inner nodes are (depth, {byte there: node}) and leaves lists of rows."""
    root = [rows[0]]
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(text[depth : depth + 1]) or next(iter(children.values()))
        depth = common(text, texts[node[0]])
        if depth == len(text) == len(texts[node[0]]):
            node.append(row)
            continue
        other = texts[node[0]][depth : depth + 1]
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][text[node[0] : node[0] + 1]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth : depth + 1]] = [row]
            continue
        fork = (depth, {other: node, text[depth : depth + 1]: [row]})
        if above is None:
            root = fork
        else:
            above[1][text[above[0] : above[0] + 1]] = fork
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow(texts: list[bytes]) -> list[int]:
    """Positions of ``texts`` in sorted order."""
    order, stack = [], [(list(range(len(texts))), 0)]
    while stack:
        rows, depth = stack.pop()
        if len(rows) < 2:
            order += rows
        elif depth >= SHALLOW:
            order += _trie_order(texts, rows)
        else:
            keys = [texts[row][depth : depth + STEP] for row in rows]
            pivot = keys[len(keys) // 2]
            equal = [row for row, key in zip(rows, keys, strict=True) if key == pivot]
            stack.append(([row for row, key in zip(rows, keys, strict=True) if key > pivot], depth))
            stack.append((equal, depth + STEP if len(pivot) == STEP else SHALLOW))
            stack.append(([row for row, key in zip(rows, keys, strict=True) if key < pivot], depth))
    return order


def repeats(before: list[bytes], after: list[bytes], *lengths: int) -> list[list[tuple[int, int]]]:
    """For each of ``lengths``, how far each anchor's repeated strings of as many bytes or more reach to its left and right.

    ``before`` holds the bytes left of each anchor, nearest first.  Anchors
    are joined in falling order of the prefix that neighbours in suffix order
    share.  Of the group it joins, an anchor's best partner is next to it in
    the order of the left sides, so the smaller group is looked up in the
    larger one and no two anchors are compared needlessly.
    """
    order, back = deep_shallow(after), deep_shallow(before)
    rank = [0] * len(back)
    for place, row in enumerate(back):
        rank[row] = place
    reaches = [[(0, 0)] * len(order) for _ in lengths]
    groups = [[rank[row]] for row in order]
    ends = list(range(len(order)))  # the other end of the group that begins or ends here
    joins = sorted(((common(after[a], after[b]), i) for i, (a, b) in enumerate(zip(order, order[1:], strict=False))), reverse=True)
    for right, i in joins:
        first, last = ends[i], ends[i + 1]
        large, small = groups[first], groups[i + 1]
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            at = bisect(large, x)
            for y in large[max(at - 1, 0) : at + 1]:
                a, b = back[x], back[y]
                left = common(before[a], before[b])
                for length, reach in zip(lengths, reaches, strict=True):
                    if left + right >= length:
                        reach[a] = max(reach[a][0], left), max(reach[a][1], right)
                        reach[b] = max(reach[b][0], left), max(reach[b][1], right)
        for x in small:
            insort(large, x)
        groups[first] = large
        ends[first], ends[last] = last, first
    return reaches


def _anchors(docs: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Every anchor of every text, with hashes of its first bytes and of all bytes around it.

    Each string of ``shortest`` bytes has an anchor.  The bytes around it hold
    every string of up to ``longest`` bytes that begins with such a string.
    """
    span, length = shortest - ANCHOR_BYTES + 1, shortest

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=ANCHORED_BYTES):
            data, offsets = utf8(batch.column("text"))
            if len(data) < length:
                continue
            hashes, starts = SpanHashes(data), np.arange(len(data) - ANCHOR_BYTES + 1, dtype=np.uint64)
            values = hashes.of(starts.astype(np.int64), starts.astype(np.int64) + ANCHOR_BYTES)
            padded = np.full(-(-len(values) // span) * span, np.iinfo(np.uint64).max)
            padded[: len(values)] = values >> np.uint64(32) << np.uint64(32) | starts  # equal hashes: the leftmost
            padded = padded.reshape(-1, span)
            ahead = np.minimum.accumulate(padded, axis=1).ravel()
            behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(behind[: len(data) - length + 1], ahead[span - 1 : len(data) - ANCHOR_BYTES + 1])
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            at = np.unique(least[row[: len(data) - length + 1] == row[length - 1 :]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            row = row[at]
            low, high = np.maximum(offsets[row], at - span + 1), np.minimum(offsets[row + 1], at + longest)
            around = mix(hashes.of(low, at) * np.uint64(3) + hashes.of(at, high))
            yield pa.record_batch({
                "id": batch.column("id").to_numpy()[row], "mark": batch.column("mark").to_numpy()[row],
                "at": at - offsets[row], "left": at - low, "right": high - at,
                "gram": values[at].view(np.int64), "around": around.view(np.int64)})

    return docs.mapInArrow(anchors, "id long, mark long, at long, left long, right long, gram long, around long")


def _sorted_repeats(contexts: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Repeated spans around anchors, from the suffix order of each group of anchors."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []

        def close() -> list[tuple]:
            before = [x["bytes"][: x["left"]][::-1] for x in group]
            after = [x["bytes"][x["left"] :] for x in group]
            return [(x["id"], x["mark"], x["at"] - left, x["at"] + right, length)
                    for length, reach in zip(lengths, repeats(before, after, *lengths), strict=True)
                    for x, (left, right) in zip(group, reach, strict=True) if right]

        for batch in batches:
            out = []
            for x in batch.to_pylist():
                if group and group[0]["gram"] != x["gram"]:
                    out += close()
                    group.clear()
                group.append(x)
            yield _spans(out)
        yield _spans(close())

    return (contexts.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(spans, "id long, mark long, start long, end long, length long"))


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "mark", "start", "end", "length"])


def _counted_repeats(contexts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """The same spans for groups of any size: every string of ``length`` bytes around an anchor is counted by its hash."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", ANCHORED_BYTES // 16):
            data, offsets = utf8(batch.column("bytes"))
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            row = np.repeat(np.arange(batch.num_rows), counts)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = offsets[row] + shift
            first = (batch.column("at").to_numpy() - batch.column("left").to_numpy())[row] + shift
            yield pa.record_batch({
                "id": batch.column("id").to_numpy()[row], "mark": batch.column("mark").to_numpy()[row],
                "gram": batch.column("gram").to_numpy()[row], "start": first,
                "window": SpanHashes(data).of(start, start + length).view(np.int64)})

    found = contexts.mapInArrow(windows, "id long, mark long, gram long, start long, window long")
    place = F.struct("id", "mark", "start")  # a string with two anchors of the same first bytes is found twice
    again = scratch.keep(found.groupBy("gram", "window").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
                         .where("low < high").select("gram", "window", "n"))
    return having(found, again, "gram", "window").select(
        "id", "mark", "start", (F.col("start") + length).alias("end"), F.lit(length).cast("long").alias("length"))


def repeated_spans(docs: DataFrame, scratch: Scratch, lengths: tuple[int, ...], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Byte spans (id, mark, start, end, length) that strings of ``length`` bytes found elsewhere cover.

    ``length`` is one of ``lengths``.  Spans may overlap, and those of the
    greatest length need not be given for the others as well.
    """
    shortest, longest = min(lengths), max(lengths)
    anchors = scratch.keep(_anchors(docs, shortest, longest))
    shared = scratch.keep(anchors.groupBy("gram").count().where("count > 1").select("gram"))
    anchors = scratch.keep(anchors.where(Sieve(shared).column("gram")))
    alike = scratch.keep(anchors.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "mark", "at", "left", "right")).alias("one")))
    size = F.when(F.col("left") + F.col("right") >= longest, longest).otherwise(shortest).cast("long")
    whole = having(anchors, alike.where("n > 1").select("gram", "around", "n"), "gram", "around").select(
        "id", "mark", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"), size.alias("length"))

    sizes = alike.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    asked = scratch.keep(alike.join(sizes, "gram").select("gram", "rows", "one.*"))
    texts = docs.where(Sieve(asked.select("mark")).column("mark"))
    part = F.substring(F.col("text").cast("binary"), (F.col("at") - F.col("left") + 1).cast("int"), (F.col("left") + F.col("right")).cast("int"))
    contexts = scratch.keep(asked.join(texts, ["id", "mark"]).select("gram", "rows", "id", "mark", "at", "left", part.alias("bytes")))
    spans = whole.union(_sorted_repeats(contexts.where(F.col("rows") <= group_rows), lengths))
    large = contexts.where(F.col("rows") > group_rows)
    if large.isEmpty():
        return spans
    return reduce(DataFrame.union, (_counted_repeats(large, length, scratch) for length in lengths), spans)


def _covered(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans joined where they touch or overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _cut(batch: pa.RecordBatch, length: int) -> dict[str, pa.Array]:
    texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
    kept, removed, readable, repeated = [], [], [], []
    for text, found in zip(texts, batch.column("found").to_pylist(), strict=True):
        merged = _covered([(s["start"], s["end"]) for s in found or () if s["length"] >= length])
        starts = [0, *(end for _, end in merged)]
        parts = [text[a:b] for a, b in zip(starts, [*(start for start, _ in merged), len(text)], strict=True)]
        kept.append(b"".join(parts))
        readable.append("".join(part.decode(errors="ignore") for part in parts))
        removed.append([{"start": a, "end": b} for a, b in merged])
        repeated.append(sum(b - a for a, b in _covered([(s["start"], s["end"]) for s in found or ()])))
    return {"n_bytes": pa.array(map(len, texts), pa.int64()), "kept": pa.array(kept, pa.binary()), "text": pa.array(readable, pa.string()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "n_repeated": pa.array(repeated, pa.int64())}


def remove_repeats(docs: DataFrame, length: int = 400, reported: int | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; a match never spans two documents, but may overlap
    itself.  All occurrences go, as judged on the input.  Returns (row,
    n_bytes, kept, text, removed, n_repeated), one row per row of ``docs``: all
    its columns but the text as a struct, the text's size, its remaining bytes,
    the same as text without characters cut in two, and the spans taken out,
    which neither touch nor overlap.  ``n_repeated`` counts the bytes in repeats
    of ``reported`` bytes or more, which may be shorter than what is removed.
    Null reads as empty.  Equal rows count as copies of each other.
    """
    spark = prepare(docs.sparkSession)
    kept, docs = Scratch(spark, "repeated-spans"), keyed(docs)
    lengths = tuple({length, min(reported or length, length)})
    with released():
        spans = kept.keep(repeated_spans(docs.select("id", "mark", "text"), Scratch(spark, "suffix-dedup"), lengths, group_rows)
                          .groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end", "length")).alias("found")))
    return rewrite(docs, spans, partial(_cut, length=length),
                   "n_bytes long, kept binary, text string, removed array<struct<start:long,end:long>>, n_repeated long")
