"""Packing of tokenised documents into training sequences of equal length.

A document is cut into full sequences and a rest.  Rests are cut into smaller
pieces and dealt to windows by multiway number partitioning (Karmarkar-Karp
differencing).  Each piece starts as a partition of its own, with one loaded
window and the others empty.  The two partitions with the largest imbalance
are merged, the fullest windows of one onto the emptiest of the other, until
one is left.  Its windows are almost equally full.  If one of them exceeds the
capacity, the same pieces are dealt to one window more.

A task packs the rests of its own documents in groups of bounded size, so no
row is shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripworks.llm.byte_bpe import read_ranks
from tripworks.llm.pretokens import SPLIT_PATTERN
from tripworks.llm.storage import prepare
from tripworks.llm.words import slices

GROUP_RESTS = 256  # documents whose rests are dealt together
SPECIAL_TOKENS = ("<|endoftext|>",)
PIECES_PER_SEQUENCE = 4  # a rest is cut into pieces of at most this share of a sequence


def difference(lengths: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Deal pieces to ``windows`` windows: each piece's window, and the fullest window's load."""
    n, nobody = len(lengths), len(lengths) * (windows + 1)
    heap = []
    for i, length in enumerate(lengths):
        loads, owners = np.zeros(windows, np.int64), np.full(windows, nobody)
        loads[0], owners[0] = length, i
        heap.append((-length if windows > 1 else 0, i, loads, owners))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, _, loads, owners = heapq.heappop(heap)  # loads run from the fullest to the emptiest window
        _, _, other_loads, other_owners = heapq.heappop(heap)
        total, opposite = loads + other_loads[::-1], other_owners[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        merges.append((owners[order], opposite[order]))
        made = n + len(merges) - 1
        heapq.heappush(heap, (int(total[-1] - total[0]), made, total, n + (len(merges) - 1) * windows + np.arange(windows)))
    _, _, loads, owners = heap[0]
    window = np.zeros(nobody + 1, np.int64)
    window[owners] = np.arange(windows)
    for i in range(len(merges) - 1, -1, -1):  # from the last partition back to the pieces
        own = window[n + i * windows : n + (i + 1) * windows]
        window[merges[i][0]], window[merges[i][1]] = own, own
    return window[:n], int(loads[0])


def deal(lengths: list[int], capacity: int) -> np.ndarray:
    """Each piece's window, with as few windows as differencing fills within ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        found, fullest = difference(lengths, windows)
        if fullest <= capacity:
            return found
        windows += 1


class _Sequences:
    """Collects one task's pieces and numbers its sequences."""

    def __init__(self, size: int, partition: int):
        self.size = size
        self.next = partition << 33
        self.rests: list[list[tuple]] = []
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, full = len(ids) // 4, len(ids) // 4 // self.size * self.size
        for start in range(0, full, self.size):
            self.out.append((doc_id, start, self.size, total, self.next, 0, ids[4 * start : 4 * (start + self.size)]))
            self.next += 1
        step = max(1, self.size // PIECES_PER_SEQUENCE)
        if full < total:
            self.rests.append([(doc_id, i, min(step, total - i), total, ids[4 * i : 4 * min(i + step, total)])
                               for i in range(full, total, step)])
        if len(self.rests) >= 2 * GROUP_RESTS:
            self.deal(GROUP_RESTS)

    def deal(self, count: int) -> None:
        pieces = [p for rest in self.rests[:count] for p in rest]
        del self.rests[:count]
        if not pieces:
            return
        windows = deal([p[2] for p in pieces], self.size)
        filled = np.zeros(windows.max() + 1, np.int64)
        for (doc_id, start, length, total, ids), window in zip(pieces, windows.tolist(), strict=True):
            self.out.append((doc_id, start, length, total, self.next + window, int(filled[window]), ids))
            filled[window] += length
        self.next += len(filled)

    def batch(self) -> pa.RecordBatch:
        names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
        columns = zip(*self.out, strict=True) if self.out else [()] * len(names)
        self.out = []
        return pa.record_batch({name: pa.array(column, pa.binary() if name == "ids" else pa.int64())
                                for name, column in zip(names, columns, strict=True)})


def pack(docs: DataFrame, ranks_path: str, size: int = 1024, end_id: int = 0, special: tuple[str, ...] = SPECIAL_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece: doc_id, start (its document's tokens before it), length,
    doc_tokens, sequence_id, offset (in the sequence, without gaps) and ids
    (little-endian 32-bit).  A text's ``special`` tokens keep their own ids,
    which follow those of the ranks.  Each document is followed by ``end_id``,
    so a null or empty text is one token.  Every token lies in exactly one piece.  Rows
    with equal or missing doc_ids are packed one by one.  Other columns are
    ignored; an empty table gives no rows.
    """
    spark = prepare(docs.sparkSession)
    ranks = {token: i for i, token in enumerate(read_ranks(spark, ranks_path))}
    library = spark.sparkContext.broadcast(tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                                              special_tokens={token: len(ranks) + i for i, token in enumerate(special)}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encode(text: str) -> list[int]:
            if any(token in text for token in special):
                return library.value.encode(text, allowed_special="all")
            return library.value.encode_ordinary(text)

        sequences = _Sequences(size, TaskContext.get().partitionId())
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                sequences.add(doc_id, array("i", [*encode(text or ""), end_id]).tobytes())
            yield sequences.batch()
        sequences.deal(len(sequences.rests))
        yield sequences.batch()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
