"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens are entries of the vocabulary themselves.  The first tier finds
those with a minimal perfect hash: one probe, one comparison.  The rest are
merged from single bytes.  Their bytes form a linked list, and a heap holds the
mergeable neighbours, so a pre-token of n bytes takes O(n log n), however long.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tripworks.llm.pretokens import ChunkEncoder
from tripworks.llm.storage import prepare
from tripworks.llm.words import slices


class PerfectHash:
    """Maps each of n fixed keys to its own slot below n, by hash and displace.

    Keys fall into small buckets.  Each bucket stores the displacement that
    sends all its keys to free slots; a bucket with a single key stores its
    slot directly, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.keys = [b""] * len(keys)
        self.values = [0] * len(keys)
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        buckets: list[list[int]] = [[] for _ in range(len(keys) // 3 + 1)]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.shifts = [0] * len(buckets)
        free = np.ones(len(keys), bool)
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) > 1:
                self._place(b, buckets[b], hashes, free)
        slots = iter(np.flatnonzero(free).tolist())
        for b, members in enumerate(buckets):
            if len(members) == 1:
                slot = next(slots)
                self.shifts[b] = -slot - 1
                self.values[slot] = members[0]
        for slot, i in enumerate(self.values):
            self.keys[slot] = keys[i]

    def _place(self, b: int, members: list[int], hashes: list[int], free: np.ndarray) -> None:
        own = np.array([hashes[i] for i in members], np.uint64)
        start = 0
        while True:
            odd = np.arange(2 * start + 1, 2 * start + 513, 2, dtype=np.uint64)
            slots = ((odd[:, None] * own) >> np.uint64(20)) % np.uint64(len(free))
            fits = free[slots].all(1)
            for at in np.flatnonzero(fits):
                if len(set(slots[at].tolist())) == len(members):
                    self.shifts[b] = start + int(at)
                    free[slots[at]] = False
                    for slot, i in zip(slots[at].tolist(), members, strict=True):
                        self.values[slot] = i
                    return
            start += 256

    def find(self, key: bytes) -> int:
        """Position of ``key`` among the keys, or -1."""
        if not self.keys:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else ((h * (2 * shift + 1) & 0xFFFFFFFFFFFFFFFF) >> 20) % len(self.keys)
        return self.values[slot] if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder for a vocabulary given as byte strings in rank order; an id is a rank."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = PerfectHash(vocabulary)
        self.ranks = {token: i for i, token in enumerate(vocabulary)}
        self.chunks = ChunkEncoder(self._encode)

    def _encode(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        found = self.whole.find(piece)
        return array("i", [found] if found >= 0 else self.merge(piece)).tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: the neighbours of lowest rank merge first, the leftmost of equal ones."""
        n, rank_of = len(piece), self.ranks.get
        after = list(range(1, n + 1))  # where the part that begins here ends
        before = list(range(-1, n - 1))
        rank = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)] + [-1]  # of each part with the next one
        heap = [r << 32 | i for i, r in enumerate(rank) if r >= 0]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            start = lowest & 0xFFFFFFFF
            if rank[start] != lowest >> 32:
                continue  # one of the two has merged since
            middle = after[start]
            end = after[start] = after[middle]
            rank[middle] = -1
            if end < n:
                before[end] = start
                rank[start] = r = rank_of(piece[start : after[end]], -1)
                if r >= 0:
                    heappush(heap, r << 32 | start)
            else:
                rank[start] = -1
            near = before[start]
            if near >= 0:
                rank[near] = r = rank_of(piece[near:end], -1)
                if r >= 0:
                    heappush(heap, r << 32 | near)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank per line), in rank order.

    The file is read where the job is submitted and holds a fixed vocabulary.
    """
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), one row per row of ``docs``.

    Null and empty texts have no ids.  Strings that name special tokens are
    ordinary text.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(ByteBpe(read_ranks(spark, ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "ids": shared.value.chunks.column(batch.column("text"))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that ids stand for: (doc_id, ids, bytes).  An unknown id fails the job."""
    spark = prepare(tokens.sparkSession)
    shared = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            pieces = vocabulary.take(ids.flatten())
            ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
            rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            text = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(ends[rows].astype(np.int64)), pieces.buffers()[2] or pa.py_buffer(b"")])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "bytes": text.cast(pa.binary())})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
