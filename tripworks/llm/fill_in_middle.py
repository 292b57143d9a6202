"""Fill-in-the-middle examples, cut at unit boundaries that a learned rank index finds.

A unit is a line with its newline.  Where unit number ``k`` of a batch of texts
ends is a rising function of ``k``, which is close to straight over long runs.
So the index holds a few line segments, fitted to all boundaries so that none
lies further than ``MAX_ERROR`` bytes from its segment, and each boundary's
distance from it in one byte or two.  A cut is predicted by its segment and put
right by its distance, which gives the exact boundary.

The prefix ends and the suffix begins at boundaries drawn from a hash of the
document's id, so a document is cut alike in every run and on every machine.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.llm.storage import prepare
from tripworks.llm.words import slices, utf8

MAX_ERROR = 2_000  # bytes between a boundary and its segment
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass
class RankIndex:
    """Rising whole numbers by rank: segments (first rank, value there, slope) and what they miss each number by."""

    firsts: list[int]
    bases: list[int]
    slopes: list[float]
    residuals: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray, error: int = MAX_ERROR) -> RankIndex:
        """Each segment starts at a number and goes on while some slope keeps all numbers within ``error``."""
        firsts, bases, slopes = [], [], []
        residuals = np.zeros(len(values), np.int16 if error < 1 << 15 else np.int64)
        first, size = 0, 64
        while first < len(values):
            steps = np.arange(1, min(size, len(values) - first))
            rise = values[first + 1 : first + 1 + len(steps)] - values[first]
            low = np.maximum.accumulate((rise - error) / steps)
            high = np.minimum.accumulate((rise + error) / steps)
            fits = int(np.argmax(low > high)) if (low > high).any() else len(steps)
            if fits == len(steps) and first + 1 + fits < len(values):
                size *= 2  # the segment may go on beyond what was looked at
                continue
            slope = float(low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0
            run = np.arange(fits + 1)
            residuals[first : first + fits + 1] = values[first : first + fits + 1] - values[first] - np.rint(slope * run).astype(np.int64)
            firsts.append(first)
            bases.append(int(values[first]))
            slopes.append(slope)
            first, size = first + fits + 1, max(64, 2 * fits)
        return cls(firsts, bases, slopes, residuals)

    def __getitem__(self, rank: int) -> int:
        at = bisect_right(self.firsts, rank) - 1
        return self.bases[at] + round(self.slopes[at] * (rank - self.firsts[at])) + int(self.residuals[rank])


def _boundaries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units end, each text's start included, and each text's first place among them."""
    ends = np.flatnonzero(data == 10) + 1
    last = offsets[1:][np.diff(offsets) > 0]
    ends = np.unique(np.concatenate([ends, last]))  # a last line without a newline is a unit as well
    counts = np.diff(np.searchsorted(ends, offsets, "right"))
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    values = np.zeros(first[-1], np.int64)
    values[first[:-1]] = offsets[:-1]
    starts = np.zeros(len(values), bool)
    starts[first[:-1]] = True
    values[~starts] = ends
    return values, first


def _cuts(seed: int, doc_id: int | None, units: int) -> tuple[int, int, int, int]:
    """Units before the middle and before the suffix, and two numbers below 100 that choose the form."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    return *sorted((a % (units + 1), b % (units + 1))), c % 100, d % 100


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    Returns (row, n_units, form, prefix_chars, middle_chars, output), one row
    per row of ``docs``: all its columns but the text as a struct, the text's
    lines, and the rearranged text.  Of ``percent`` in a hundred documents, a
    part of ``suffix_first`` in a hundred gets the form ``spm``, with the
    suffix before the prefix, and the others ``psm``.  The rest are ``plain``,
    as are empty texts and those that hold a marker; these are put out as they
    are, with no sizes.  Null reads as empty.  Rows without a doc_id are
    all cut by the same numbers.
    """
    prepare(docs.sparkSession)
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select(rest.alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            values, first = _boundaries(data, offsets)
            index, text = RankIndex.fit(values), data.tobytes()
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            made = []
            for i, doc_id in enumerate(batch.column("id").to_pylist()):
                start, end, units = int(offsets[i]), int(offsets[i + 1]), int(first[i + 1] - first[i] - 1)
                before, after, chosen, order = _cuts(seed, doc_id, units)
                whole = text[start:end]
                if not whole or chosen >= percent or any(m in whole for m in markers):
                    made.append((units, "plain", None, None, whole))
                    continue
                low, high = index[int(first[i]) + before], index[int(first[i]) + after]
                prefix, middle, suffix = markers[0] + text[start:low], markers[2] + text[low:high], markers[1] + text[high:end]
                form, parts = ("spm", (suffix, prefix, middle)) if order < suffix_first else ("psm", (prefix, suffix, middle))
                made.append((units, form, int(chars[low] - chars[start]), int(chars[high] - chars[low]), b"".join(parts)))
            units, forms, prefixes, middles, outputs = zip(*made, strict=True)
            yield pa.record_batch({
                "row": batch.column("row"), "n_units": pa.array(units, pa.int64()), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(prefixes, pa.int64()), "middle_chars": pa.array(middles, pa.int64()),
                "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *T.StructType.fromDDL(
        "n_units long, form string, prefix_chars long, middle_chars long, output string").fields]))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
