"""Quality rules for documents: counts of words, symbols and repeats, then compression bands.

Ordinary prose compresses to a narrow range of sizes that depends on its
length.  Text that repeats itself compresses far better, and keyboard noise,
encoded data or random strings hardly at all.  Each document is compressed
whole, which shows repeats anywhere in it, and in fixed chunks, which show a
part that the whole would average out.  Both ratios have to lie in the band for
the length that was compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripworks.llm.storage import prepare
from tripworks.llm.words import SPACE, Words, mix, slices

# Bytes from which a band holds, and the smallest and largest compressed share of them.
BANDS = (
    (0, 0.00, 9.00),
    (200, 0.40, 0.90),
    (500, 0.33, 0.80),
    (1_000, 0.30, 0.72),
    (2_000, 0.27, 0.68),
    (5_000, 0.25, 0.66),
    (20_000, 0.20, 0.64),
)
CHUNK_BYTES = 2_000
LEVEL = 3
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHAR = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)  # continuation bytes belong to the character before

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, lowest_chunk_ratio double, highest_chunk_ratio double, base_failed boolean, kept boolean")


def in_band(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether texts of ``size`` bytes may compress to ``ratio`` of their size."""
    starts, low, high = np.array(BANDS).T
    band = np.searchsorted(starts, size, "right") - 1
    return (low[band] <= ratio) & (ratio <= high[band])


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def _repeat_words(words: Words) -> np.ndarray:
    """Words per text that lie in a window of words found more than once in that text."""
    values, first, at = words.windows(REPEAT_WINDOW)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    _, which, counts = np.unique(values ^ mix(text + np.uint64(1)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    again = at[counts[which] > 1]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEAT_WINDOW, -1)
    return _per_text(np.cumsum(covered[:-1]) > 0, words.first)


def _dup_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _ratios(data: bytes, compress) -> tuple[float, list[tuple[int, float]]]:
    """Compressed share of a whole text, and size and share of each of its chunks; a short last chunk joins the one before."""
    if not data:
        return 0.0, []
    whole = len(compress(data)) / len(data)
    cuts = [*range(0, max(1, len(data) - CHUNK_BYTES + 1), CHUNK_BYTES), len(data)]
    if len(cuts) == 2:
        return whole, [(len(data), whole)]
    return whole, [(b - a, len(compress(data[a:b])) / (b - a)) for a, b in zip(cuts, cuts[1:], strict=False)]


def _measures(texts: pa.Array, compress) -> dict[str, np.ndarray | pa.Array]:
    words = Words.of(texts)
    n_words, repeats = np.diff(words.first), _repeat_words(words)
    data, offsets = words.data.tobytes(), words.offsets.tolist()
    found = [_ratios(data[a:b], compress) for a, b in zip(offsets, offsets[1:], strict=False)]
    fits = in_band(np.diff(words.offsets), np.array([whole for whole, _ in found]))
    fits &= [bool(np.all(in_band(*np.array(chunks).T))) if len(chunks) > 1 else True for _, chunks in found]
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": _per_text(_WORD_CHAR[words.data], words.offsets),
        "n_symbols": _per_text(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": pa.array([_dup_lines(t) for t in texts.to_pylist()], pa.int64()),
        "n_repeat_words": repeats,
        "ratio": pa.array([whole for whole, _ in found], pa.float64()),
        "lowest_chunk_ratio": pa.array([min((r for _, r in chunks), default=None) for _, chunks in found], pa.float64()),
        "highest_chunk_ratio": pa.array([max((r for _, r in chunks), default=None) for _, chunks in found], pa.float64()),
        "base_failed": failed, "kept": fits & ~failed,
    }


def _compressor():
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress


def measure(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document, one row per row of ``docs``.

    ``base_failed``: fewer than ten words, or over a fifth of the words lie in
    repeated five-word windows.  ``kept``: the base rules hold, and the whole
    text and all its chunks compress to a share within their bands.  Null and
    empty texts have no words and fail.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _compressor()
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), **_measures(batch.column("text"), compress)})

    prepare(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`measure` keeps, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _compressor()
        for batch in slices(batches):
            yield batch.filter(pa.array(_measures(batch.column("text"), compress)["kept"]))

    prepare(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)
