"""Token ids of whole texts, encoding each distinct piece of text only once per worker.

Byte-level BPE splits a text by a fixed pattern and encodes each match on its
own, so equal matches have equal ids.  Running the pattern over all text costs
more than everything else.  But a match never runs on across a space or line
break that follows a visible character.  Cutting texts there gives chunks,
mostly a space and a word, that can be looked up before the pattern runs; only
new chunks are split, and only new matches encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 1_000_000  # about 200 MB in a worker
CACHED_LENGTH = 64  # longer chunks seldom come again

_LONGER_SPACE = re.compile(r"[^\S\n]\s|\n \Z")  # white space that a match may take together, across a cut
_PRETOKENS = regex.compile(SPLIT_PATTERN)


class _Cache(dict):
    """Ids by chunk, found on demand.  It is emptied when it is full; that costs time, never a result."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, chunk: str) -> bytes:
        ids = self.find(chunk)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


class ChunkEncoder:
    """Ids of texts, as 32-bit bytes; ``encode`` gives those of a single match of the pattern."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.words = _Cache(self._word)  # by word, for a word after a space
        self.others = _Cache(self._chunk)

    def _word(self, word: str) -> bytes:
        return self._chunk(" " + word)

    def _chunk(self, chunk: str) -> bytes:
        first, *rest = _PRETOKENS.findall(chunk) or [""]
        if not rest:
            return self.encode(chunk) if chunk else b""
        return (self.words[first[1:]] if first[0] == " " else self.others[first]) + b"".join(map(self.others.__getitem__, rest))

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        if _LONGER_SPACE.search(text):
            return b"".join(map(self.others.__getitem__, _PRETOKENS.findall(text)))
        found, breaks = [], ""
        for line in text.split("\n"):
            if line:
                first, *rest = line.split(" ")
                found.append(self.others[breaks + first])
                found += map(self.words.__getitem__, rest)
                breaks = ""
            breaks += "\n"
        if len(breaks) > 1:
            found.append(self.others[breaks[1:]])
        return b"".join(found)

    def column(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text of a column; null reads as empty."""
        found = [self.text(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

