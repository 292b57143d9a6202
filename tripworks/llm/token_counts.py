"""Token counts under a unigram tokenizer, without producing the tokens.

A unigram tokenizer splits a word into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton finds all pieces in a word in one pass,
in order of where they end.  Dynamic programming keeps, for each position, the
best score of a split that ends there and its number of pieces.

Ties follow the public unigram tokenizers: of equally good splits, the one
whose last piece is longest wins.  A character that is no piece by itself may be
read as unknown, at ten below the lowest score; unknown characters in a row
count as one piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tripworks.llm.storage import prepare
from tripworks.llm.words import slices

SPACE = "▁"  # stands for a space at the beginning of a piece
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000
CACHED_LENGTH = 64


class PieceCounter(dict):
    """Number of pieces and score of words, found on demand; emptied when full, which costs time only."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        found = self.count(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def count(self, word: str) -> tuple[int, float]:
        """Pieces in the best split of ``word``, and its score."""
        best = [(0.0, 0, False)]  # by position: score, pieces, whether the last one is unknown

        def close(single: bool, found: tuple[float, int, bool] | None) -> None:
            if not single:
                score, pieces, unknown = best[-1]
                if found is None or score + self.unknown > found[0]:
                    found = score + self.unknown, pieces + (not unknown), True
            best.append(found)

        single, found = False, None
        for end, (length, score) in self.pieces.iter(word):  # pieces with the same end: the longest first
            while len(best) <= end:
                close(single, found)
                single, found = False, None
            before = best[end + 1 - length]
            if found is None or before[0] + score > found[0]:
                found = before[0] + score, before[1] + 1, False
            single |= length == 1
        while len(best) <= len(word):
            close(single, found)
            single, found = False, None
        return best[-1][1], best[-1][0]

    def text(self, text: str) -> tuple[int, float]:
        """Pieces in a whole text and the score of their split; a word takes the space before it."""
        if not text:
            return 0, 0.0
        words = text.replace(SPACE, " ").split(" ")
        found = [self[SPACE + word] for word in (words if words[0] else words[1:])]
        return sum(n for n, _ in found), math.fsum(score for _, score in found)


def ranked_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model that lists them by rank, scored by how often a piece of such a rank occurs.

    Frequencies of words and their parts fall with the rank, so a piece's log
    probability is taken as minus the log of its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(piece, -math.log(rank)) for rank, piece in enumerate(pieces, 2)]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Tokens in every whole text: (doc_id, n_tokens, score), one row per row of ``docs``.

    ``vocabulary`` lists pieces and their log probabilities, and is broadcast.
    Null and empty texts have no tokens.  Other columns are ignored.
    """
    if not vocabulary:
        raise ValueError("the vocabulary has no pieces")
    shared = prepare(docs.sparkSession).sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in slices(batches):
            found = [counter.text(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                                   "score": pa.array([score for _, score in found], pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, score double")
