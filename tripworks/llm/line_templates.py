"""Removal of boilerplate lines that recur across documents with a few fields changed.

Lines are parsed with a tree of fixed depth, as log lines are.  The first level
is a line's number of words, the next ones its leading words; a word with a
digit counts as a variable field throughout.  What is fixed in a leaf's
templates recurs at its place in the line, and what fills their fields does so
less often.  So each line gives a series of templates, with ever more of its
rarest words left out as fields, as long as most words stay.  All templates of
a leaf are found at once, however many it has.

A template that recurs in many documents is boilerplate, and its lines are
dropped from all of them.  Copies of a document would make each of its lines
recur.  So documents that consist mostly of recurring lines count as one where
these are the same, even if a few words or lines were edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.edits import keyed, rewrite
from tripworks.llm.sieve import Sieve
from tripworks.llm.skew import least_count
from tripworks.llm.storage import Scratch, on_release, prepare, released
from tripworks.llm.words import Words, mix, slices

LEADING_WORDS = 2
MIN_DOCUMENTS = 10  # documents that a template recurs in
MIN_WORDS = 4  # shorter lines recur by nature
MIN_AGREEMENT = 0.6  # share of the words after the leading ones that lines of a template have in common
MIN_AGREEING = 3  # number of these words, or all if there are fewer
COPIED = 0.6  # share of a document's words in recurring lines from which it may be a copy
COPIED_LINE = 0.9  # the same if only one of its lines recurs, which may be a header over a short text
KNOWN_LINES = 1_000_000  # dropped lines that every task knows, 8 MB; only documents with others are shuffled

_U = np.uint64
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


@dataclass
class Lines:
    """Lines with a word, of several texts: their place in the tree, their template with fields left out, and their words."""

    words: Words
    tokens: np.ndarray  # hash of each word, 0 for a field
    first: np.ndarray
    size: np.ndarray
    row: np.ndarray
    leaf: np.ndarray
    template: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        words = Words.of(texts)
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
        tokens = np.where(digits[words.ends] > digits[words.starts], _U(0), words.hashes)
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        line = breaks[words.starts] + row
        first = np.flatnonzero(np.diff(line, prepend=-1))
        size = np.diff(np.append(first, len(line)))
        place = (np.arange(len(line)) - np.repeat(first, size)).astype(np.uint64)
        template = np.add.reduceat(mix(tokens + place * _U(0x9E3779B97F4A7C15)), first) if len(first) else np.zeros(0, np.uint64)
        leaf = mix(size.astype(np.uint64))
        for i in range(LEADING_WORDS):
            leaf = mix(leaf + tokens[first + np.minimum(i, size - 1)])
        return cls(words, tokens, first, size, row[first], leaf.view(np.int64), template.view(np.int64))


def _all_lines(docs: DataFrame) -> DataFrame:
    """The distinct lines of each document, with their share of its words."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Lines.of(batch.column("text"))
            at = np.flatnonzero(found.size >= MIN_WORDS)
            at = at[np.lexsort((found.template[at], found.row[at]))]
            first = np.flatnonzero((np.diff(found.row[at], prepend=-1) != 0) | (np.diff(found.template[at], prepend=0) != 0))
            words = np.add.reduceat(found.size[at], first) if len(first) else np.zeros(0)
            row = found.row[at[first]]
            yield pa.record_batch({"id": batch.column("id").to_numpy()[row], "mark": batch.column("mark").to_numpy()[row],
                                   "leaf": found.leaf[at[first]], "template": found.template[at[first]],
                                   "share": words / np.diff(found.words.first)[row]})

    return docs.select("id", "mark", "text").mapInArrow(lines, "id long, mark long, leaf long, template long, share double")


def _tokens(docs: DataFrame, leaves: Sieve) -> DataFrame:
    """The words of each distinct line in ``leaves``, hashed."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Lines.of(batch.column("text"))
            _, kept = np.unique(found.template, return_index=True)
            kept = kept[(found.size[kept] >= MIN_WORDS) & leaves.passes(found.leaf[kept])]
            ends = np.concatenate([[0], np.cumsum(found.size[kept])])
            at = np.repeat(found.first[kept] - ends[:-1], found.size[kept]) + np.arange(ends[-1])
            yield pa.record_batch({
                "leaf": found.leaf[kept], "template": found.template[kept],
                "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((found.tokens[at] >> _U(32)).astype(np.uint32).view(np.int32)))})

    return docs.select("text").mapInArrow(tokens, "leaf long, template long, tokens array<int>")


def _groups(lines: DataFrame, docs: DataFrame, scratch: Scratch, min_documents: int) -> DataFrame:
    """(leaf, shared, template, n): every template that a distinct line of a busy leaf fits and that may recur, and the line's documents."""
    busy = scratch.keep(lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"))
    leaves = Sieve(busy)
    counts = lines.where(leaves.column("leaf")).groupBy("leaf", "template").agg(F.count("*").alias("n"))
    tokens = _tokens(docs, leaves).groupBy("leaf", "template").agg(F.min("tokens").alias("tokens"))
    distinct = scratch.keep(counts.join(busy, "leaf").join(tokens, ["leaf", "template"]))
    words = distinct.select("leaf", "template", "n", F.posexplode(F.slice("tokens", LEADING_WORDS + 1, F.size("tokens"))).alias("place", "word"))
    words = words.withColumn("key", F.xxhash64("leaf", "place", "word"))
    often = words.groupBy("key").agg(F.sum("n").alias("often")).where(F.col("often") >= min_documents)
    fixed = (words.join(often, "key").groupBy("leaf", "template")
             .agg(F.sort_array(F.collect_list(F.struct("place", "word", "often"))).alias("fixed")))
    rest = F.size("tokens") - LEADING_WORDS
    needed = F.greatest(MIN_AGREEMENT * rest, F.least(rest, F.lit(MIN_AGREEING)))
    levels = (distinct.join(fixed, ["leaf", "template"])
              .select("leaf", "template", "n", "fixed", needed.alias("needed"), F.explode(F.array_distinct("fixed.often")).alias("least"))
              .withColumn("fixed", F.filter("fixed", lambda w: w["often"] >= F.col("least"))).where(F.size("fixed") >= F.col("needed")))
    shared = F.xxhash64(F.transform("fixed", lambda w: F.struct(w["place"], w["word"]))).alias("shared")
    groups = scratch.keep(levels.select("leaf", "template", "n", shared))
    enough = groups.groupBy("leaf", "shared").agg(F.sum("n").alias("most")).where(F.col("most") >= min_documents)
    return groups.join(enough.select("leaf", "shared"), ["leaf", "shared"])


def _recurring(placed: DataFrame, *document: str, min_documents: int) -> DataFrame:
    """(leaf, shared): the templates found in enough documents, which the columns ``document`` tell apart."""
    return (placed.select("leaf", "shared", *document).distinct().groupBy("leaf", "shared").count()
            .where(F.col("count") >= min_documents).select("leaf", "shared"))


def _recurring_lines(lines: DataFrame, docs: DataFrame, scratch: Scratch, min_documents: int) -> DataFrame:
    """(template, n): the distinct lines to drop, and how many documents have them."""
    groups = scratch.keep(_groups(lines, docs, scratch, min_documents))
    placed = scratch.keep(lines.where(Sieve(groups.select("template")).column("template")).join(groups.drop("n"), ["leaf", "template"]))
    found = scratch.keep(placed.join(_recurring(placed, "id", "mark", min_documents=min_documents), ["leaf", "shared"]))
    sources = (found.groupBy("id", "mark", "template").agg(F.first("share").alias("share"), F.min("shared").alias("least"))
               .groupBy("id", "mark").agg(F.sum("share").alias("share"), F.min("least").alias("least"), F.count("*").alias("n"))
               .select("id", "mark", F.when(F.col("share") > F.when(F.col("n") > 1, COPIED).otherwise(COPIED_LINE), F.col("least")).otherwise(F.xxhash64("id", "mark")).alias("source")))
    recurring = _recurring(found.join(sources, ["id", "mark"]), "source", min_documents=min_documents)
    return groups.join(recurring, ["leaf", "shared"]).groupBy("template").agg(F.max("n").alias("n"))


def _edit(batch: pa.RecordBatch, known: Broadcast) -> dict[str, pa.Array]:
    """Drop lines that are in ``known``, a sorted array, or among what was found for their document."""
    lines = Lines.of(batch.column("text"))
    bounds = np.searchsorted(lines.row, np.arange(batch.num_rows + 1))
    at = np.minimum(np.searchsorted(known.value, lines.template), len(known.value) - 1)
    gone = known.value[at] == lines.template if len(known.value) else np.zeros(len(at), bool)
    found = batch.column("found")
    for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)):
        own = slice(bounds[i], bounds[i + 1])
        gone[own] |= np.isin(lines.template[own], found[i].as_py())
    gone &= lines.size >= MIN_WORDS
    dropped = np.bincount(lines.row[gone], minlength=batch.num_rows)
    texts = batch.column("text").to_pylist()
    for i in np.flatnonzero(dropped):
        marks = iter(gone[bounds[i] : bounds[i + 1]].tolist())
        texts[i] = "\n".join(x for x in texts[i].split("\n") if not (x.strip(" \t\v\f\r") and next(marks)))
    return {"text": pa.array(texts, pa.string()), "n_lines": pa.array(np.diff(bounds)), "n_dropped": pa.array(dropped)}


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines whose template recurs in at least ``min_documents`` documents.

    Returns (row, text, n_lines, n_dropped), one row per row of ``docs``: all
    its columns but the text as a struct, the text without those lines, its
    lines with a word, and how many of them went.  Lines of fewer than
    ``MIN_WORDS`` words stay.  Copies of a document count as one, also with
    small edits.  Null and empty texts stay as they are.
    """
    spark = prepare(docs.sparkSession)
    kept, docs = Scratch(spark, "recurring-lines"), keyed(docs)
    with released():
        scratch = Scratch(spark, "line-templates")
        lines = scratch.keep(_all_lines(docs))
        gone = kept.keep(_recurring_lines(lines, docs, scratch, min_documents))
        least = least_count(gone, "n", KNOWN_LINES)
        known = spark.sparkContext.broadcast(np.sort(gone.where(F.col("n") >= least).select("template").toArrow()["template"].to_numpy()))
        rest = lines.join(gone.where(F.col("n") < least), "template")
        found = kept.keep(rest.groupBy("id", "mark").agg(F.collect_set("template").alias("found")))
    on_release(known.destroy)
    return rewrite(docs, found, partial(_edit, known=known), "text string, n_lines long, n_dropped long")
