"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  ``run`` stores every stage's result and reads it back, so
a lost executor or a stopped run costs no finished stage its work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm.edits import without
from tripworks.llm.jobs import ranks_path
from tripworks.llm.line_templates import drop_recurring_lines
from tripworks.llm.ngram_join import near_duplicates
from tripworks.llm.packing import pack
from tripworks.llm.quality_rules import keep_good
from tripworks.llm.skew import having
from tripworks.llm.storage import Scratch, prepare, released
from tripworks.llm.suffix_dedup import remove_repeats

PASSAGE_BYTES = 200  # nearly every passage of over 50 words is longer, whatever the language


def _with_text(edited: DataFrame, docs: DataFrame) -> DataFrame:
    """Edited documents with the columns of ``docs``; a count of characters follows the new text."""
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return edited.select(*(columns[c].alias(c) for c in docs.columns))


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without text don't."""
    return keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines of recurring templates; a null text stays null."""
    return _with_text(drop_recurring_lines(docs), docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    Rows count one by one, so of several equal rows one stays, whatever their
    doc_id.  A document without a doc_id stays only where none of its group has
    one.  Texts without words are no duplicates of each other.
    """
    scratch = Scratch(prepare(spark), "near-duplicate-stage")
    rows = scratch.keep(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")))
    with released():
        groups = scratch.keep(near_duplicates(rows.select("doc_id", "row.text")).where("n_shingles > 0").select("doc_id", "component_id"))
    ranked = groups.join(rows.select("doc_id", F.col("row.doc_id").alias("own")), "doc_id")
    first = F.min(F.struct(F.col("own").isNull(), "own", "doc_id"))["doc_id"]
    kept = ranked.groupBy("component_id").agg(F.count("*").alias("n"), first.alias("first"))
    repeated = scratch.keep(kept.where("n > 1").select("component_id", "first", "n"))
    gone = having(groups, repeated, "component_id").join(repeated.select(F.col("first").alias("doc_id")), "doc_id", "left_anti")
    return without(rows, scratch.keep(gone.select("doc_id"))).select("row.*")


def suffix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of ``PASSAGE_BYTES`` or more that occur elsewhere; a null text becomes empty."""
    return _with_text(remove_repeats(docs, PASSAGE_BYTES), docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 1,024 tokens, with their token ids; a document without text is one end token."""
    return pack(docs, ranks_path())


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("n-gram Jaccard join", near_duplicate_stage),
    ("suffix-array dedup", suffix_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    scratch = Scratch(prepare(spark), "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        with released():
            docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
