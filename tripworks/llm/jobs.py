"""The text operators applied to whole tables: one function per job, ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``embeddings``, ``labels`` and
``conversations``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm import byte_bpe, language_model, quality_rules, token_counts
from tripworks.llm.fill_in_middle import fill_in_middle, restored
from tripworks.llm.line_templates import drop_recurring_lines
from tripworks.llm.neighbours import nearest
from tripworks.llm.ngram_join import near_duplicates
from tripworks.llm.packing import pack
from tripworks.llm.passage_trees import remove_passages
from tripworks.llm.storage import prepare
from tripworks.llm.suffix_dedup import remove_repeats


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """Rank file of the default byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether the quality rules keep it."""
    return quality_rules.measure(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all embeddings."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack(_table(spark, data_dir, "documents"), ranks or ranks_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids, and of the bytes that they decode to."""
    ranks = ranks or ranks_path()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram tokenizer with the pieces of a sentencepiece model."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.ranked_vocabulary(model))


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select("row.doc_id", "n_lines", "n_dropped", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like the corpus."""
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return language_model.score(_table(spark, data_dir, "documents"), good)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all repeated strings of 400 bytes leaves of every document, as sizes and a digest.

    ``n_repeated`` also counts what lies in shorter repeats, from 200 bytes on: passages of a paragraph's length.
    """
    edited = remove_repeats(_table(spark, data_dir, "documents"), length=400, reported=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return edited.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut at line ends and rearranged to train filling in its middle, with digests of the result and of what it reads back as."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select("row.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def repeated_wording_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that also occur elsewhere, with a digest of the other words."""
    return remove_passages(_table(spark, data_dir, "documents"), window=35).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
