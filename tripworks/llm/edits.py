"""Rewriting documents by findings about them, reading every text once and shuffling only those that change."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.llm.sieve import Sieve
from tripworks.llm.words import slices


def keyed(docs: DataFrame) -> DataFrame:
    """(row, id, mark, text): all columns but the text as one struct, and a key that tells texts with equal or no doc_ids apart."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                       F.xxhash64("text").alias("mark"), "text")


def rewrite(docs: DataFrame, findings: DataFrame, edit: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str) -> DataFrame:
    """Apply ``edit`` to all documents, each with its findings.

    ``docs`` comes from :func:`keyed`.  ``findings`` has id, mark and a column
    ``found``, one row per changed document; the others get null.  ``edit``
    returns the columns that the schema ``added`` names.  They follow ``row``.
    """
    touched = Sieve(findings.select("mark")).column("mark")
    columns = ("row", "text", "found")
    same = docs.where(~touched).withColumn("found", F.lit(None).cast(findings.schema["found"].dataType)).select(*columns)
    changed = docs.where(touched).join(findings, ["id", "mark"], "left").select(*columns)
    added_schema = T.StructType.fromDDL(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = edit(batch)
            yield pa.record_batch({"row": batch.column("row"), **{name: made[name] for name in added_schema.names}})

    return same.union(changed).mapInArrow(run, T.StructType([docs.schema["row"], *added_schema.fields]))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids`` (doc_id); rows without a doc_id stay."""
    named = Sieve(ids).column("doc_id")
    return docs.where(~named).union(docs.where(named).join(ids, "doc_id", "left_anti").select(*docs.columns))
