"""The paged ride feed: pages -> records -> snake_case rides, and its summaries.

The feed is a numbered sequence of pages, each a JSON array of ride records,
ending at the first page that is absent or empty.  Pages fetched twice are
stored twice, so each page number counts once.  Finding the end is a
distributed computation over page numbers (no page list is gathered on the
driver): the end is the smallest of the empty pages and the first gap.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.operators.aggregates import conditional_share, rounded_total, value_range
from tripworks.schemas import RIDE_RECORD

RIDE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``; snake names stay."""
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"_+", "_", s).lower()


def feed_end(pages: DataFrame, page: str = "page", body: str = "body") -> DataFrame:
    """One row, ``end_page``: the first page that is absent or holds ``[]``."""
    p = pages.select(F.col(page).alias("p"), F.col(body).alias("b"))
    present = p.select("p").distinct()
    empty = p.where(F.regexp_replace(F.col("b"), r"\s", "") == "[]").select(F.col("p").alias("stop"))
    nxt = present.select((F.col("p") + 1).alias("q"))
    gaps = nxt.join(present, nxt["q"] == present["p"], "left_anti").select(F.col("q").alias("stop"))
    first_missing = present.agg(F.count_if(F.col("p") == 1).alias("has_first")).where(
        F.col("has_first") == 0).select(F.lit(1).cast(T.LongType()).alias("stop"))
    stops = empty.select(F.col("stop").cast(T.LongType())).unionByName(gaps.select(F.col("stop").cast(T.LongType()))).unionByName(first_missing)
    return stops.agg(F.min("stop").alias("end_page"))


def feed_pages(pages: DataFrame, page: str = "page", body: str = "body") -> DataFrame:
    """The pages of the feed in front of its end page.

    A page stored more than once counts once, with the body whose text sorts
    first.
    """
    once = pages.groupBy(F.col(page).alias("page")).agg(F.min(F.col(body)).alias("body"))
    end = feed_end(once).scalar()
    return once.where(F.col("page") < end)


def page_records(pages: DataFrame, record_schema: T.StructType = RIDE_RECORD) -> DataFrame:
    """One row per JSON record of each page, identical records kept, tagged with the page.

    A page that isn't a JSON array of objects, such as a truncated one or an
    error message, fails the job; its rides would be lost otherwise.
    """
    body = F.trim(F.regexp_replace("body", r"\s+", " "))
    records = F.from_json(F.col("body"), T.ArrayType(record_schema), {"mode": "FAILFAST"})
    readable = body.startswith("[") & F.coalesce(F.json_array_length("body") >= 0, F.lit(False))
    failed = F.raise_error(F.concat(F.lit("not an array of rides: page "), F.col("page").cast("string")))
    parsed = pages.select("page", F.when(readable, records).otherwise(failed.cast(T.ArrayType(record_schema))).alias("records"))
    return parsed.select("page", F.inline(F.col("records")))


def normalize_records(records: DataFrame, time_format: str = RIDE_TIME_FORMAT, drop_empty: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """snake_case column names, typed times; columns NULL in every record are dropped.

    The all-NULL test is one aggregation pass over the records.  Columns in
    ``keep`` follow unchanged.
    """
    cols = [c for c in records.columns if c != "page"]
    renamed = []
    for c in cols:
        col = F.col(f"`{c}`")
        if isinstance(records.schema[c].dataType, T.StringType) and "DateTime" in c:
            col = F.to_timestamp_ntz(col, F.lit(time_format))
        renamed.append(col.alias(snake_case(c)))
    out = records.select(*renamed, *keep)
    if drop_empty:
        counts = out.agg(*[F.count(F.col(c)).alias(c) for c in out.columns]).first().asDict()
        out = out.select(*[c for c in out.columns if counts[c] > 0 or c in keep])
    return out


def rides_from_pages(pages: DataFrame) -> DataFrame:
    """The feed's rides as a flat table."""
    return normalize_records(page_records(feed_pages(pages)))


def ride_date_range(rides: DataFrame) -> DataFrame:
    return value_range(rides, "trip_pickup_date_time", "start_date", "end_date")


def credit_card_share(rides: DataFrame) -> DataFrame:
    """Percent of all rides whose payment text contains 'credit' in any case."""
    return conditional_share(rides, F.col("payment_type").ilike("%credit%"), "credit_card_pct")


def total_tips(rides: DataFrame) -> DataFrame:
    return rounded_total(rides, "tip_amt", "total_tips")
