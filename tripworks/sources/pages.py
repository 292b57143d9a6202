"""Paged JSON feeds, fetched on the executors.

A paged feed serves numbered pages (``?page=N`` or a ``{page}`` slot in the
URL), each a JSON array of records, and ends at the first empty page; how
many pages there are is not known in advance.  Pages are fetched in rounds:
each round is one Spark job over a window of page numbers, spread over the
executors, and writes the bodies to a round folder of its own under the
output folder.  After a round the driver reads one scalar (did the feed end
inside the window?), never a page body.  The window doubles each round up to
a cap, so a short feed costs one small job and a long one few jobs.

A re-run of a failed fetch overwrites its round folders, and each page
number counts once downstream, so retries add nothing.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("body", T.StringType()),
])


def page_url(url: str, page: int, page_param: str = "page") -> str:
    """The address of one page: fills a ``{page}`` slot, else sets the query parameter."""
    if "{page}" in url:
        return url.replace("{page}", str(page))
    parts = urllib.parse.urlsplit(url)
    query = [(k, v) for k, v in urllib.parse.parse_qsl(parts.query, keep_blank_values=True) if k != page_param]
    query.append((page_param, str(page)))
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def page_request(url: str, token: str | None = None) -> urllib.request.Request:
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    return urllib.request.Request(url, headers=headers)


def fetch_page(url: str, token: str | None = None, timeout: float = 30.0, attempts: int = 3) -> str | None:
    """One page body, or None when the page does not exist (HTTP 404, no such file).

    Other failures are retried with a short back-off, then raised, so the
    task fails and Spark retries it rather than ending the feed early.
    """
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(page_request(url, token), timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            if e.code == 404:
                return None
            if attempt + 1 == attempts:
                raise
        except urllib.error.URLError as e:
            if isinstance(e.reason, FileNotFoundError):
                return None
            if attempt + 1 == attempts:
                raise
        time.sleep(2 ** attempt)
    return None


def _fetcher(url: str, page_param: str, token: str | None, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages, bodies = [], []
            for page in batch["id"].tolist():
                body = fetch_page(page_url(url, page, page_param), token, timeout)
                if body is not None:
                    pages.append(page)
                    bodies.append(body)
            yield pd.DataFrame({"page": pd.Series(pages, dtype="int64"), "body": pd.Series(bodies, dtype=object)})
    return fetch


def _is_empty(body: F.Column) -> F.Column:
    return F.regexp_replace(body, r"\s", "") == "[]"


def fetch_pages(
    spark: SparkSession,
    url: str,
    out: str,
    page_param: str = "page",
    base_page: int = 1,
    token: str | None = None,
    first_round: int = 64,
    max_round: int = 4096,
    pages_per_task: int = 8,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch a paged feed into ``out`` and return its ``(page, body)`` rows.

    Pages are numbered from 1 in the result whatever ``base_page`` the feed
    starts at.  Fetching stops after the round that holds the first empty or
    missing page; pages past it that were fetched in the same round stay in
    the table and are cut off by the feed reader, which ends the feed there.
    """
    out = out.rstrip("/")
    fetch = _fetcher(url, page_param, token, timeout)
    start, size, round_no = base_page, first_round, 0
    while True:
        window = spark.range(start, start + size, numPartitions=max(1, -(-size // pages_per_task)))
        fetched = window.mapInPandas(fetch, PAGE_SCHEMA)
        fetched.write.mode("overwrite").parquet(f"{out}/round={round_no:05d}")
        stored = spark.read.schema(PAGE_SCHEMA).parquet(f"{out}/round={round_no:05d}")
        full = stored.agg(
            (F.count_distinct("page") == size).alias("all_present"),
            F.count_if(_is_empty(F.col("body"))).alias("empty"),
        ).first()
        if not full["all_present"] or full["empty"] > 0:
            break
        start, size, round_no = start + size, min(size * 2, max_round), round_no + 1
    rounds = spark.read.schema(PAGE_SCHEMA).parquet(*[f"{out}/round={r:05d}" for r in range(round_no + 1)])
    return rounds.select((F.col("page") - base_page + 1).alias("page"), "body")


def fetch_next_pages(spark: SparkSession, url: str, start: int, most: int, page_param: str = "page", token: str | None = None,
                     timeout: float = 30.0) -> DataFrame:
    """The pages from ``start`` on that hold records, up to the first empty or missing one, at most ``most`` of them.

    Nothing past that page is requested, so the pages come one after another
    in a single task; the feed's speed sets the pace, and a page at a time is in
    memory.  A page that isn't a JSON array fails the task.  Each evaluation
    fetches anew: write the result once and go on from there.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in batch["id"].tolist():
                for page in range(first, first + most):
                    body = fetch_page(page_url(url, page, page_param), token, timeout)
                    records = [] if body is None else json.loads(body)
                    if not isinstance(records, list):
                        raise ValueError(f"not an array of records: page {page}")
                    if not records:
                        break
                    yield pd.DataFrame({"page": [page], "body": [body]})
    return spark.range(start, start + 1, numPartitions=1).mapInPandas(fetch, PAGE_SCHEMA)
