"""Following a paged ride feed that grows: each run adds only what is new.

Fetched pages are stored first, some at a time, and rides are made from them, so
the stored tables themselves say where to go on.  A run that was stopped is
continued by the next one, which requests no stored page again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.plans.rides import normalize_records, page_records, snake_case
from tripworks.schemas import RIDE_RECORD
from tripworks.sinks.tables import EntryLog, Warehouse
from tripworks.sources.pages import fetch_next_pages

PAGES_PER_STEP = 1000  # pages fetched before they are stored: what a lost task has to fetch again at most


def _last_page(w: Warehouse, name: str) -> int | None:
    return w.table(name).agg(F.max("page")).first()[0] if w.exists(name) else None


def _fetch_new_pages(w: Warehouse, name: str, url: str, base_page: int, step: int, **request) -> None:
    """Store the feed's pages after the last one stored, until an empty or missing page ends it."""
    last = _last_page(w, name)
    while True:
        start = base_page if last is None else last + 1
        w.append(fetch_next_pages(w.spark, url, start, step, **request), name)
        last = _last_page(w, name)
        if last is None or last < start + step - 1:
            return


def follow_feed(w: Warehouse, url: str, name: str = "rides", base_page: int = 1, step: int = PAGES_PER_STEP, **request) -> DataFrame:
    """One run; returns table ``name``: all rides so far, each with its ``page`` and the run that added it, ``load_run``.

    The page that ended the last run is the first to be requested, as it may
    have been filled since.  Columns that are NULL in all rides are left out.
    """
    done = EntryLog(w.spark, f"{w.root}/{w.schema}/_runs/{name}")
    run = len(done.entries()) + 1
    pages = f"{name}_pages"
    _fetch_new_pages(w, pages, url, base_page, step, **request)
    last = _last_page(w, name)
    fresh = w.table(pages) if last is None else w.table(pages).where(F.col("page") > last)
    records = page_records(fresh)
    if not fresh.isEmpty():
        w.append(normalize_records(records, keep=["page"]).withColumn("load_run", F.lit(run)), name)
    done.add(run=run)
    if not w.exists(name):
        return normalize_records(records, drop_empty=False, keep=["page"]).withColumn("load_run", F.lit(run))
    rides = w.table(name)
    return rides.select(*[c for c in map(snake_case, RIDE_RECORD.names) if c in rides.columns], "page", "load_run")
