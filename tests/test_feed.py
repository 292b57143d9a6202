"""Following a growing feed over page files: what each run requests, adds and keeps."""

import json

import pytest

from tests.test_pages import _page, _write_pages
from tripworks.plans.feed import follow_feed
from tripworks.sinks.tables import Warehouse


def _counts(rides):
    return sorted((r.page, r.load_run, r.tip_amt) for r in rides.collect() if r.vendor_name != "VX")


def test_runs_add_only_new_pages(spark, tmp_path):
    url = _write_pages(tmp_path / "feed", {1: _page(1), 2: _page(2), 3: "[]", 4: "never requested"})
    w = Warehouse(spark, str(tmp_path / "tables"), "feed_grows")
    assert _counts(follow_feed(w, url, step=2)) == [(1, 1, 1.5), (2, 1, 2.5)]
    # page 3 has been filled, with a column that was NULL so far; pages 1 and 2 would fail if requested again
    full = json.dumps([{"vendor_name": "V03", "Tip_Amt": 3.5, "Rate_Code": "1"}])  # made up for the test
    _write_pages(tmp_path / "feed", {1: "gone", 2: "gone", 3: full, 4: _page(4)})
    rides = follow_feed(w, url, step=1)
    assert _counts(rides) == [(1, 1, 1.5), (2, 1, 2.5), (3, 2, 3.5), (4, 2, 4.5)]
    assert rides.columns == ["vendor_name", "rate_code", "tip_amt", "page", "load_run"]
    assert _counts(follow_feed(w, url)) == _counts(rides)


def test_a_stopped_run_is_continued(spark, tmp_path):
    url = _write_pages(tmp_path / "feed", {1: _page(1), 2: _page(2), 3: '{"error": "busy"}'})
    w = Warehouse(spark, str(tmp_path / "tables"), "feed_stops")
    with pytest.raises(Exception, match="not an array of records: page 3"):
        follow_feed(w, url, step=1)
    _write_pages(tmp_path / "feed", {1: "gone", 2: "gone", 3: _page(3)})
    assert _counts(follow_feed(w, url, step=1)) == [(1, 1, 1.5), (2, 1, 2.5), (3, 1, 3.5)]


def test_an_empty_feed_gives_no_rides(spark, tmp_path):
    url = _write_pages(tmp_path / "feed", {1: "[]"})
    w = Warehouse(spark, str(tmp_path / "tables"), "feed_empty")
    assert follow_feed(w, url).collect() == []
    _write_pages(tmp_path / "feed", {1: _page(1)})
    assert _counts(follow_feed(w, url)) == [(1, 2, 1.5)]
