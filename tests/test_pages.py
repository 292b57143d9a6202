"""The paged-feed fetcher: page addresses, the bearer header, and round trips
over page files, ending at the first empty or missing page."""

from __future__ import annotations

import json

from tripworks.plans.rides import feed_pages
from tripworks.sources.pages import fetch_page, fetch_pages, page_request, page_url


def test_page_url_fills_the_slot_or_sets_the_parameter():
    assert page_url("file:///feed/p_{page}.json", 7) == "file:///feed/p_7.json"
    assert page_url("https://api.example/rides", 3) == "https://api.example/rides?page=3"
    # An existing page parameter is replaced; other parameters stay.
    assert page_url("https://api.example/rides?size=100&page=1", 4, "page") == "https://api.example/rides?size=100&page=4"
    assert page_url("https://api.example/rides?p=9", 2, "p") == "https://api.example/rides?p=2"


def test_bearer_token_goes_in_the_header():
    # Made-up token for the test.
    req = page_request("https://api.example/rides?page=1", token="test-token")
    assert req.get_header("Authorization") == "Bearer test-token"
    assert page_request("https://api.example/rides?page=1").get_header("Authorization") is None


def _write_pages(folder, bodies: dict[int, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for page, body in bodies.items():
        (folder / f"page_{page}.json").write_text(body)
    return f"file://{folder}/page_{{page}}.json"


def _page(n: int) -> str:
    # Made-up ride records for the test.
    return json.dumps([{"vendor_name": f"V{n:02d}", "Tip_Amt": n + 0.5}, {"vendor_name": "VX", "Tip_Amt": None}])


def _kept(df):
    return sorted((r.page, r.body) for r in feed_pages(df).collect())


def test_missing_page_file_reads_as_absent(tmp_path):
    url = _write_pages(tmp_path / "one", {1: "[]"})
    assert fetch_page(page_url(url, 1)) == "[]"
    assert fetch_page(page_url(url, 2)) is None


def test_fetch_stops_at_the_first_empty_page(spark, tmp_path):
    bodies = {n: _page(n) for n in range(1, 6)}
    bodies[6] = " [ ] "
    bodies[7] = _page(7)  # past the end: never part of the feed
    url = _write_pages(tmp_path / "feed", bodies)
    got = fetch_pages(spark, url, str(tmp_path / "out"), first_round=2, pages_per_task=1)
    assert _kept(got) == [(n, bodies[n]) for n in range(1, 6)]
    # Several rounds ran: 2 pages, then 4.
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if p.name.startswith("round=")) == [
        "round=00000", "round=00001"]


def test_fetch_stops_at_a_gap(spark, tmp_path):
    bodies = {1: _page(1), 2: _page(2), 4: _page(4)}
    url = _write_pages(tmp_path / "gap", bodies)
    got = fetch_pages(spark, url, str(tmp_path / "out"), first_round=2)
    assert _kept(got) == [(1, bodies[1]), (2, bodies[2])]


def test_pages_are_numbered_from_one_whatever_the_base(spark, tmp_path):
    bodies = {0: _page(0), 1: _page(1), 2: "[]"}
    url = _write_pages(tmp_path / "zero", bodies)
    got = fetch_pages(spark, url, str(tmp_path / "out"), base_page=0, first_round=8)
    assert _kept(got) == [(1, bodies[0]), (2, bodies[1])]


def test_feed_without_an_end_in_the_first_round_goes_on(spark, tmp_path):
    bodies = {n: _page(n) for n in range(1, 40)}
    url = _write_pages(tmp_path / "long", bodies)
    got = fetch_pages(spark, url, str(tmp_path / "out"), first_round=4, max_round=8)
    assert _kept(got) == [(n, bodies[n]) for n in range(1, 40)]
