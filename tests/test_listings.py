"""Listings followed by their Link headers, live and from recorded answers.
The API's answers to the live fetcher are made up for the tests."""

import json
import re
from collections import Counter, defaultdict

import pytest
from test_pages_bruteforce import text
from test_tables_and_jobs import D1, D2, lake

from lakecart.__main__ import main
from lakecart.plans import layer_runs as lr
from lakecart.plans import medallion as m
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import listings
from lakecart.sources.files import read_table

A = "https://api.test/carts"


def page(i, link=None):
    headers = [("Content-Type", "json")] + ([("LINK", link)] if link else [])
    return 200, headers, json.dumps([{"id": i, "userId": 7, "products": []}])


# Page 2 is busy once; page 3 names page 2 again; /gone has a page that stays away.
API = {
    A: [page(1, f'<{A}>; rel="first", <?p=2>; title="more"; rel="prefetch next"')],
    f"{A}?p=2": [(503, [], "busy"), page(2, f'<{A}?p=3>; rel=next, <{A}?p=9>; rel="last"')],
    f"{A}?p=3": [page(3, f'<{A}?p=2>; rel="next"')],
    "https://api.test/gone": [page(4, '<https://api.test/gone?p=2>; rel="next"')],
    "https://api.test/plain": [(200, [], json.dumps([{"id": i, "userId": 7} for i in range(100)]))],
}
REQUESTS = [(1, D1, A), (2, D1, "https://api.test/gone"), (3, D2, "https://api.test/gone"), (2**60, D1, "https://api.test/plain")]


def make_ask():
    asked = Counter()

    def ask(url):
        asked[url] += 1
        given = API.get(url, [])
        return given[min(asked[url], len(given)) - 1] if given else (None, None, None)

    return ask


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "request_id long, run_date date, url string")


def test_live_and_recorded_answers_load_the_same(spark, requests):
    live = lambda r: listings.fetch_listings(r, wait=0, listings_per_task=1, ask=make_ask())
    dates = {d for _, d, _ in REQUESTS}
    rows = [(d, url, k, s, None if h is None else [{"name": a, "value": b.replace("<?p", f"<{A}?p")} for a, b in h], body)
            for d in dates for url, given in API.items() for k, (s, h, body) in enumerate(given, 1)]
    ddl = "run_date date, url string, attempt int, http_status int, headers array<struct<name:string,value:string>>, body string"
    recorded = spark.createDataFrame(rows, ddl)
    for answer in (live, lambda r: listings.replay_listings(r, recorded)):
        lk = lake(spark)
        result = m.load_listings(spark, lk, requests, answer)
        assert result.counts == {D1: 103} and list(result.snapshots) == [D1]
        landed = spark.table(lk.ref("listing_answers").name)
        asked = Counter((r.request_id, r.url.split("test/")[1], r.attempt, r.http_status) for r in landed.collect())
        gone = [((i, "gone", 1, 200), *((i, "gone?p=2", k, None) for k in (1, 2, 3))) for i in (2, 3)]
        assert asked == Counter([(1, "carts", 1, 200), (1, "carts?p=2", 1, 503), (1, "carts?p=2", 2, 200), (1, "carts?p=3", 1, 200), (2**60, "plain", 1, 200), *gone[0], *gone[1]])
        failed = {(r.request_id, r.url, r.reason) for r in listings.incomplete_listings(landed).collect()}
        assert failed == {(i, "https://api.test/gone?p=2", "no_response") for i in (2, 3)}


def test_command_line_gets_one_plain_address(spark, monkeypatch, capsys):
    monkeypatch.setattr(listings, "http_answer", lambda url, timeout, headers: API[url][0] if headers == {"Key": "a=b"} else (403, [], "who?"))
    args = ["daily", "--url", "https://api.test/plain", "--retries", "0", "--root", new_work_dir(spark, "cli"), "--database", unique_name("cli"), "--run-date", str(D1)]
    assert main(args) == 1
    assert main([*args, "--header", "Key=a=b"]) == 0
    loads = json.loads(capsys.readouterr().out.splitlines()[-1])["loads"]
    assert set(loads) == {str(D1)} and loads[str(D1)]["bronze"] != loads[str(D1)]["silver"]


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_recorded_listings_equal_a_plain_crawl(spark, data_root, name):
    folder = f"{data_root}/{name}"
    answers = {(r.run_date, r.url, r.attempt): r for r in read_table(spark, folder, "api_answers").collect()}
    by_date = defaultdict(list)
    for request in read_table(spark, folder, "api_requests").collect():
        url, seen, records = request.url, set(), []
        while url and url not in seen and records is not None:
            seen.add(url)
            for attempt in (1, 2, 3):
                answer = answers.get((request.run_date, url, attempt))
                if answer and answer.http_status not in (None, 429, 503):
                    break
            try:
                body = json.loads(answer.body) if answer and answer.http_status and 200 <= answer.http_status < 300 else None
            except (TypeError, ValueError):
                body = None
            body = [body] if isinstance(body, dict) else body
            if not isinstance(body, list) or not all(isinstance(r, dict) for r in body):
                records = None
                break
            records += body
            links = ", ".join(h.value for h in answer.headers or [] if h.name.lower() == "link")
            found = re.search(r'<([^>]*)>; rel="next"', links)
            url = found[1] if found else None
        if records is not None:
            by_date[request.run_date] += records
    number = lambda v: None if v is None else float(v)
    want = Counter()
    for d, records in by_date.items():
        if not any(isinstance(r.get(k), str) for r in records for k in ("discount", "shipping_fee")):
            for r in records:
                n = None if r.get("products") is None else len(r["products"])
                want[(text(r.get("id")), text(r.get("userId")), r.get("date"), r.get("title"), r.get("body"), n, number(r.get("shipping_fee")), number(r.get("discount")), d)] += 1
    assert Counter(tuple(r) for r in lr.run_ingest_api_listings(spark, folder).collect()) == want
