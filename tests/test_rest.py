"""The executor-side fetcher with a transport built for the test (the
responses are made up), and pages read from landed files."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakecart.__main__ import main
from lakecart.plans import medallion as m
from lakecart.plans.history import read_history
from lakecart.plans.history_reports import incremental_promotion, snapshot_lineage
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import rest
from lakecart.sources.pages import with_payload
from lakecart.sources.rest import fetch_and_land, listing_requests, pages_from_files, read_landed
from lakecart.sources.tables import TableRef

RESPONSES = {
    "http://api.test/carts?skip=0": (200, '[{"id": 1, "userId": 7, "products": []}]'),
    "http://api.test/carts?skip=20": (503, "<html>busy</html>"),
    "http://api.test/carts?skip=40": (None, None),
    "http://api.test/carts?skip=60": (200, '{"id": 2'),
}


def test_fetch_and_land_once(spark):
    responses = dict(RESPONSES)

    def transport(url, timeout):
        return responses[url]

    d = dt.date(2026, 1, 1)
    reqs = spark.createDataFrame(
        [(i, url.split("api.test")[1], d, url) for i, url in enumerate(RESPONSES)],
        "page_id long, endpoint string, run_date date, url string",
    )
    ref = TableRef(unique_name("landed"), new_work_dir(spark, "landed"), partition_by=("run_date",))
    calls = spark.sparkContext.accumulator(0)

    def counted(url, timeout):
        calls.add(1)
        return transport(url, timeout)

    assert fetch_and_land(spark, reqs, ref, transport=counted, retries=1, wait=0) == {d: 4}
    # One call per page, two for the page without a response and the busy one (one retry).
    assert calls.value == 6
    landed = read_landed(spark, ref)
    reasons = {r.page_id: r.reason for r in with_payload(landed).collect()}
    assert reasons == {0: None, 1: "http_status", 2: "no_response", 3: "malformed_json"}
    assert fetch_and_land(spark, reqs, ref, transport=transport, pages_per_task=4, max_in_flight=4, wait=0) == {d: 4}
    assert landed.count() == 4
    assert {r.page_id: r.reason for r in with_payload(landed).collect()} == reasons


def test_fetched_listing_reaches_gold_and_its_history_is_complete(spark):
    d = dt.date(2026, 1, 1)

    def transport(url, timeout):
        # Made-up answers: the last page is gone, the others hold one cart each.
        skip = int(url.split("skip=")[1])
        return (404, "gone") if skip == 40 else (200, f'[{{"id": {skip}, "userId": 7, "products": [{{"productId": 1, "quantity": 2}}]}}]')

    requests = listing_requests(spark, "http://api.test/carts", d, 41, 20)
    assert sorted(r.endpoint for r in requests.collect()) == [f"/carts?limit=20&skip={n}" for n in (0, 20, 40)]
    lake = m.Lake(root=new_work_dir(spark, "fetched"), database=unique_name("fetched"), publish=True, namespace="lake.shop")
    result = m.fetch_and_run(spark, lake, requests, transport=transport)
    assert result.silver.written == {d: 2} and result.gold.published == {d: 2}
    assert [r.http_status for r in spark.table(lake.quarantine.name).collect()] == [404]
    history = read_history(spark, lake.history)
    assert incremental_promotion(history).count() == 0
    assert [r.ingest_date for r in snapshot_lineage(history).collect()] == [d]
    assert m.latest_snapshot_id(spark, lake, "gold_orders") is not None


def test_command_line_fetches_a_listing_to_its_end(spark, monkeypatch, capsys):
    def get(url, timeout, headers=None):
        # Made-up listing of 7 carts.
        skip = int(url.split("skip=")[1])
        carts = [{"id": i, "userId": 7, "products": [{"productId": 1, "quantity": 2}]} for i in range(skip, min(7, skip + 2))]
        return 200, json.dumps(carts)

    monkeypatch.setattr(rest, "http_get", get)
    name = unique_name("listing")
    root = new_work_dir(spark, "listing")
    assert main(["daily", "--url", "http://api.test/carts", "--page-size", "2", "--root", root, "--database", name, "--run-date", "2026-01-01"]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["silver_rows"] == {"2026-01-01": 7}


def test_pages_from_files(spark):
    folder = new_work_dir(spark, "dumps").replace("file:", "")
    os.makedirs(folder)
    for name, body in [("carts_0.json", '[{"id": 1}]'), ("carts_1.json", '{"carts": [], "total": 0}')]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    pages = pages_from_files(spark, folder, dt.date(2026, 1, 5))
    got = sorted((r.endpoint, r.body, r.run_date, r.http_status) for r in pages.collect())
    assert got == [
        ("carts_0.json", '[{"id": 1}]', dt.date(2026, 1, 5), 200),
        ("carts_1.json", '{"carts": [], "total": 0}', dt.date(2026, 1, 5), 200),
    ]
    assert pages.select("page_id").distinct().count() == 2
    assert with_payload(pages).where(F.col("reason").isNull()).count() == 2
