"""Jobs as a scheduler calls them, and loads that wait for late pages."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from test_pages_bruteforce import _by_date, _rejected, captured, folder, text  # noqa: F401
from test_tables_and_jobs import D1, D2, D3, PAGES_DDL, capture, lake

from lakecart.plans import jobs, late_pages
from lakecart.plans import layer_runs as lr
from lakecart.plans import medallion as m
from lakecart.plans.history import read_history


def lines_of(records, day):
    """The gold lines of a date's records, in plain Python."""
    out = Counter()
    for rec in records:
        fee, discount = (None if rec.get(k) is None else float(rec[k]) for k in ("shipping_fee", "discount"))
        for e in rec.get("products") or []:
            q = None if e is None else e.get("quantity")
            product = None if e is None else text(e.get("productId"))
            out[(text(rec.get("id")), text(rec.get("userId")), product, q, None if q is None else q * 10.0, fee, discount, text(rec.get("date")), day)] += 1
    return out


def test_late_pages_reload_their_dates(spark, folder, captured):
    pages = [(r.fetched_at.date(), r.run_date, records) for r, _, records in captured]
    numeric, gold = {"shipping_fee", "discount"}, {}
    for day in sorted({p[0] for p in pages}):
        for date in sorted({p[1] for p in pages if p[0] == day}):
            seen = [records for at, d, records in pages if d == date and at <= day and records is not None]
            records = [rec for page in seen for rec in page]
            if not seen or any(isinstance(rec.get(k), str) for rec in records for k in numeric):
                continue
            numeric |= {k for rec in records for k, v in rec.items() if isinstance(v, (int, float)) and k not in ("id", "userId")}
            gold[date] = lines_of(records, date)
    want = sum(gold.values(), Counter())
    assert Counter(tuple(r) for r in lr.run_catch_up_late_pages(spark, folder).collect()) == want


def test_every_date_reports_how_its_jobs_ended(spark, folder, captured):
    rejected, by_date = _rejected(captured), _by_date(captured)
    good = defaultdict(bool)
    for r, reason, _ in captured:
        good[r.run_date] |= reason is None
    want = {}
    for d, ok in good.items():
        done = ok and d not in rejected
        n = lines_of(by_date.get(d, []), d).total() if done else None
        want |= {(d, j): ("done", rows) if done else ("failed" if j == "bronze" else "skipped", None) for j, rows in (("bronze", len(by_date.get(d, []))), ("silver", n), ("gold", n))}
    rows = lr.run_daily_jobs(spark, folder).collect()
    assert {(r.run_date, r.job): (r.status, r.written_rows) for r in rows} == want and len(rows) == len(want)
    ids = {(r.run_date, r.job): r.snapshot_id for r in rows if r.status == "done"}
    own = [i for (_, job), i in ids.items() if job != "gold"]
    assert len(set(own)) == len(own) and all(ids[d, "gold"] == ids[d, "silver"] for d, job in ids if job == "gold")
    assert all(r.snapshot_id is None for r in rows if r.status != "done")


def test_single_jobs_return_ids_of_their_own_loads(spark):
    lk, pages = lake(spark, publish=True), capture(spark)
    with pytest.raises(jobs.JobFailed):
        jobs.silver_job(spark, lk, D2)
    ids = {}
    for d in (D2, D3):
        ids[d] = [jobs.bronze_job(spark, lk, pages, d), jobs.silver_job(spark, lk, d), jobs.gold_job(spark, lk, d)]
    history = {r.snapshot_id: r for r in read_history(spark, lk.history).collect()}
    for d, (bronze, silver, gold) in ids.items():
        assert gold == silver and history[silver].source_snapshot_id == bronze
        assert (history[bronze].table_name, history[silver].table_name) == ("bronze_orders", "silver_orders")
        assert history[bronze].ingest_date == history[silver].ingest_date == d
    # Nothing new to take: the load that took bronze's newest one is named again.
    assert jobs.silver_job(spark, lk, D2) == ids[D2][1] and jobs.gold_job(spark, lk, D2) == ids[D2][1]
    with pytest.raises(jobs.JobFailed, match="discount"):
        jobs.bronze_job(spark, lk, pages, dt.date(2026, 1, 4))
    with pytest.raises(jobs.JobFailed, match="no page"):
        jobs.bronze_job(spark, lk, pages, dt.date(2027, 1, 1))


def test_open_dates_only_and_publishing_off(spark):
    lk, pages = lake(spark), capture(spark)
    first = {(r.run_date, r.job): r for r in jobs.run_jobs(spark, lk, pages, [D1, D2]).collect()}
    assert first[D2, "gold"].written_rows == 0 and first[D2, "gold"].snapshot_id == first[D2, "silver"].snapshot_id
    again = jobs.run_jobs(spark, lk, pages, only_open=True).collect()
    assert {r.run_date for r in again} == {D3, dt.date(2026, 1, 4), dt.date(2026, 1, 5)}
    assert {r.status for r in again if r.run_date == dt.date(2026, 1, 4)} == {"failed", "skipped"}


def test_rejected_and_repeated_arrivals(spark):
    cart = {"id": 1, "userId": 7, "discount": 1.5, "products": [{"productId": 1, "quantity": 4}]}
    page = lambda i, d, day, *carts: (i, "/carts", d, dt.datetime(2026, 1, day, 5), 200, json.dumps(carts))
    rows = [page(1, D1, 1, cart), page(2, D1, 2, cart), page(3, D2, 2, cart), page(4, D2, 3, dict(cart, discount="none"))]
    lk, pages = lake(spark, publish=True), spark.createDataFrame(rows, PAGES_DDL)
    outcome = late_pages.load_arrivals(spark, lk, pages)
    assert [(o.day, o.run_date, o.status, o.columns) for o in outcome] == [
        (D1, D1, "loaded", []), (D2, D1, "loaded", []), (D2, D2, "loaded", []), (D3, D2, "rejected", ["discount"])
    ]
    held = lambda: Counter(r.ingest_date for r in m.read_gold(spark, lk).collect())
    assert held() == {D1: 2, D2: 1}
    # One history row per layer and load: three loads in three layers.
    assert read_history(spark, lk.history).count() == 9
    late_pages.load_arrivals(spark, lk, pages, first=D3, last=D3)
    assert held() == {D1: 2, D2: 1}


def test_a_backlog_takes_as_many_passes_as_its_most_reloaded_date(spark, monkeypatch):
    # Made-up carts: each day brings a new run date and late pages of the one before, day 3 a field
    # that widens the products, and day 4 a text where the earlier loads had numbers.
    days = [dt.date(2026, 1, i) for i in range(1, 6)]
    extra = {2: {"color": "red"}, 3: {"size": 4}}
    rows = []
    for i, d in enumerate(days):
        for late in (0, 1):
            cart = {"id": i, "userId": 7, "discount": "none" if (i, late) == (2, 1) else 1.5, "products": [{"productId": late, "quantity": 1, **extra.get(i, {})}]}
            rows.append((2 * i + late, "/carts", d, dt.datetime(2026, 1, i + 1 + late, 5), 200, json.dumps(cart)))
    pages = spark.createDataFrame(rows, PAGES_DDL)
    passes = []
    load = m.load_bronze
    monkeypatch.setattr(m, "load_bronze", lambda *args, **kw: passes.append(args[3]) or load(*args, **kw))
    together, by_day = lake(spark, publish=True), lake(spark, publish=True)
    outcome = late_pages.load_arrivals(spark, together, pages)
    assert len(passes) == 2
    daily = [o for i in range(1, 7) for o in late_pages.load_arrivals(spark, by_day, pages, dt.date(2026, 1, i), dt.date(2026, 1, i))]
    assert outcome == daily and [o.run_date for o in outcome if o.status == "rejected"] == [days[2]]
    for name in ("bronze_orders", "silver_orders", "gold_orders", "rejected_dates"):
        a, b = (spark.table(lk.ref(name).name) for lk in (together, by_day))
        assert a.dtypes == b.dtypes and Counter(map(str, a.collect())) == Counter(map(str, b.collect()))
    history = [Counter((r.table_name, r.ingest_date, r.added_records) for r in read_history(spark, lk.history).collect()) for lk in (together, by_day)]
    assert history[0] == history[1]
