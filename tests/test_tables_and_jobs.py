"""Table modes and the bronze -> silver -> gold jobs on small page
captures built here (the payloads are made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.plans import medallion as m
from lakecart.plans.history import read_history
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import tables

PAGES_DDL = "page_id long, endpoint string, run_date date, fetched_at timestamp, http_status int, body string"
D1, D2, D3, D4, D5 = (dt.date(2026, 1, i) for i in range(1, 6))


def lake(spark, **kw):
    return m.Lake(root=new_work_dir(spark, "test"), database=unique_name("test"), **kw)


def capture(spark):
    """Five run dates following the load sequence of a growing feed."""
    posts = [{"userId": 7, "id": 1, "title": "first", "body": "line one\nline two"}, {"userId": 7, "id": 2, "title": "second"}]
    cart = {"id": 1, "userId": 7, "date": "2026-01-01T09:30:00Z", "shipping_fee": 4.5, "discount": 0.25,
            "products": [{"productId": 1, "quantity": 4}, {"productId": 2, "quantity": 1}]}
    colored = dict(cart, products=[{"productId": 1, "quantity": 4, "color": "red"}, None])
    retyped = dict(cart, discount="none")
    rows = [
        (1, "/posts?skip=0", D1, dt.datetime(2026, 1, 1, 1), 200, json.dumps(posts)),
        (2, "/carts?skip=0", D2, dt.datetime(2026, 1, 2, 1), 200, json.dumps([cart])),
        (3, "/carts?skip=0", D2, dt.datetime(2026, 1, 2, 2), 200, json.dumps([cart])),
        (4, "/carts?skip=20", D2, dt.datetime(2026, 1, 2, 3), 500, "<html>oops</html>"),
        (5, "/carts?skip=0", D3, dt.datetime(2026, 1, 3, 1), 200, json.dumps([colored])),
        (6, "/carts?skip=0", D4, dt.datetime(2026, 1, 4, 1), 200, json.dumps([retyped])),
        (7, "/carts?skip=20", D4, dt.datetime(2026, 1, 4, 2), 200, json.dumps([cart])),
        (8, "/carts?skip=0", D5, dt.datetime(2026, 1, 6, 1), 200, json.dumps({"carts": [cart], "total": 1})),
    ]
    return spark.createDataFrame(rows, PAGES_DDL)


def counts(df, col="ingest_date"):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_replace_dates_touches_only_its_dates(spark):
    ref = tables.TableRef(unique_name("t"), new_work_dir(spark, "t"))
    tables.create_if_missing(spark, ref, [("v", T.LongType()), ("ingest_date", T.DateType())])
    df = spark.createDataFrame([(i, [D1, D2, D3][i % 3]) for i in range(9)], "v long, ingest_date date")
    tables.replace_dates(spark, ref, df, [D1, D2, D3])
    tables.replace_dates(spark, ref, df, [D1, D2, D3])
    assert counts(spark.table(ref.name)) == {D1: 3, D2: 3, D3: 3}
    tables.replace_dates(spark, ref, df.where("v = 1"), [D2])
    assert counts(spark.table(ref.name)) == {D1: 3, D2: 1, D3: 3}
    tables.replace_dates(spark, ref, df.limit(0), [D3])
    assert counts(spark.table(ref.name)) == {D1: 3, D2: 1}
    tables.append(spark, ref, df)
    assert counts(spark.table(ref.name)) == {D1: 6, D2: 4, D3: 3}
    assert not tables.create_if_missing(spark, ref, [("v", T.LongType()), ("ingest_date", T.DateType())])
    assert spark.table(ref.name).count() == 13


def test_batch_with_unknown_column_fails(spark):
    ref = tables.TableRef(unique_name("t"), new_work_dir(spark, "t"))
    tables.create_if_missing(spark, ref, [("v", T.LongType()), ("ingest_date", T.DateType())])
    bad = spark.createDataFrame([(1, "x", D1)], "v long, extra string, ingest_date date")
    with pytest.raises(ValueError):
        tables.append(spark, ref, bad)


def test_load_sequence_evolves_and_rejects(spark):
    lk = lake(spark, publish=True)
    res = m.run_dates(spark, lk, capture(spark))
    assert res.bronze.accepted == [D1, D2, D3, D5]
    assert res.bronze.rejected == {D4: ["discount"]}
    bronze = spark.table(lk.bronze.name)
    assert {"date", "products", "shipping_fee", "discount", "carts", "total"} <= set(bronze.columns)
    assert counts(bronze) == {D1: 2, D2: 2, D3: 1, D5: 1}
    el = bronze.where(F.col("ingest_date") == D2).select(F.explode("products").alias("e")).select("e.color")
    assert [r[0] for r in el.collect()] == [None] * 4
    posts = bronze.where(F.col("ingest_date") == D1).orderBy("id").collect()
    assert [(p.id, p.userId, p.body) for p in posts] == [("1", "7", "line one\nline two"), ("2", "7", None)]
    gold = m.read_gold(spark, lk)
    assert counts(gold) == {D2: 4, D3: 2}
    assert sorted(r.total_amount for r in gold.where(F.col("ingest_date") == D2).collect()) == [10.0, 10.0, 40.0, 40.0]
    q = spark.table(lk.quarantine.name).collect()
    assert [(r.page_id, r.reason) for r in q] == [(4, "http_status")]
    rej = [tuple(r) for r in spark.table(lk.rejections.name).collect()]
    assert rej == [("discount", "double", "string", D4)]


def test_rerun_and_resume_give_same_gold(spark):
    pages = capture(spark)
    once = lake(spark, publish=True)
    m.backfill(spark, once, pages, chunk_days=2)
    expected = sorted(map(tuple, m.read_gold(spark, once).collect()), key=str)

    again = lake(spark, publish=True)
    m.backfill(spark, again, pages, chunk_days=2)
    m.run_dates(spark, again, pages, [D3])
    m.backfill(spark, again, pages, chunk_days=2)
    assert sorted(map(tuple, m.read_gold(spark, again).collect()), key=str) == expected

    stopped = lake(spark, publish=True)

    class Stop(Exception):
        pass

    def stop(step, dates):
        if step == "bronze_write" and D3 in dates:
            raise Stop()

    with pytest.raises(Stop):
        m.backfill(spark, stopped, pages, chunk_days=2, on_step=stop)
    m.backfill(spark, stopped, pages, chunk_days=2, resume=True)
    assert sorted(map(tuple, m.read_gold(spark, stopped).collect()), key=str) == expected
    hist = read_history(spark, stopped.history)
    per = hist.groupBy("table_name", "ingest_date").count().collect()
    assert all(r["count"] == 1 for r in per)


def test_publish_off_writes_nothing_and_republish_replaces(spark):
    pages = capture(spark)
    off = lake(spark, publish=False)
    res = m.run_dates(spark, off, pages)
    assert res.gold.published == {} and res.gold.silver_snapshot is not None
    assert m.read_gold(spark, off).count() == 0

    on = lake(spark, publish=True)
    m.run_dates(spark, on, pages)
    before = m.read_gold(spark, on).count()
    m.publish_gold(spark, on, force=[D2])
    assert m.read_gold(spark, on).count() == before


def test_append_only_target_refuses_republish(spark):
    pages = capture(spark)
    target = m.GoldTarget(fmt="parquet", options={"path": new_work_dir(spark, "warehouse")})
    lk = lake(spark, publish=True, gold=target)
    m.run_dates(spark, lk, pages)
    first = spark.read.parquet(target.options["path"]).count()
    res = m.publish_gold(spark, lk, force=[D2])
    assert res.refused == [D2]
    assert spark.read.parquet(target.options["path"]).count() == first


def test_backfill_equals_daily_runs(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())[:6]
    some = pages.where(F.col("run_date").isin(dates))
    daily = lake(spark, publish=True)
    union = []
    for d in dates:
        m.run_dates(spark, daily, some, [d])
        union += [tuple(r) for r in m.read_gold(spark, daily, [d]).collect()]
    back = lake(spark, publish=True)
    m.backfill(spark, back, some, chunk_days=4)
    assert sorted(union, key=str) == sorted(map(tuple, m.read_gold(spark, back).collect()), key=str)


def test_command_line_daily_run(spark, sf001, capsys):
    from lakecart.__main__ import main

    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    first = pages.agg(F.min("run_date")).first()[0]
    root = new_work_dir(spark, "cli")
    assert main(["daily", "--pages", f"{sf001}/api_pages.parquet", "--root", root,
                 "--database", unique_name("cli"), "--run-date", first.isoformat(), "--publish"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["accepted"] == [first.isoformat()] and out["gold_rows"]


def test_lake_survives_a_lost_catalog(spark):
    pages = capture(spark)
    lk = lake(spark, publish=True)
    m.backfill(spark, lk, pages, last=D3)
    before = sorted(map(tuple, m.read_gold(spark, lk).collect()), key=str)
    # A new session with an empty catalog: only the files remain.
    for ref in (lk.bronze, lk.silver, lk.ref("gold_orders"), lk.quarantine, lk.history):
        spark.sql(f"DROP TABLE IF EXISTS {ref.name}")
    m.backfill(spark, lk, pages, resume=True)
    after = m.read_gold(spark, lk)
    assert sorted(map(tuple, after.where(F.col("ingest_date") <= D3).collect()), key=str) == before
    assert counts(after) == {D2: 4, D3: 2}
    assert {"shipping_fee", "discount", "products"} <= set(spark.table(lk.bronze.name).columns)
    hist = read_history(spark, lk.history)
    assert all(r["count"] == 1 for r in hist.groupBy("table_name", "ingest_date").count().collect())


def test_colliding_names_reject_only_their_date(spark):
    rows = [
        (1, "/carts", D1, dt.datetime(2026, 1, 1, 1), 200, json.dumps([{"id": 1, "a": {"b": 2}}])),
        (2, "/carts", D2, dt.datetime(2026, 1, 2, 1), 200, json.dumps([{"id": 2, "a.b": 1, "a": {"b": 2}}])),
        (3, "/carts", D3, dt.datetime(2026, 1, 3, 1), 200, json.dumps([{"id": 3, "a": {"b": 4}}])),
    ]
    lk = lake(spark)
    res = m.load_bronze(spark, lk, spark.createDataFrame(rows, PAGES_DDL), [D1, D2, D3])
    assert res.accepted == [D1, D3] and res.rejected == {D2: ["a.b"]}
    got = sorted((r.id, r["a.b"]) for r in spark.table(lk.bronze.name).collect())
    assert got == [("1", 2), ("3", 4)]


def test_plan_chunks_bounds_pages_and_days():
    counts = {dt.date(2026, 1, i): n for i, n in zip(range(1, 8), [5, 5, 20, 1, 1, 1, 1])}
    assert m.plan_chunks(counts, 10) == [
        [dt.date(2026, 1, 1), dt.date(2026, 1, 2)],
        [dt.date(2026, 1, 3)],
        [dt.date(2026, 1, i) for i in range(4, 8)],
    ]
    assert m.plan_chunks({}, 10) == []
    assert m.plan_chunks({dt.date(2026, 1, 1): 50}, 10) == [[dt.date(2026, 1, 1)]]
    assert m.plan_chunks(counts, 100, max_days=3) == [
        [dt.date(2026, 1, i) for i in range(1, 4)],
        [dt.date(2026, 1, i) for i in range(4, 7)],
        [dt.date(2026, 1, 7)],
    ]


def test_layer_reconciliation_flags_stale_and_lost_lines(spark):
    from lakecart.plans.reconciliation import layer_reconciliation

    pages = capture(spark)
    lk = lake(spark, publish=True)
    m.run_dates(spark, lk, pages)
    rows = {r.ingest_date: r for r in layer_reconciliation(spark, lk).collect()}
    assert set(rows) == {D1, D2, D3, D5}
    assert all(r.balanced and r.silver_current and r.gold_current for r in rows.values())
    assert (rows[D2].bronze_elements, rows[D2].silver_lines, rows[D2].gold_lines) == (4, 4, 4)
    # Reload bronze for one date without promoting: silver is now stale.
    m.load_bronze(spark, lk, pages, [D3])
    rows = {r.ingest_date: r for r in layer_reconciliation(spark, lk).collect()}
    assert not rows[D3].silver_current and rows[D2].silver_current


def test_command_line_backfill_resumes(spark, sf001, capsys):
    from lakecart.__main__ import main

    pages = f"{sf001}/api_pages.parquet"
    first = spark.read.parquet(pages).agg(F.min("run_date")).first()[0]
    last = first + dt.timedelta(days=2)
    root, db = new_work_dir(spark, "cli"), unique_name("cli")
    args = ["backfill", "--pages", pages, "--root", root, "--database", db,
            "--first", first.isoformat(), "--last", last.isoformat(), "--publish"]
    assert main(args) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["accepted"] == [(first + dt.timedelta(days=i)).isoformat() for i in range(3)]
    assert main(args + ["--resume"]) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["accepted"] == [] and again["gold_rows"] == {}


def test_command_line_publishes_through_a_connector(spark, capsys):
    from lakecart.__main__ import main

    pages, warehouse = new_work_dir(spark, "pages"), new_work_dir(spark, "warehouse")
    capture(spark).write.parquet(pages)
    args = ["daily", "--pages", pages, "--root", new_work_dir(spark, "cli"), "--database", unique_name("cli"), "--run-date", str(D2),
            "--publish", "--gold-format", "json", "--gold-option", f"path={warehouse}"]
    assert main(args) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert spark.read.json(warehouse).count() == summary["gold_rows"][str(D2)] > 0
    assert len(set(summary["snapshots"].values())) == 3 and None not in summary["snapshots"].values()


def test_many_partitions_are_emptied_without_a_statement_for_each(spark, monkeypatch):
    ref = lake(spark).ref("t")
    lake_db = ref.name.split(".")[0]
    spark.sql(f"CREATE DATABASE {lake_db}")
    days = [dt.date(2026, 1, i) for i in range(1, 6)]
    tables.create_if_missing(spark, ref, [("n", T.IntegerType()), ("ingest_date", T.DateType())])
    tables.append(spark, ref, spark.createDataFrame([(i, d) for i, d in enumerate([*days, None])], "n int, ingest_date date"))
    assert spark.table(ref.name).count() == 6
    statements = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: statements.append(text) or run(self, text, *args, **kw))
    tables.clear_partitions(spark, ref, [p for p in tables.partitions(spark, ref) if p["ingest_date"] != "2026-01-02"])
    assert not [s for s in statements if s.startswith("INSERT")]
    assert [tuple(r) for r in spark.table(ref.name).collect()] == [(1, days[1])]
    assert len(tables.partitions(spark, ref)) == 6
