"""Load-history rules: the newest snapshot, pending promotions and
lineage on history rows built here."""

import datetime as dt

from lakecart.plans import history_reports as hr
from lakecart.plans import medallion as m
from lakecart.plans.history import HISTORY_SCHEMA
from lakecart.session import new_work_dir, unique_name

T0 = dt.datetime(2026, 1, 2, 3, 0)
D = dt.date(2026, 1, 1)


def history(spark, rows):
    cols = ["snapshot_id", "table_name", "committed_at", "operation", "ingest_date", "added_records", "source_snapshot_id"]
    return spark.createDataFrame(rows, HISTORY_SCHEMA).select(*cols)


def test_latest_snapshot_rules(spark):
    rows = [
        ("lake.a.bronze_orders", 50, T0, "append", D, 1, None),
        ("lake.a.bronze_orders", 10, T0 + dt.timedelta(hours=1), "append", D, 1, None),
        ("lake.a.silver_orders", 7, T0, "overwrite", D, 1, 50),
        ("lake.a.silver_orders", 9, T0, "overwrite", D, 1, 50),
        ("Lake.A.silver_orders ", 99, T0 + dt.timedelta(days=9), "overwrite", D, 1, 50),
    ]
    h = history(spark, rows)
    got = {r.table_name: r.snapshot_id for r in hr.latest_snapshot(h).collect()}
    assert got["lake.a.bronze_orders"] == 10  # newest time wins over a larger id
    assert got["lake.a.silver_orders"] == 9  # equal times: the larger id
    assert [r.snapshot_id for r in hr.latest_snapshot(h, "lake.a.silver_orders").collect()] == [9]
    assert hr.latest_snapshot(h, "lake.b.silver_orders").count() == 0


def test_pending_promotion_and_lineage(spark):
    d2 = dt.date(2026, 1, 2)
    rows = [
        ("lake.a.bronze_orders", 1, T0, "append", D, 5, None),
        ("lake.a.silver_orders", 2, T0 + dt.timedelta(minutes=1), "overwrite", D, 9, 1),
        ("lake.a.gold_orders", 3, T0 + dt.timedelta(minutes=2), "append", D, 9, 2),
        ("lake.a.bronze_orders", 4, T0 + dt.timedelta(hours=5), "overwrite", D, 6, None),
        ("lake.a.bronze_orders", 5, T0, "append", d2, 3, None),
        ("lake.a.silver_orders", 6, T0 + dt.timedelta(minutes=1), "overwrite", d2, 4, 5),
    ]
    h = history(spark, rows)
    pending = {(r.source_table, r.ingest_date): r.source_snapshot_id for r in hr.incremental_promotion(h).collect()}
    assert pending == {("lake.a.bronze_orders", D): 4, ("lake.a.silver_orders", d2): 6}
    lineage = [tuple(r) for r in hr.snapshot_lineage(h).collect()]
    assert lineage == [(3, "lake.a.gold_orders", D, 2, 1, True)]


def test_lake_latest_snapshot_is_none_without_history(spark):
    lake = m.Lake(root=new_work_dir(spark, "t1"), database=unique_name("t1"))
    lake.ensure_database(spark)
    assert m.latest_snapshot_id(spark, lake, "silver_orders") is None
