"""Deleting customers from all layers, also after stops part way."""

import datetime as dt
import glob
from collections import Counter

import pytest
from conftest import assert_matches_sql
from test_tables_and_jobs import D1, D2, lake

from lakecart.plans import layer_runs as lr
from lakecart.plans import medallion as m
from lakecart.plans.erasure import erase_customers
from lakecart.plans.history import read_history
from lakecart.session import new_work_dir, unique_name
from lakecart.sources.tables import delete_folder

CARTS = "id string, userId string, products array<struct<productId:string,quantity:int>>, ingest_date date"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_equals_its_sql(spark, data_root, name):
    assert_matches_sql(lr.run_erase_customers(spark, f"{data_root}/{name}"), f"{data_root}/{name}", lr.ERASE_CUSTOMERS_SQL)


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step", [None, "bronze_copied", "silver_replaced", "gold_copied"])
def test_nothing_of_the_customer_is_left_and_nothing_else_is_lost(spark, step):
    lk = lake(spark, publish=True)
    D3 = dt.date(2026, 1, 3)
    products = [("p1", 2), ("p2", None)]
    rows = [("1", "7", products, D1), ("2", "7 ", products, D1), ("3", None, products, D1), ("4", "7", None, D2), ("5", "8", products, D3), ("5", "8", products, D3)]
    m.land_bronze_batch(spark, lk, spark.createDataFrame(rows, CARTS))
    m.promote_silver(spark, lk)
    m.publish_gold(spark, lk)

    def stop(at, dates):
        if at == step:
            raise Stop

    if step:
        with pytest.raises(Stop):
            erase_customers(spark, lk, ["7"], on_step=stop)
        if step.endswith("copied"):  # the worst case: the date's files are gone
            ref = lk.ref(f"{step.split('_')[0]}_orders")
            delete_folder(spark, f"{ref.location}/ingest_date={D1}")
            spark.catalog.refreshTable(ref.name)
    erase_customers(spark, lk, ["7"])
    assert {r.erased_rows for r in erase_customers(spark, lk, ["7"]).collect()} == {0}
    left = {"bronze_orders": [r for r in rows if r[1] != "7"], "silver_orders": [r for r in rows if r[1] != "7" for _ in products], "gold_orders": [r for r in rows if r[1] != "7" for _ in products]}
    for name, want in left.items():
        ref, column = lk.ref(name), "userId" if name == "bronze_orders" else "customer_id"
        files = glob.glob(f"{ref.location.removeprefix('file:')}/**/*.parquet", recursive=True)
        stored = spark.read.option("basePath", ref.location).parquet(*files).collect()
        assert Counter((r[column], r.ingest_date) for r in stored) == Counter((r[1], r[3]) for r in want)
    dates = Counter(r.ingest_date for r in read_history(spark, lk.history).collect())
    assert dates[D1] >= 6 and dates[D3] == 3


def test_rows_that_lie_by_date_are_not_shuffled_again(spark, monkeypatch):
    lk = m.Lake(root=new_work_dir(spark, "test"), database=unique_name("test"), publish=True)
    ddl = "id string, userId string, products array<struct<productId: string, quantity: int>>, ingest_date date"
    day = dt.date(2026, 1, 1)
    carts = [(str(i), str(i % 2), [("1", 1), ("2", 1)], day + dt.timedelta(i % 3)) for i in range(12)]  # made up for the test
    m.land_bronze_batch(spark, lk, spark.createDataFrame(carts, ddl))
    hints = []
    frame = type(spark.range(1))
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda self, name, *args: hints.append(name) or hint(self, name, *args))
    m.promote_silver(spark, lk)
    m.publish_gold(spark, lk)
    report = erase_customers(spark, lk, ["1"]).collect()
    assert "rebalance" not in hints
    assert {(r.layer, r.rows_before, r.erased_rows, r.remaining_rows) for r in report} == {("bronze", 4, 2, 2), ("silver", 8, 4, 4), ("gold", 8, 4, 4)}
