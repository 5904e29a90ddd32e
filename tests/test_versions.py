"""Earlier versions of the layers: read, restored, put forward again, and free of
erased customers. The carts are made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from test_tables_and_jobs import D1, D2, D3, PAGES_DDL, lake

from lakecart.plans import medallion as m
from lakecart.plans import versions
from lakecart.plans.erasure import erase_customers
from lakecart.plans.history import read_history
from lakecart.plans.late_pages import load_arrivals


def page(i, run_date, day, *carts):
    return (i, "/carts", run_date, dt.datetime(2026, 1, day, 5), 200, json.dumps(carts))


def cart(i, user=7, **element):
    return {"id": i, "userId": user, "products": [{"productId": i, "quantity": 1, **element}]}


PAGES = [
    page(1, D1, 1, cart(1), cart(2, user=8)),
    page(2, D2, 2, cart(3)),
    page(3, D1, 3, cart(4, color="red")),  # late, and with a field that widens the products
    page(4, D3, 3, cart(5)),
]


def rows(df):
    return Counter(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark):
    lk = lake(spark, publish=True, keep_versions=True)
    load_arrivals(spark, lk, spark.createDataFrame(PAGES, PAGES_DDL))
    return lk


def after(spark, day):
    """Gold of a lake that was only ever run up to the day."""
    lk = lake(spark, publish=True)
    load_arrivals(spark, lk, spark.createDataFrame(PAGES, PAGES_DDL), last=day)
    return rows(m.read_gold(spark, lk))


def test_each_day_can_be_read_restored_and_left_again(spark, loaded):
    want = {day: after(spark, day) for day in (D1, D2, D3)}
    assert want[D1].total() == 2 and want[D3].total() == 5
    gold = versions.layers(loaded)[2]
    for day in (D2, D1, D3):
        assert rows(versions.read_after_day(spark, loaded, gold, day)) == want[day]
        assert versions.restore(spark, loaded, day)
        assert rows(m.read_gold(spark, loaded)) == want[day]
        before = read_history(spark, loaded.history).count()
        assert versions.restore(spark, loaded, day) == {}
        # The layers fit together: there is nothing to promote or publish.
        assert not m.promote_silver(spark, loaded).written and not m.publish_gold(spark, loaded).published
        assert read_history(spark, loaded.history).count() == before
    versions.restore(spark, loaded, dt.date(2025, 12, 31))
    assert all(spark.table(ref.name).count() == 0 for ref in versions.layers(loaded))
    versions.restore(spark, loaded, D3)
    assert rows(m.read_gold(spark, loaded)) == want[D3]


def test_a_stop_before_the_history_row_spoils_no_version(spark):
    lk = lake(spark, publish=True, keep_versions=True)
    pages = spark.createDataFrame(PAGES, PAGES_DDL)
    load_arrivals(spark, lk, pages, last=D2)

    def stop(step, dates):
        if step == "bronze_write":
            raise RuntimeError(step)

    with pytest.raises(RuntimeError):
        m.load_bronze(spark, lk, pages, [D1], on_step=stop)
    load_arrivals(spark, lk, pages, first=D3)
    versions.restore(spark, lk, D2)
    assert rows(m.read_gold(spark, lk)) == after(spark, D2)


def test_erased_customers_leave_the_versions_too(spark):
    lk = lake(spark, publish=True, keep_versions=True)
    load_arrivals(spark, lk, spark.createDataFrame(PAGES, PAGES_DDL))
    erase_customers(spark, lk, ["8"])
    versions.restore(spark, lk, D1)
    assert Counter(r.customer_id for r in m.read_gold(spark, lk).collect()) == {"7": 1}
    versions.restore(spark, lk, D3)
    assert Counter(r.customer_id for r in m.read_gold(spark, lk).collect()) == {"7": 4}


def test_versions_that_were_not_kept_are_named(spark):
    lk = lake(spark, publish=True)
    pages = spark.createDataFrame(PAGES, PAGES_DDL)
    load_arrivals(spark, lk, pages, last=D2)
    versions.note_day(spark, lk, {D1: D1, D2: D2})
    load_arrivals(spark, lk, pages, first=D3)
    with pytest.raises(ValueError, match="2026-01-01"):
        versions.restore(spark, lk, D2)
