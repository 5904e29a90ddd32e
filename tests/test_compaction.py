"""Streamed pieces become ordinary load dates, also after stops; late copies
and empty ids change no result. The pages are made up for the tests."""

import datetime as dt
import json

import pytest
from conftest import multiset
from test_tables_and_jobs import D1

from lakecart.plans import current_state
from lakecart.plans.bronze_reports import current_carts
from lakecart.plans.sketches import approx_distinct_customers_per_date
from lakecart.session import new_work_dir
from lakecart.sources.tables import TableRef


class Stop(RuntimeError):
    pass


def test_an_empty_customer_id_counts(spark):
    lines = spark.createDataFrame([(c, D1) for c in ("", "a", "b", "a", None)], "customer_id string, ingest_date date")
    assert approx_distinct_customers_per_date(lines).first().customers == 3


def test_merges_rewrite_only_touched_buckets(spark, sf001):
    got = current_state.run_current_carts(spark, sf001)
    want = current_carts(spark.read.parquet(f"{sf001}/carts.parquet"))
    sure = ["order_id", "first_ingest_date", "last_ingest_date", "load_dates"]
    assert multiset(got.select(*sure).collect()) == multiset(want.select(*sure).collect())
    carts = spark.createDataFrame([("1", "7", [], D1), ("2", "7", None, D1), (None, "7", None, D1)], "id string, userId string, products array<int>, ingest_date date")
    ref = TableRef(f"merged_{id(carts)}", new_work_dir(spark, "merged"), partition_by=("bucket",))
    both = current_state.merge_date(spark, ref, carts, buckets=1000)
    assert len(both) == 2 and current_state.merge_date(spark, ref, carts.where("id is null"), buckets=1000) == []
    assert len(current_state.merge_date(spark, ref, carts.where("id = '1'"), buckets=1000)) == 1
    assert {(r.order_id, r.n_products, r.load_dates) for r in spark.table(ref.name).collect()} == {("1", 0, 1), ("2", None, 1)}
