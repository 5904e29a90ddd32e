"""Reports that follow orders across loads, against SQL over the same tables."""

import pytest
from conftest import assert_matches_sql, multiset

from lakecart.plans import order_reports as rep


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run, sql",
    [
        (rep.run_cart_changes, rep.CART_CHANGES_SQL),
        (rep.run_sales_by_order_date, rep.SALES_BY_ORDER_DATE_SQL),
        (rep.run_bought_together, rep.BOUGHT_TOGETHER_SQL),
    ],
)
def test_report_equals_its_sql(spark, data_root, name, run, sql):
    assert_matches_sql(run(spark, f"{data_root}/{name}"), f"{data_root}/{name}", sql)


def test_large_orders_are_paired_in_parts(spark):
    lines = spark.createDataFrame([(o, f"p{i % (20 + o)}") for o in range(4) for i in range(60)] + [(None, "p1"), (9, None), (8, "alone")], "order_id int, product_id string")
    whole, parts = (rep.bought_together(lines, 3, n).collect() for n in (1000, 4))
    assert multiset(whole) == multiset(parts) and len(whole) == 3 * 23


def test_reloading_an_order_changes_no_sales(spark, sf001):
    carts = spark.read.parquet(f"{sf001}/carts.parquet").where("ingest_date < '2026-01-20'")
    again = carts.where("ingest_date = '2026-01-19'")
    total = lambda df: multiset(rep.sales_by_order_date(df).collect())
    assert total(carts) == total(carts.union(again))
