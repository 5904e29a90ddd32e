"""Publishing only dates that pass their checks, and mending repeated loads."""

import math
from collections import Counter

import pytest
from conftest import assert_matches_sql
from pyspark.sql import functions as F
from test_tables_and_jobs import D1, D2, D3, lake

from lakecart.plans import layer_runs as lr
from lakecart.plans import load_checks as lc
from lakecart.plans import medallion as m
from lakecart.plans.history import read_history
from lakecart.sources import tables

CARTS = "id string, userId string, products array<struct<productId:string,quantity:int>>, ingest_date date"


def cart(i, day, product="p", quantity=1):
    return (str(i), "7", [(product, quantity)], day)


def report(df):
    return {r.ingest_date: tuple(r)[1:] for r in df.collect()}


def test_checked_publication_equals_its_sql(spark, odd):
    assert_matches_sql(lr.run_publish_checked_dates(spark, odd), odd, lc.PUBLISH_CHECKED_DATES_SQL)


def test_repair_equals_its_sql(spark, odd):
    assert_matches_sql(lr.run_repair_repeated_loads(spark, odd), odd, lc.REPAIR_REPEATED_LOADS_SQL)


def test_a_failed_reload_keeps_the_gold_rows_until_one_passes(spark):
    lk = lake(spark, publish=True)
    good = [cart(i, D1) for i in range(10)]
    # D2 is exactly at the limit of repeats, D3 has no line at all.
    edge = [cart(i, D2) for i in range(9)] + [cart(0, D2)]
    m.land_bronze_batch(spark, lk, spark.createDataFrame(good + edge + [("1", "7", None, D3)], CARTS))
    assert report(lc.publish_checked(spark, lk)) == {D1: (0, 0, None, 10), D2: (1, 0, None, 10), D3: (0, 0, None, 0)}

    m.land_bronze_batch(spark, lk, spark.createDataFrame([cart(i, D1, None) for i in range(20)], CARTS))
    assert report(lc.publish_checked(spark, lk))[D1] == (0, 20, "incomplete_lines", 10)
    m.land_bronze_batch(spark, lk, spark.createDataFrame([cart(i % 10, D1, None) for i in range(20)], CARTS))
    assert report(lc.publish_checked(spark, lk))[D1] == (10, 20, "repeated_rows", 10)

    # One incomplete line in twenty is exactly the limit.
    m.land_bronze_batch(spark, lk, spark.createDataFrame([cart(i, D1, quantity=None if i == 0 else 2) for i in range(20)], CARTS))
    assert report(lc.publish_checked(spark, lk))[D1] == (0, 1, None, 20)
    loads = read_history(spark, lk.history).count()
    assert report(lc.publish_checked(spark, lk))[D1] == (0, 1, None, 20)
    assert read_history(spark, lk.history).count() == loads


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step", [None, "bronze_copied", "bronze_replaced"])
def test_repeated_batches_count_once(spark, step):
    lk = lake(spark, publish=True)
    # D1 arrived three times and repeats a row by itself; D2 arrived once and repeats a row.
    batch = [cart(1, D1), cart(2, D1), cart(2, D1), (None, None, None, D1)]
    other = [cart(1, D2), cart(2, D2), cart(2, D2)]
    m.land_bronze_batch(spark, lk, spark.createDataFrame(batch * 3 + other, CARTS))
    m.promote_silver(spark, lk)
    m.publish_gold(spark, lk)

    def stop(at, dates):
        if at == step:
            raise Stop

    if step:
        with pytest.raises(Stop):
            lc.repair_repeated_loads(spark, lk, on_step=stop)
        lc.repair_repeated_loads(spark, lk)
    else:
        assert report(lc.repair_repeated_loads(spark, lk)) == {D1: (3, 12, 4, 3), D2: (1, 3, 3, 3)}
    stored = spark.table(lk.bronze.name).select("id", "ingest_date").collect()
    assert Counter(map(tuple, stored)) == Counter((r[0], r[3]) for r in batch + other)
    assert tables.rows_per_date(spark, lk.silver, [D1, D2]) == {D1: 3, D2: 3}
    loads = read_history(spark, lk.history).count()
    assert report(lc.repair_repeated_loads(spark, lk)) == {D1: (1, 4, 4, 3), D2: (1, 3, 3, 3)}
    assert read_history(spark, lk.history).count() == loads


def test_greatest_common_divisor(spark):
    # Neighbouring Fibonacci numbers need the most divisions.
    fib = [1, 2]
    while fib[-1] + fib[-2] < 2**63:
        fib.append(fib[-1] + fib[-2])
    cases = [[6], [4, 6, 10], [9, 27, 81], [7, 5], fib[-2:], [2**62, 2**40]]
    rows = spark.createDataFrame([(c,) for c in cases], "n array<bigint>")
    assert [r[0] for r in rows.select(lc.greatest_common_divisor(F.col("n"))).collect()] == [math.gcd(*c) for c in cases]
