"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from lakecart.operators.lines import cart_lines
from lakecart.plans import medallion as m
from lakecart.plans import silver_reports as sr
from lakecart.session import new_work_dir, unique_name
from lakecart.sources.pages import page_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf001):
    p = plan(sr.run_top_products_per_date(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_reports_aggregate_map_side(spark, sf001):
    p = plan(sr.run_customer_spend(spark, sf001))
    assert "partial_count" in p and "partial_sum" in p


def test_promotion_reads_only_pending_partitions(spark, sf001):
    lake = m.Lake(root=new_work_dir(spark, "plan"), database=unique_name("plan"))
    m.land_bronze_batch(spark, lake, spark.read.parquet(f"{sf001}/carts.parquet"))
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2)]
    df = cart_lines(spark.table(lake.bronze.name).where(F.col("ingest_date").isin(days)))
    p = plan(df)
    assert "PartitionFilters: [ingest_date" in p
    assert "Exchange" not in p and "Python" not in p


def test_page_bodies_are_parsed_once(spark, sf001):
    p = plan(page_records(spark.read.parquet(f"{sf001}/api_pages.parquet")))
    assert p.count("parseJson") == 1
