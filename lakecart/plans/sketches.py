"""Cheap large-scale summaries of gold line items: distinct customers per
date, quantity quantiles per date and the heaviest customers.

Each is a single aggregation whose partial state per task is a small
fixed-size sketch (HyperLogLog, quantile summary) or a partial count, so the
shuffle carries sketches rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.plans.silver_reports import SILVER_FROM_CARTS_SQL, silver_lines

# HLL sketch size: 2^14 registers give about 0.8% relative standard error;
# below a few thousand distinct values the sketch keeps exact coupons.
HLL_LG_CONFIG_K = 14
# Rank accuracy of the quantile summary: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


APPROX_DISTINCT_CUSTOMERS_PER_DATE_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL})
SELECT ingest_date, count(DISTINCT customer_id)::BIGINT AS customers
FROM silver GROUP BY ingest_date
"""


def approx_distinct_customers_per_date(lines: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct non-NULL customers per load date (HLL sketch)."""
    # The sketch leaves out empty text, so no id may be empty.
    lines = lines.select("ingest_date", F.concat(F.lit("="), "customer_id").alias("customer_id"))
    return lines.groupBy("ingest_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias("customers")
    )


def run_approx_distinct_customers_per_date(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_per_date(silver_lines(spark, folder))


def approx_quantity_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per load date: exact count of non-NULL quantities and approximate
    median and 95th percentile (values that occur in the data)."""
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (
        lines.where(F.col("quantity").isNotNull())
        .groupBy("ingest_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "ingest_date",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
        )
    )


def run_approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantity_quantiles(silver_lines(spark, folder))


def approx_top_customers(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most lines.

    Counts are exact: the per-customer count is combined map-side, so the
    shuffle carries one partial count per customer and task, and a customer
    owning a third of the lines is no hotter than any other.  The top ``k``
    are then taken per partition and merged (no global sort).  Exact counts
    satisfy the estimate's error bound with zero error.
    """
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.asc("customer_id"))
        .limit(k)
    )


def run_approx_top_customers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return approx_top_customers(silver_lines(spark, folder), k)
