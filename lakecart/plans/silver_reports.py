"""Reports over silver line items: daily totals, per customer, per product,
bestsellers, data quality and reconciliation against bronze.

Every report is one grouped aggregation.  Plain sums and counts are
combined map-side before the shuffle, so a hot key (one customer owning a
large share of the lines) sends one partial row per task, not its rows.
Distinct counts are rewritten by Catalyst into an aggregation on
``(key, distinct column)`` first, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.operators.lines import DEFAULT_UNIT_PRICE, cart_lines, n_products
from lakecart.sources.files import read_table

# DuckDB SQL for silver built from the ``carts`` table: one row per products
# element, unit price 10.0.  The reports below use it as a common table
# expression.
SILVER_FROM_CARTS_SQL = """
SELECT id AS order_id, userId AS customer_id, e.productId AS product_id,
       e.quantity AS quantity, e.quantity * 10.0::DOUBLE AS total_amount,
       shipping_fee, discount, "date", ingest_date
FROM (SELECT id, userId, "date", shipping_fee, discount, ingest_date,
             UNNEST(products) AS e
      FROM carts)
"""


def silver_lines(spark: SparkSession, folder: str, unit_price: float = DEFAULT_UNIT_PRICE) -> DataFrame:
    """All silver line items built from the stored ``carts`` table."""
    return cart_lines(read_table(spark, folder, "carts"), unit_price)


# ---------------------------------------------------------------- daily totals

DAILY_LINE_TOTALS_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL})
SELECT ingest_date, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS total_amount
FROM silver GROUP BY ingest_date
"""


def daily_line_totals(lines: DataFrame) -> DataFrame:
    """Per load date: lines, distinct orders, units and line amount."""
    return lines.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("total_amount"),
    )


def run_daily_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_line_totals(silver_lines(spark, folder))


# ------------------------------------------------------------- customer spend

CUSTOMER_SPEND_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL})
SELECT customer_id, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS total_amount
FROM silver GROUP BY customer_id
"""


def customer_spend(lines: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): lines, orders, units, line amount."""
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("total_amount"),
    )


def run_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend(silver_lines(spark, folder))


# ------------------------------------------------------------- product demand

PRODUCT_DEMAND_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL})
SELECT product_id, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM silver GROUP BY product_id
"""


def product_demand(lines: DataFrame) -> DataFrame:
    """Per product (NULL is one group): lines, units, orders, customers."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def run_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return product_demand(silver_lines(spark, folder))


# ------------------------------------------------------ top products per date

TOP_PRODUCTS_PER_DATE_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL}),
units AS (
  SELECT ingest_date, product_id, coalesce(sum(quantity), 0)::BIGINT AS units
  FROM silver WHERE product_id IS NOT NULL GROUP BY ingest_date, product_id),
ranked AS (
  SELECT ingest_date, row_number() OVER (PARTITION BY ingest_date
           ORDER BY units DESC, product_id ASC)::INT AS rank, product_id, units
  FROM units)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_products_per_date(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units on each load date.

    Units per (date, product) are aggregated first; the rank filter lets
    Spark apply a per-partition group limit before the shuffle by date, so
    at most ``k`` rows per date leave each task.
    """
    units = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("ingest_date", "product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    w = Window.partitionBy("ingest_date").orderBy(F.desc("units"), F.asc("product_id"))
    return (
        units.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("ingest_date", "rank", "product_id", "units")
    )


def run_top_products_per_date(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_products_per_date(silver_lines(spark, folder), k)


# ------------------------------------------------------------ quality report

SILVER_QUALITY_REPORT_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL})
SELECT ingest_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_id,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id,
       count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_quantity,
       count(*) FILTER (WHERE quantity <= 0)::BIGINT AS non_positive_quantity
FROM silver GROUP BY ingest_date
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def silver_quality_report(lines: DataFrame) -> DataFrame:
    """Per load date, lines with missing ids or quantities and with quantity <= 0."""
    return lines.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("order_id").isNull()).alias("null_order_id"),
        _count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        _count_if(F.col("product_id").isNull()).alias("null_product_id"),
        _count_if(F.col("quantity").isNull()).alias("null_quantity"),
        _count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
    )


def run_silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver_quality_report(silver_lines(spark, folder))


# ------------------------------------------------------------ reconciliation

SILVER_RECONCILIATION_SQL = f"""
WITH silver AS ({SILVER_FROM_CARTS_SQL}),
c AS (
  SELECT ingest_date, count(*)::BIGINT AS cart_rows,
         count(*) FILTER (WHERE products IS NULL OR len(products) = 0)::BIGINT AS empty_carts,
         coalesce(sum(len(products)), 0)::BIGINT AS expected_lines
  FROM carts GROUP BY ingest_date),
s AS (SELECT ingest_date, count(*)::BIGINT AS silver_lines FROM silver GROUP BY ingest_date)
SELECT c.ingest_date, cart_rows, empty_carts, expected_lines,
       coalesce(silver_lines, 0)::BIGINT AS silver_lines,
       expected_lines = coalesce(silver_lines, 0) AS balanced
FROM c LEFT JOIN s ON c.ingest_date = s.ingest_date
"""


def silver_reconciliation(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per bronze load date, compare product elements with silver lines.

    Both sides are reduced to one row per date before the join, so the join
    input is bounded by the number of dates whatever the data volume.
    """
    size = n_products(F.col("products"))
    expected = carts.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("cart_rows"),
        _count_if(F.coalesce(size, F.lit(0)) == 0).alias("empty_carts"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("expected_lines"),
    )
    actual = lines.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("silver_lines"))
    return (
        expected.join(actual, "ingest_date", "left")
        .withColumn("silver_lines", F.coalesce("silver_lines", F.lit(0)).cast("bigint"))
        .withColumn("balanced", F.col("expected_lines") == F.col("silver_lines"))
        .select("ingest_date", "cart_rows", "empty_carts", "expected_lines", "silver_lines", "balanced")
    )


def run_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    carts = read_table(spark, folder, "carts")
    return silver_reconciliation(carts, cart_lines(carts))


# ------------------------------------------------------------- silver itself

SILVER_TRANSFORM_SQL = SILVER_FROM_CARTS_SQL


def run_silver_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All silver line items of the stored carts (unit price 10.0)."""
    return silver_lines(spark, folder)
