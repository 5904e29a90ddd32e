"""Reports over bronze cart and post records: late arrivals, order-level
fees, repeated batches, the current state of each cart, a date-range scan
and the union of the two record shapes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.functions.dates import order_date
from lakecart.operators.lines import n_products
from lakecart.sources.files import read_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ------------------------------------------------------------- late arrivals

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT ingest_date,
         CASE WHEN regexp_matches(regexp_replace("date", '^\\s+|\\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(regexp_replace("date", '^\\s+|\\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE
         END AS od
  FROM carts)
SELECT ingest_date, count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE od IS NOT NULL AND ingest_date - od > 1)::BIGINT AS late_rows,
       count(*) FILTER (WHERE od IS NULL)::BIGINT AS unreadable_rows
FROM d GROUP BY ingest_date
"""


def late_arrival_report(carts: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Per load date: rows, rows loaded more than ``allowed_lag_days`` after
    their order date, and rows whose order date cannot be read."""
    od = order_date(F.col("date"))
    return (
        carts.select("ingest_date", od.alias("od"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(
                F.col("od").isNotNull() & (F.datediff("ingest_date", "od") > allowed_lag_days)
            ).alias("late_rows"),
            _count_if(F.col("od").isNull()).alias("unreadable_rows"),
        )
    )


def run_late_arrival_report(spark: SparkSession, folder: str, allowed_lag_days: int = 1) -> DataFrame:
    return late_arrival_report(read_table(spark, folder, "carts"), allowed_lag_days)


# ----------------------------------------------------------- order-level fees

ORDER_LEVEL_FEES_SQL = """
SELECT ingest_date, count(*)::BIGINT AS cart_rows,
       count(shipping_fee)::BIGINT AS fee_rows,
       sum(shipping_fee) AS shipping_fee_total, sum(discount) AS discount_total
FROM carts GROUP BY ingest_date
"""


def order_level_fees(carts: DataFrame) -> DataFrame:
    """Per load date, fees and discounts counted once per cart record."""
    return carts.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("cart_rows"),
        F.count("shipping_fee").alias("fee_rows"),
        F.sum("shipping_fee").alias("shipping_fee_total"),
        F.sum("discount").alias("discount_total"),
    )


def run_order_level_fees(spark: SparkSession, folder: str) -> DataFrame:
    return order_level_fees(read_table(spark, folder, "carts"))


# ---------------------------------------------------------- repeated batches

_AUDIT_SQL_TEMPLATE = """
SELECT '{name}' AS table_name, ingest_date, sum(n)::BIGINT AS row_count,
       count(*)::BIGINT AS distinct_rows, (sum(n) - count(*))::BIGINT AS excess_rows
FROM (SELECT {cols}, count(*) AS n FROM {name} GROUP BY {cols})
GROUP BY ingest_date
"""

_CART_COLUMNS = 'id, userId, "date", products, shipping_fee, discount, ingest_date'
_POST_COLUMNS = "userId, id, title, body, ingest_date"

DUPLICATE_BATCH_AUDIT_SQL = (
    _AUDIT_SQL_TEMPLATE.format(name="carts", cols=_CART_COLUMNS)
    + " UNION ALL "
    + _AUDIT_SQL_TEMPLATE.format(name="posts", cols=_POST_COLUMNS)
)


def duplicate_batch_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load date: rows, distinct rows and the excess.

    Rows are first grouped on every column (NULLs equal, arrays compared
    element by element); a group of copies is combined map-side, so even a
    batch appended many times shuffles one partial count per task.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            copies.groupBy("ingest_date")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(
                F.lit(name).alias("table_name"),
                "ingest_date",
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("excess_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_duplicate_batch_audit(spark: SparkSession, folder: str, which: tuple[str, ...] = ("carts", "posts")) -> DataFrame:
    return duplicate_batch_audit({name: read_table(spark, folder, name) for name in which})


# ----------------------------------------------------------- date-range scan

SCAN_FIRST_DATE = dt.date(2026, 2, 1)
SCAN_LAST_DATE = dt.date(2026, 2, 14)

SCAN_LOAD_DATES_SQL = """
SELECT id, userId, "date", products, shipping_fee, discount, ingest_date
FROM carts WHERE ingest_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-14'
"""


def scan_load_dates(bronze: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of ``bronze`` whose load date lies in ``[first, last]``.

    On a table partitioned by ``ingest_date`` the predicate becomes a
    partition filter; on a plain Parquet file it is pushed into the scan.
    """
    return bronze.where(F.col("ingest_date").between(F.lit(first), F.lit(last)))


def run_scan_load_dates(spark: SparkSession, folder: str, first: dt.date = SCAN_FIRST_DATE, last: dt.date = SCAN_LAST_DATE) -> DataFrame:
    return scan_load_dates(read_table(spark, folder, "carts"), first, last)


# ---------------------------------------------------- posts and carts as one

BRONZE_UNION_COLUMNS = [
    "userId",
    "id",
    "title",
    "body",
    "date",
    "products",
    "shipping_fee",
    "discount",
    "ingest_date",
]

EVOLVE_BRONZE_UNION_SQL = """
SELECT userId, id, title, body, NULL::VARCHAR AS "date",
       NULL::STRUCT(productId VARCHAR, quantity INTEGER, color VARCHAR)[] AS products,
       NULL::DOUBLE AS shipping_fee, NULL::DOUBLE AS discount, ingest_date FROM posts
UNION ALL
SELECT userId, id, NULL AS title, NULL AS body, "date", products, shipping_fee, discount,
       ingest_date FROM carts
"""


def evolve_bronze_union(posts: DataFrame, carts: DataFrame) -> DataFrame:
    """Posts and carts in one frame, matched by column name; a column a
    table lacks reads NULL."""
    return posts.unionByName(carts, allowMissingColumns=True).select(*BRONZE_UNION_COLUMNS)


def run_evolve_bronze_union(spark: SparkSession, folder: str) -> DataFrame:
    return evolve_bronze_union(read_table(spark, folder, "posts"), read_table(spark, folder, "carts"))


# ------------------------------------------------------------- current carts

CURRENT_CART_COLUMNS = [
    "order_id",
    "customer_id",
    "n_products",
    "first_ingest_date",
    "last_ingest_date",
    "load_dates",
]


def cart_snapshot(carts: DataFrame) -> DataFrame:
    """Per order id, the state one batch of cart rows gives on its own."""
    return (
        carts.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("order_id"))
        .agg(
            F.max_by(
                F.struct(F.col("userId").alias("customer_id"), n_products(F.col("products")).alias("n_products")),
                F.col("ingest_date"),
            ).alias("latest"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
            F.count_distinct("ingest_date").cast("int").alias("load_dates"),
        )
        .select(
            "order_id",
            F.col("latest.customer_id").alias("customer_id"),
            F.col("latest.n_products").alias("n_products"),
            "first_ingest_date",
            "last_ingest_date",
            "load_dates",
        )
    )


def merge_cart_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one load date's cart rows into the current-state table.

    Dates are merged in ascending order: an id the state lacks is inserted;
    a batch date later than the id's last date replaces its values and
    counts one more load date; the same date again (a rerun) replaces the
    values but counts nothing; an older date changes nothing.  The batch is
    first reduced to one row per id, then full-outer-joined to the state on
    ``order_id``.
    """
    b = cart_snapshot(batch).alias("b")
    c = current.alias("c")
    joined = c.join(b, F.col("c.order_id") == F.col("b.order_id"), "full_outer")
    newer = F.col("c.order_id").isNull() | (F.col("b.last_ingest_date") >= F.col("c.last_ingest_date"))
    has_b = F.col("b.order_id").isNotNull()
    has_c = F.col("c.order_id").isNotNull()
    take_b = has_b & newer

    def pick(name: str):
        return F.when(take_b, F.col(f"b.{name}")).otherwise(F.col(f"c.{name}"))

    added_dates = F.when(
        has_b & has_c & (F.col("b.last_ingest_date") > F.col("c.last_ingest_date")),
        F.col("b.load_dates"),
    ).otherwise(F.lit(0))
    return joined.select(
        F.coalesce("c.order_id", "b.order_id").alias("order_id"),
        pick("customer_id").alias("customer_id"),
        pick("n_products").alias("n_products"),
        F.when(has_c, F.col("c.first_ingest_date")).otherwise(F.col("b.first_ingest_date")).alias("first_ingest_date"),
        F.when(take_b, F.col("b.last_ingest_date")).otherwise(F.col("c.last_ingest_date")).alias("last_ingest_date"),
        F.when(has_c, F.col("c.load_dates") + added_dates)
        .otherwise(F.col("b.load_dates"))
        .cast("int")
        .alias("load_dates"),
    )


def current_carts(carts: DataFrame) -> DataFrame:
    """Current state of every cart after merging all load dates in order.

    Equal to folding :func:`merge_cart_batch` over the dates ascending, but
    computed as one aggregation by order id: ``max_by`` keeps the row of the
    latest date and is combined map-side, so a hot id costs no more than
    any other.
    """
    return cart_snapshot(carts)


def run_current_carts(spark: SparkSession, folder: str) -> DataFrame:
    return current_carts(read_table(spark, folder, "carts"))
