"""Reports that follow orders across their loads: what changed in each cart, sales
by the day of ordering, and products that are bought together.

An order comes back on later load dates, sometimes changed, and retries repeat
its rows. So these reports first reduce the rows to versions or to distinct
products of an order, and only then count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.functions.dates import order_date
from lakecart.operators.lines import DEFAULT_UNIT_PRICE
from lakecart.plans.silver_reports import SILVER_FROM_CARTS_SQL, silver_lines
from lakecart.sources.files import read_table

# ---------------------------------------------------------------- cart changes

CART_CHANGES_SQL = """
WITH versions AS (SELECT DISTINCT * FROM carts WHERE id IS NOT NULL),
loads AS (SELECT id, ingest_date, lag(ingest_date) OVER w AS older, lead(ingest_date) OVER w AS newer
          FROM (SELECT DISTINCT id, ingest_date FROM versions) WINDOW w AS (PARTITION BY id ORDER BY ingest_date)),
units AS (SELECT id, ingest_date, e.productId AS product_id, sum(e.quantity)::BIGINT AS units
          FROM (SELECT id, ingest_date, UNNEST(products) AS e FROM versions)
          WHERE e.productId IS NOT NULL GROUP BY ALL),
new AS (SELECT id, ingest_date, product_id, units FROM units JOIN loads USING (id, ingest_date) WHERE older IS NOT NULL),
old AS (SELECT id, newer AS ingest_date, product_id, units FROM units JOIN loads USING (id, ingest_date) WHERE newer IS NOT NULL)
SELECT id AS order_id, ingest_date, product_id,
       CASE WHEN o.hit IS NULL THEN 'added' WHEN n.hit IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.units AS old_units, n.units AS new_units
FROM (SELECT *, 1 AS hit FROM new) n FULL JOIN (SELECT *, 1 AS hit FROM old) o USING (id, ingest_date, product_id)
WHERE o.hit IS NULL OR n.hit IS NULL OR o.units IS DISTINCT FROM n.units
"""


def cart_changes(carts: DataFrame) -> DataFrame:
    """Products added, removed or ordered in another quantity between an order's
    load and the load of the same order before it.

    Repeated rows of a load count once. Each product's units go to their own
    load as the new ones and to the order's next load as the old ones, so one
    aggregation compares them and no load is joined with another.
    """
    versions = carts.where(F.col("id").isNotNull()).distinct()
    order = Window.partitionBy("id").orderBy("ingest_date")
    loads = versions.select("id", "ingest_date").distinct().select(
        "id", "ingest_date", F.lag("ingest_date").over(order).alias("older"), F.lead("ingest_date").over(order).alias("newer")
    )
    units = (
        versions.select("id", "ingest_date", F.explode("products").alias("e"))
        .where("e.productId is not null")
        .groupBy("id", "ingest_date", F.col("e.productId").alias("product_id"))
        .agg(F.sum("e.quantity").alias("units"))
    )
    as_new = F.struct(F.when(F.col("older").isNotNull(), F.col("ingest_date")).alias("at"), F.lit(True).alias("new"))
    as_old = F.struct(F.col("newer").alias("at"), F.lit(False).alias("new"))
    sides = units.join(loads, ["id", "ingest_date"]).select("id", "product_id", "units", F.inline(F.array(as_new, as_old))).where("at is not null")
    held = sides.groupBy("id", F.col("at").alias("ingest_date"), "product_id").agg(
        F.bool_or("new").alias("after"),
        F.bool_or(~F.col("new")).alias("before"),
        F.max(F.when(~F.col("new"), F.col("units"))).alias("old_units"),
        F.max(F.when(F.col("new"), F.col("units"))).alias("new_units"),
    )
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").when(~F.col("old_units").eqNullSafe(F.col("new_units")), "changed")
    return held.withColumn("change", change).where("change is not null").select(
        F.col("id").alias("order_id"), "ingest_date", "product_id", "change", "old_units", "new_units"
    )


def run_cart_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cart_changes(read_table(spark, folder, "carts"))


# ------------------------------------------------------- sales by day of ordering

SALES_BY_ORDER_DATE_SQL = r"""
WITH newest AS (SELECT DISTINCT * FROM carts WHERE id IS NOT NULL
                QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY id)),
orders AS (SELECT *, regexp_replace("date", '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS t,
                  list_sum(list_filter([p.quantity FOR p IN products], lambda q: q IS NOT NULL)) AS units FROM newest)
SELECT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t[1:10] AS DATE) END AS order_date,
       count(DISTINCT id)::BIGINT AS orders, sum(units)::BIGINT AS units, sum(units * 10.0::DOUBLE) AS total_amount,
       sum(shipping_fee) AS shipping_fee, sum(discount) AS discount
FROM orders GROUP BY 1
"""


def sales_by_order_date(carts: DataFrame, unit_price: float = DEFAULT_UNIT_PRICE) -> DataFrame:
    """Sales per day of ordering, each order in the version of its latest load.

    Distinct rows of that load count once, so loading them again changes
    nothing. Unreadable order dates form one group of their own.
    """
    carts = carts.where(F.col("id").isNotNull())
    latest = carts.groupBy("id").agg(F.max("ingest_date").alias("ingest_date"))
    quantities = F.filter(F.col("products.quantity"), lambda q: q.isNotNull())
    units = F.when(F.size(quantities) > 0, F.aggregate(quantities, F.lit(0).cast("bigint"), lambda n, q: n + q))
    newest = carts.join(latest, ["id", "ingest_date"]).distinct()
    return newest.withColumns({"order_date": order_date(F.col("date")), "units": units}).groupBy("order_date").agg(
        F.count_distinct("id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.lit(float(unit_price))).alias("total_amount"),
        F.sum("shipping_fee").alias("shipping_fee"),
        F.sum("discount").alias("discount"),
    )


def run_sales_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_order_date(read_table(spark, folder, "carts"))


# -------------------------------------------------------------- bought together

BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({SILVER_FROM_CARTS_SQL})
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS partner_id, count(*)::BIGINT AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id)::INT AS rank FROM pairs)
SELECT product_id, rank, partner_id, orders_together, product_orders
FROM ranked JOIN (SELECT product_id, count(*)::BIGINT AS product_orders FROM held GROUP BY ALL) USING (product_id)
WHERE rank <= 5
"""

#: Orders of more products are paired in parts of about this size.
BASKET_PART = 500


def bought_together(lines: DataFrame, k: int = 5, basket_part: int = BASKET_PART) -> DataFrame:
    """For each product, the ``k`` others found in most of the same orders.

    Ties go to the partner that comes first as text. A large order is cut into
    parts that meet all its products in separate tasks. Pairs are counted where
    they arise, and each task passes on only the best ``k`` of a product.
    """
    held = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    parts = F.ceil(F.count("*") / basket_part).cast("int")
    sizes = held.groupBy("order_id").agg(F.count("*").alias("n"), parts.alias("parts")).where("n > 1").drop("n")
    sized = held.join(sizes, "order_id")
    some = sized.select("order_id", "product_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"))
    every = sized.select("order_id", F.col("product_id").alias("partner_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (
        some.join(every, ["order_id", "part"])
        .where("product_id <> partner_id")
        .groupBy("product_id", "partner_id")
        .agg(F.count("*").alias("orders_together"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    totals = held.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    return ranked.join(totals, "product_id").select("product_id", "rank", "partner_id", "orders_together", "product_orders")


def run_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(silver_lines(spark, folder))
