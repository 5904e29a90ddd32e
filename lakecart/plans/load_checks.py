"""Keep broken batches out of gold, and mend batches that were loaded several times.

* :func:`publish_checked` publishes only load dates that pass two checks.
* :func:`repair_repeated_loads` finds dates whose whole batch was appended more than
  once and leaves one copy of it in every layer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.plans import medallion as m
from lakecart.plans import versions
from lakecart.plans.bronze_reports import duplicate_batch_audit
from lakecart.plans.rewrites import finish_rewrites, rewrite_dates
from lakecart.plans.silver_reports import SILVER_FROM_CARTS_SQL

PUBLISH_CHECKED_DATES_SQL = f"""
WITH copies AS (SELECT ingest_date, count(*) AS n FROM carts GROUP BY ingest_date, id, userId, date, products, shipping_fee, discount),
loaded AS (SELECT ingest_date, sum(n) AS n_rows, sum(n - 1) AS repeated_rows FROM copies GROUP BY ingest_date),
silver AS ({SILVER_FROM_CARTS_SQL}),
lines AS (
  SELECT ingest_date, count(*) AS n_lines,
         count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL) AS incomplete_lines
  FROM silver GROUP BY ingest_date),
checked AS (
  SELECT ingest_date, repeated_rows, coalesce(incomplete_lines, 0) AS incomplete_lines, coalesce(n_lines, 0) AS n_lines,
         CASE WHEN 100 * repeated_rows > 10 * n_rows THEN 'repeated_rows'
              WHEN 100 * incomplete_lines > 5 * n_lines THEN 'incomplete_lines' END AS failed_check
  FROM loaded LEFT JOIN lines USING (ingest_date))
SELECT ingest_date, repeated_rows::BIGINT AS repeated_rows, incomplete_lines::BIGINT AS incomplete_lines, failed_check,
       (CASE WHEN failed_check IS NULL THEN n_lines ELSE 0 END)::BIGINT AS gold_lines
FROM checked
"""

REPAIR_REPEATED_LOADS_SQL = """
WITH counted AS (SELECT ingest_date, products, count(*) AS n FROM carts GROUP BY ingest_date, id, userId, date, products, shipping_fee, discount),
dates AS (
  SELECT ingest_date, list_reduce(list(DISTINCT n), lambda a, b: gcd(a, b)) AS copies, sum(n) AS rows_before,
         sum(n * coalesce(len(products), 0)) AS lines
  FROM counted GROUP BY ingest_date)
SELECT ingest_date, copies::BIGINT AS copies, rows_before::BIGINT AS rows_before, (rows_before // copies)::BIGINT AS rows_after,
       (lines // copies)::BIGINT AS gold_lines
FROM dates
"""


def _lines_per_date(spark: SparkSession, lake: m.Lake) -> DataFrame:
    return m.read_gold(spark, lake).groupBy("ingest_date").agg(F.count("*").alias("gold_lines"))


def publish_checked(
    spark: SparkSession,
    lake: m.Lake,
    dates: list[dt.date] | None = None,
    max_repeated_percent: int = 10,
    max_incomplete_percent: int = 5,
) -> DataFrame:
    """Publish the load dates that pass, whole, and report every date.

    A date fails when more than ``max_repeated_percent`` of its bronze rows equal an
    earlier row of the date, or when more than ``max_incomplete_percent`` of its
    silver lines lack an order, customer, product or quantity. Exactly the limit
    passes. A date that fails keeps the gold rows it had, and is published once a
    reload of it passes. Bronze dates that silver hasn't taken are promoted first,
    so both checks judge the same load.
    """
    m.promote_silver(spark, lake, dates)
    bronze, silver = spark.table(lake.bronze.name), spark.table(lake.silver.name)
    if dates is not None:
        bronze, silver = (t.where(F.col("ingest_date").isin(dates)) for t in (bronze, silver))
    missing = F.greatest(*[F.col(c).isNull() for c in ("order_id", "customer_id", "product_id", "quantity")])
    lines = silver.groupBy("ingest_date").agg(F.count("*").alias("lines"), F.count_if(missing).alias("incomplete"))
    rows = duplicate_batch_audit({"bronze": bronze}).join(lines, "ingest_date", "left")
    incomplete = F.coalesce("incomplete", F.lit(0))
    failed = F.when(F.col("excess_rows") * 100 > F.col("row_count") * max_repeated_percent, "repeated_rows").when(
        incomplete * 100 > F.col("lines") * max_incomplete_percent, "incomplete_lines"
    )
    # One row per load date. Collected, so that the report shows what was decided before gold changed.
    checked = rows.select(
        "ingest_date", F.col("excess_rows").alias("repeated_rows"), incomplete.alias("incomplete_lines"), failed.alias("failed_check")
    )
    report = spark.createDataFrame(found := checked.collect(), checked.schema)
    m.publish_gold(spark, lake, [r.ingest_date for r in found if r.failed_check is None])
    return report.join(_lines_per_date(spark, lake), "ingest_date", "left").fillna(0, ["gold_lines"])


def greatest_common_divisor(numbers: Column) -> Column:
    """Of an array of positive whole numbers, by Euclid's rule.

    92 divisions are enough for any two 64-bit numbers.
    """

    def of_two(a: Column, b: Column) -> Column:
        start = F.struct(a.alias("a"), b.alias("b"))
        step = lambda s, _: F.when(s["b"] == 0, s).otherwise(F.struct(s["b"].alias("a"), (s["a"] % F.nullif(s["b"], F.lit(0))).alias("b")))
        return F.aggregate(F.sequence(F.lit(1), F.lit(92)), start, step)["a"]

    return F.aggregate(numbers, F.lit(0).cast("bigint"), of_two)


def repair_repeated_loads(
    spark: SparkSession, lake: m.Lake, on_step: Callable[[str, list], None] = lambda step, dates: None
) -> DataFrame:
    """Leave one copy of each batch that bronze holds several times, and rebuild its silver and gold.

    A date's batch was loaded as many times as the largest number that divides the
    count of each of its different rows. A row that repeats within a batch loaded
    once stays repeated. Run it again after a stop: it finishes what was begun.
    """
    finish_rewrites(spark, lake)
    bronze = spark.table(lake.bronze.name)
    counted = bronze.groupBy(*[F.col(f"`{c}`") for c in bronze.columns]).agg(F.count("*").alias("_count"))
    # A date of n rows has fewer than the square root of 2n different counts.
    found = (
        counted.groupBy("ingest_date")
        .agg(greatest_common_divisor(F.collect_set("_count")).alias("copies"), F.sum("_count").alias("rows_before"))
        .collect()
    )
    repeated = {r.ingest_date: r.copies for r in found if r.copies > 1}
    if repeated:
        if lake.keep_versions:
            versions.keep(spark, lake, lake.bronze, sorted(repeated))
        copies = F.create_map(*[F.lit(x) for pair in repeated.items() for x in pair])[F.col("ingest_date")]
        once = counted.where(F.col("ingest_date").isin(list(repeated))).withColumn(
            "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("_count") / copies).cast("bigint")))
        )
        rewrite_dates(spark, lake, "bronze", once.drop("_count", "_copy"), sorted(repeated), on_step)
    m.promote_silver(spark, lake)
    m.publish_gold(spark, lake)
    report = spark.createDataFrame(
        [(r.ingest_date, r.copies, r.rows_before, r.rows_before // r.copies) for r in found],
        "ingest_date date, copies bigint, rows_before bigint, rows_after bigint",
    )
    return report.join(_lines_per_date(spark, lake), "ingest_date", "left").fillna(0, ["gold_lines"])
