"""Cross-layer reconciliation of a lake: per load date, bronze product
elements against silver and gold lines, and whether each layer was built
from the newest load of the layer below.

Each layer is reduced to one row per date before the joins (and the
history to its newest row per table and date), so the joins are bounded by
the number of dates whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.lines import n_products
from lakecart.plans import history as hist
from lakecart.plans import medallion as m
from lakecart.sources import tables

RECONCILIATION_COLUMNS = [
    "ingest_date",
    "bronze_rows",
    "bronze_elements",
    "silver_lines",
    "gold_lines",
    "silver_current",
    "gold_current",
    "balanced",
]


def _per_date_count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ingest_date").agg(F.count(F.lit(1)).alias(name))


def layer_reconciliation(spark: SparkSession, lake: m.Lake) -> DataFrame:
    """One row per bronze load date of the lake.

    ``balanced`` holds when silver has one line per bronze products element
    and gold (when published) holds exactly silver's lines.
    ``silver_current`` / ``gold_current`` tell whether the layer's newest
    load of the date was built from the newest load below it.
    """
    bronze = spark.table(lake.bronze.name)
    size = n_products(F.col("products")) if "products" in bronze.columns else F.lit(None).cast("int")
    b = bronze.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bronze_elements"),
    )
    tables.create_if_missing(spark, lake.silver, lake.columns("silver_orders"))
    s = _per_date_count(spark.table(lake.silver.name), "silver_lines")
    target = lake.gold_target()
    if target.table is not None:
        tables.create_if_missing(spark, target.table, lake.columns("gold_orders"))
        g = _per_date_count(spark.table(target.table.name), "gold_lines")
    else:
        g = spark.createDataFrame([], "ingest_date date, gold_lines bigint")

    names = [lake.bronze.history_name, lake.silver.history_name, lake.gold_history_name]
    newest = hist.newest_per_table_date(hist.read_history(spark, lake.history), names)
    bronze_h = newest.where(F.col("table_name") == names[0]).select("ingest_date", F.col("snapshot_id").alias("b_snap"))
    silver_h = newest.where(F.col("table_name") == names[1]).select(
        "ingest_date", F.col("snapshot_id").alias("s_snap"), F.col("source_snapshot_id").alias("s_src")
    )
    gold_h = newest.where(F.col("table_name") == names[2]).select(
        "ingest_date", F.col("source_snapshot_id").alias("g_src")
    )
    joined = (
        b.join(s, "ingest_date", "left")
        .join(g, "ingest_date", "left")
        .join(bronze_h, "ingest_date", "left")
        .join(silver_h, "ingest_date", "left")
        .join(gold_h, "ingest_date", "left")
    )
    silver_lines = F.coalesce("silver_lines", F.lit(0)).cast("bigint")
    gold_lines = F.coalesce("gold_lines", F.lit(0)).cast("bigint")
    published = F.col("g_src").isNotNull()
    return joined.select(
        "ingest_date",
        "bronze_rows",
        "bronze_elements",
        silver_lines.alias("silver_lines"),
        gold_lines.alias("gold_lines"),
        F.coalesce(F.col("s_src") == F.col("b_snap"), F.lit(False)).alias("silver_current"),
        F.coalesce(published & (F.col("g_src") == F.col("s_snap")), F.lit(False)).alias("gold_current"),
        ((F.col("bronze_elements") == silver_lines) & (~published | (gold_lines == silver_lines))).alias("balanced"),
    )
