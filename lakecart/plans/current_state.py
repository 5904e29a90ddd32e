"""The current-state cart table: one row per order id, merged load by load.

The table is split into buckets by order id. A merge joins and rewrites only the
buckets that hold an id of the batch. Parquet files can't be changed in place, so
their new state goes to a fresh folder, and each bucket's partition is then pointed
at it; readers see a bucket before or after the merge, never half of it. A merge
that stopped part way is repaired by repeating it, since merging the same load
again changes nothing. Older folders are left for a retention job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.plans.bronze_reports import merge_cart_batch
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import tables
from lakecart.sources.files import read_table
from lakecart.sources.tables import TableRef

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("n_products", T.IntegerType()),
        T.StructField("first_ingest_date", T.DateType()),
        T.StructField("last_ingest_date", T.DateType()),
        T.StructField("load_dates", T.IntegerType()),
    ]
)
#: A bucket should hold no more than a few gigabytes of orders. Fixed once the table exists.
BUCKETS = 16


def _bucket(order_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def merge_date(spark: SparkSession, ref: TableRef, batch: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Merge the cart rows of one load date, or of several later than all before.

    New ids are inserted, ids of a later date replaced, and a rerun of the
    newest date leaves the table as it was. Returns the buckets rewritten.
    """
    if not ref.location:
        raise ValueError("the current-state table needs a location for its versions")
    if not tables.exists(spark, ref):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURRENT_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {ref.name} ({columns}, bucket int) USING {ref.fmt} PARTITIONED BY (bucket) LOCATION '{ref.location}/empty'")
    ids = batch.where(F.col("id").isNotNull())
    touched = sorted(r[0] for r in ids.select(_bucket("id", buckets)).distinct().collect())
    if not touched:
        return []
    state = spark.table(ref.name).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = merge_cart_batch(state, ids).select(*CURRENT_SCHEMA.fieldNames(), _bucket("order_id", buckets).alias("bucket"))
    version = f"{ref.location}/version={uuid.uuid4().hex}"
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").format(ref.fmt).save(version)
    spark.sql(f"ALTER TABLE {ref.name} ADD IF NOT EXISTS " + " ".join(f"PARTITION (bucket = {b}) LOCATION '{version}/bucket={b}'" for b in touched))
    for b in touched:
        spark.sql(f"ALTER TABLE {ref.name} PARTITION (bucket = {b}) SET LOCATION '{version}/bucket={b}'")
    spark.sql(f"REFRESH TABLE {ref.name}")
    return touched


def run_current_carts(spark: SparkSession, folder: str, merges: int = 3) -> DataFrame:
    """The table after merging all load dates, oldest first, in about ``merges``
    steps, and the newest date once more."""
    carts = read_table(spark, folder, "carts")
    ref = TableRef(unique_name("current_carts"), new_work_dir(spark, "current-carts"), partition_by=("bucket",))
    dates = sorted(r[0] for r in carts.select("ingest_date").distinct().collect())
    size = max(1, -(-len(dates) // merges))
    for some in [dates[i : i + size] for i in range(0, len(dates), size)] + [dates[-1:]]:
        merge_date(spark, ref, carts.where(F.col("ingest_date").isin(some)))
    return spark.table(ref.name).select(*CURRENT_SCHEMA.fieldNames())
