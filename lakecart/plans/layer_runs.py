"""Runnable jobs over a data folder: each builds a fresh lake (its own
catalog database and folder under the session's shared root), runs a load
and reads the resulting table back.

They are the command-line and scheduler entry points of the layers; the
data folder holds the page captures (``api_pages``), record exports
(``carts``, ``posts``) and the declared schemas (``table_schemas``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.lines import SILVER_COLUMNS, cart_lines, n_products
from lakecart.operators.schema import FlatSchema, extract_column, infer_record_type
from lakecart.plans import medallion as m
from lakecart.plans.added_fields import add_fields
from lakecart.plans.bronze_reports import run_evolve_bronze_union
from lakecart.plans.erasure import erase_customers
from lakecart.plans.history import HISTORY_SCHEMA, read_history
from lakecart.plans.jobs import run_jobs
from lakecart.plans.late_pages import load_arrivals
from lakecart.plans.load_checks import publish_checked, repair_repeated_loads
from lakecart.plans.versions import restore
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import tables
from lakecart.sources.files import read_table
from lakecart.sources.listings import replay_listings
from lakecart.sources.pages import page_records, with_payload

BRONZE_REPORT_COLUMNS = [
    ("id", "string"),
    ("userId", "string"),
    ("date", "string"),
    ("title", "string"),
    ("body", "string"),
    ("n_products", "int"),
    ("shipping_fee", "double"),
    ("discount", "double"),
    ("ingest_date", "date"),
]


def new_lake(spark: SparkSession, folder: str, label: str, **kw) -> m.Lake:
    """A lake in a fresh folder and catalog database, with the declared
    columns read from the folder's ``table_schemas``."""
    declared = m.declared_from_table_schemas(read_table(spark, folder, "table_schemas"))
    merged = dict(m.DEFAULT_DECLARED)
    merged.update(declared)
    return m.Lake(root=new_work_dir(spark, label), database=unique_name(label), declared=merged, **kw)


def bronze_view(bronze: DataFrame, *more: str) -> DataFrame:
    """Bronze's scalar columns and the element count of ``products``, then the columns ``more``."""
    cols = set(bronze.columns)
    out = []
    for name, dtype in BRONZE_REPORT_COLUMNS:
        if name == "n_products":
            expr = n_products(F.col("products")) if "products" in cols else F.lit(None)
        elif name in cols:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(dtype).alias(name))
    return bronze.select(*out, *more)


# ------------------------------------------------------------------ bronze

def run_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run date of the page captures in bronze, oldest first."""
    lake = new_lake(spark, folder, "bronze")
    pages = read_table(spark, folder, "api_pages")
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    m.load_bronze(spark, lake, pages, dates)
    return bronze_view(spark.table(lake.bronze.name))


def run_load_rejected_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the dates that bronze first rejected, loaded without their misfit values."""
    lake, _ = _loaded_bronze(spark, folder, "rejected")
    rows = m.load_rejected_dates(spark, lake, read_table(spark, folder, "api_pages"))
    return bronze_view(rows, "set_aside")


def run_ingest_api_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after following every requested listing through the recorded answers."""
    lake = new_lake(spark, folder, "listings")
    answers = read_table(spark, folder, "api_answers")
    m.load_listings(spark, lake, read_table(spark, folder, "api_requests"), lambda requests: replay_listings(requests, answers))
    return bronze_view(spark.table(lake.bronze.name))


def run_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, the columns its records add, leave missing or retype."""
    lake = new_lake(spark, folder, "drift")
    drift, _, _ = m.bronze_drift(spark, lake, read_table(spark, folder, "api_pages"))
    rows = [(r.run_date, r.column_name, r.change, r.old_type, r.new_type) for r in drift]
    return spark.createDataFrame(
        rows, "run_date date, column_name string, change string, old_type string, new_type string"
    )


def _loaded_bronze(spark: SparkSession, folder: str, label: str) -> tuple[m.Lake, m.BronzeResult]:
    lake = new_lake(spark, folder, label)
    pages = read_table(spark, folder, "api_pages")
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    return lake, m.load_bronze(spark, lake, pages, dates)


def column_fill(bronze: DataFrame, exclude: tuple[str, ...] = ("ingest_date",)) -> DataFrame:
    """Per load date and column, the rows where the column is not NULL.

    One aggregation computes every column's count; the wide row is then
    unpivoted to one row per column.
    """
    cols = [c for c in bronze.columns if c not in exclude]
    wide = bronze.groupBy("ingest_date").agg(
        *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(cols)]
    )
    return wide.select("ingest_date", F.inline(pairs))


def run_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run date into one widening bronze table and show, per
    accepted date and column, how many rows hold a value."""
    lake, result = _loaded_bronze(spark, folder, "evolution")
    bronze = spark.table(lake.bronze.name).where(F.col("ingest_date").isin(result.accepted))
    filled = column_fill(bronze)
    # Accepted dates that landed no rows still get a row per column.
    empty = [d for d in result.accepted if result.counts.get(d, 0) == 0]
    if not empty:
        return filled
    columns = [c for c in bronze.columns if c != "ingest_date"]
    zeros = spark.createDataFrame(
        [(d, c, 0) for d in empty for c in columns], "ingest_date date, column_name string, non_null bigint"
    )
    return filled.unionByName(zeros)


def nested_fill(bronze: DataFrame) -> DataFrame:
    """Per load date: products elements (NULL elements included), elements
    with a color and elements with a quantity."""
    el = F.col("el")

    def has(field: str):
        return F.count(F.when(el.isNotNull() & el[field].isNotNull(), F.lit(1)))

    element_fields = set()
    products_type = dict((f.name, f.dataType) for f in bronze.schema.fields).get("products")
    if isinstance(products_type, T.ArrayType) and isinstance(products_type.elementType, T.StructType):
        element_fields = set(products_type.elementType.fieldNames())
    exploded = bronze.select("ingest_date", F.explode("products").alias("el"))
    zero = F.lit(0).cast("bigint")
    return exploded.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("elements"),
        (has("color") if "color" in element_fields else zero).alias("with_color"),
        (has("quantity") if "quantity" in element_fields else zero).alias("with_quantity"),
    )


def run_nested_field_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run date; count products elements with color per date."""
    lake, result = _loaded_bronze(spark, folder, "nested")
    bronze = spark.table(lake.bronze.name).where(F.col("ingest_date").isin(result.accepted))
    return nested_fill(bronze)


def run_page_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: pages, loadable and quarantined pages, records, and
    whether the date is rejected by the retyping rule.  The bodies are
    parsed once and cached for both the counts and the retyping fold."""
    lake = new_lake(spark, folder, "summary")
    pages = read_table(spark, folder, "api_pages")
    parsed = with_payload(pages).select("run_date", "reason", "records").persist()
    try:
        _, _, rejected = m.bronze_drift(spark, lake, pages, parsed=parsed)
        summary = parsed.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("good_pages"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("quarantined_pages"),
            F.coalesce(F.sum(F.when(F.col("records").isNotNull(), F.size("records"))), F.lit(0))
            .cast("bigint")
            .alias("records"),
        )
        # The rejected dates are a handful of rows known on the driver.
        rejected_dates = spark.createDataFrame([(d,) for d in rejected], "d date")
        out = summary.join(F.broadcast(rejected_dates), F.col("run_date") == F.col("d"), "left").select(
            "run_date",
            "pages",
            "good_pages",
            "quarantined_pages",
            "records",
            F.col("d").isNotNull().alias("rejected"),
        )
        # One row per run date: materialized so the cached parse can be released.
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        parsed.unpersist()


def conform_posts(spark: SparkSession, pages: DataFrame, declared: list[tuple[str, T.DataType]]) -> DataFrame:
    """Records of ``/posts`` pages conformed by name to the declared bronze
    columns; a field the table lacks fails instead of being dropped."""
    posts = page_records(
        pages.where(F.col("endpoint").startswith("/posts")), keep=("run_date",)
    )
    seen = FlatSchema.of(infer_record_type(posts))
    names = {n for n, _ in declared}
    extra = [n for n in seen.columns if n not in names]
    if extra:
        raise ValueError(f"post records hold fields the bronze table lacks: {extra}")
    return posts.select(
        *[
            (F.col("run_date") if n == "ingest_date" else extract_column(F.col("record"), (n,), t)).alias(n)
            for n, t in declared
        ]
    )


def run_conform_posts_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, folder, "posts")
    return conform_posts(spark, read_table(spark, folder, "api_pages"), lake.columns("bronze_orders"))


# ---------------------------------------------------- silver, gold, history

ERASE_CUSTOMERS_SQL = """
WITH bronze AS (SELECT userId, ingest_date FROM posts UNION ALL SELECT userId, ingest_date FROM carts),
lines AS (SELECT userId, ingest_date FROM (SELECT userId, ingest_date, UNNEST(products) FROM carts)),
held AS (SELECT 'bronze' AS layer, * FROM bronze UNION ALL SELECT 'silver', * FROM lines UNION ALL SELECT 'gold', * FROM lines)
SELECT layer, ingest_date, count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE userId = '999')::BIGINT AS erased_rows,
       count(*) FILTER (WHERE userId IS DISTINCT FROM '999')::BIGINT AS remaining_rows
FROM held GROUP BY ALL
"""


def _carts_in_bronze(spark: SparkSession, folder: str, label: str, **kw) -> m.Lake:
    lake = new_lake(spark, folder, label, **kw)
    m.land_bronze_batch(spark, lake, read_table(spark, folder, "carts"))
    return lake


def run_silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the cart records (as bronze) to the silver table, read back."""
    lake = _carts_in_bronze(spark, folder, "silver")
    m.promote_silver(spark, lake)
    return spark.table(lake.silver.name).select(*SILVER_COLUMNS)


def run_record_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """The silver history rows of promoting every cart date."""
    lake = _carts_in_bronze(spark, folder, "history")
    m.promote_silver(spark, lake)
    return read_history(spark, lake.history).where(
        F.col("table_name") == lake.silver.history_name
    ).select(*HISTORY_SCHEMA.fieldNames())


def run_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all silver dates, republish the newest, read gold back."""
    lake = _carts_in_bronze(spark, folder, "gold", publish=True)
    m.promote_silver(spark, lake)
    m.publish_gold(spark, lake)
    newest = spark.table(lake.silver.name).agg(F.max("ingest_date")).first()[0]
    if newest is not None:
        m.publish_gold(spark, lake, force=[newest])
    return m.read_gold(spark, lake)


def _page_dates(pages: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in pages.select("run_date").distinct().collect())


def run_daily_medallion_run(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Gold rows of one daily run after all earlier dates were loaded.

    Without ``run_date`` the newest run date of the captures is used.
    """
    lake = new_lake(spark, folder, "daily", publish=True)
    pages = read_table(spark, folder, "api_pages")
    dates = _page_dates(pages)
    day = run_date or dates[-1]
    earlier = [d for d in dates if d < day]
    if earlier:
        m.backfill(spark, lake, pages, last=earlier[-1])
    m.run_dates(spark, lake, pages, [day])
    return m.read_gold(spark, lake, [day])


def run_backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows after catching up every run date of the captures."""
    lake = new_lake(spark, folder, "backfill", publish=True)
    m.backfill(spark, lake, read_table(spark, folder, "api_pages"))
    return m.read_gold(spark, lake)


def run_add_fields_to_gold(spark: SparkSession, folder: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Gold after catching up every run date and then adding bronze fields to it:
    by default each product's color and the city that the order ships to."""
    fields = fields or {"color": "products.color", "shipping_city": "shipping.address.city"}
    lake = new_lake(spark, folder, "fields", publish=True)
    m.backfill(spark, lake, read_table(spark, folder, "api_pages"))
    add_fields(spark, lake, fields)
    return spark.table(lake.gold_target().table.name).select(*SILVER_COLUMNS, *fields)


def run_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every run date of the captures, then reconcile the layers."""
    from lakecart.plans.reconciliation import layer_reconciliation

    lake = new_lake(spark, folder, "reconcile", publish=True)
    m.backfill(spark, lake, read_table(spark, folder, "api_pages"))
    return layer_reconciliation(spark, lake)


def run_catch_up_late_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after one run per day of fetching, each with the pages fetched by then."""
    lake = new_lake(spark, folder, "late_pages", publish=True)
    load_arrivals(spark, lake, read_table(spark, folder, "api_pages"))
    return m.read_gold(spark, lake)


def run_restore_earlier_version(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 1, 23)) -> DataFrame:
    """Gold after the runs of all days of fetching, put back to the end of ``day``."""
    lake = new_lake(spark, folder, "versions", publish=True, keep_versions=True)
    load_arrivals(spark, lake, read_table(spark, folder, "api_pages"))
    restore(spark, lake, day)
    return m.read_gold(spark, lake)


def run_daily_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """How the bronze, silver and gold jobs of every run date ended."""
    lake = new_lake(spark, folder, "jobs", publish=True)
    return run_jobs(spark, lake, read_table(spark, folder, "api_pages"))


def run_erase_customers(spark: SparkSession, folder: str, customer_ids: tuple[str, ...] = ("999",)) -> DataFrame:
    """Fill all three layers from the stored posts and carts, then delete the customers."""
    lake = new_lake(spark, folder, "erasure", publish=True)
    m.land_bronze_batch(spark, lake, run_evolve_bronze_union(spark, folder))
    m.promote_silver(spark, lake)
    m.publish_gold(spark, lake)
    return erase_customers(spark, lake, list(customer_ids))


def run_publish_checked_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Which load dates of the carts reach gold, and why the others are held back."""
    return publish_checked(spark, _carts_in_bronze(spark, folder, "checked", publish=True))


def run_repair_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Fill all layers from the carts, then leave one copy of each repeated batch."""
    lake = _carts_in_bronze(spark, folder, "repair", publish=True)
    m.promote_silver(spark, lake)
    m.publish_gold(spark, lake)
    return repair_repeated_loads(spark, lake)


class StopRun(RuntimeError):
    """Raised by a step hook to stop a run part way."""


def run_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a backfill after a chunk's bronze write, before its history
    rows, then start the same backfill again with ``resume``.

    The backfill is cut into about three chunks so the stop falls after
    the first chunk has completed.
    """
    lake = new_lake(spark, folder, "resume", publish=True)
    pages = read_table(spark, folder, "api_pages")
    budget = pages.count() // 3 + 1
    seen = {"bronze_write": 0}

    def stop_second_chunk(step: str, dates: list) -> None:
        if step == "bronze_write":
            seen["bronze_write"] += 1
            if seen["bronze_write"] == 2:
                raise StopRun(f"stopped after bronze write of {len(dates)} dates")

    try:
        m.backfill(spark, lake, pages, max_pages_per_chunk=budget, on_step=stop_second_chunk)
    except StopRun:
        pass
    m.backfill(spark, lake, pages, max_pages_per_chunk=budget, resume=True)
    return m.read_gold(spark, lake)


# ------------------------------------------------------------ table modes

CREATE_TABLE_IF_MISSING_SQL = """
WITH cols AS (
  SELECT table_name, count(DISTINCT position)::INT AS column_count
  FROM table_schemas GROUP BY table_name),
lines AS (SELECT count(*) AS n FROM carts, UNNEST(products))
SELECT table_name, column_count,
       (CASE WHEN table_name = 'silver_orders' THEN (SELECT n FROM lines) ELSE 0 END)::BIGINT AS row_count
FROM cols
"""


def run_create_table_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Create the declared tables, load silver, request creation again."""
    lake = new_lake(spark, folder, "create")
    lake.ensure_database(spark)
    declared = m.declared_from_table_schemas(read_table(spark, folder, "table_schemas"))
    refs = {}
    for name, cols in declared.items():
        ref = tables.TableRef(
            name=f"{lake.database}.{name}",
            location=f"{lake.root}/{name}",
            partition_by=tuple(n for n, _, part in cols if part),
            label=name,
        )
        refs[name] = ref
        tables.create_if_missing(spark, ref, [(n, m.TYPE_NAMES[t]) for n, t, _ in cols])
    if "silver_orders" in refs:
        tables.append(spark, refs["silver_orders"], cart_lines(read_table(spark, folder, "carts")))
    for name, cols in declared.items():
        tables.create_if_missing(spark, refs[name], [(n, m.TYPE_NAMES[t]) for n, t, _ in cols])
    parts = [
        spark.table(ref.name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(spark.table(ref.name).columns)).alias("column_count"),
            "row_count",
        )
        for name, ref in refs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


PARTITIONED_APPEND_SQL = """
SELECT ingest_date, (2 * count(*))::BIGINT AS row_count FROM carts GROUP BY ingest_date
"""


def run_partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every cart row twice to a date-partitioned table."""
    lake = new_lake(spark, folder, "append")
    lake.ensure_database(spark)
    carts = read_table(spark, folder, "carts")
    ref = lake.bronze
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in carts.schema.fields])
    tables.append(spark, ref, carts)
    tables.append(spark, ref, carts)
    return spark.table(ref.name).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))


IDEMPOTENT_LOAD_SQL = """
SELECT ingest_date, count(*)::BIGINT AS row_count FROM carts
WHERE ingest_date < (SELECT max(ingest_date) FROM carts) GROUP BY ingest_date
"""


def run_idempotent_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every date's batch twice, then the newest date once more with
    no rows; show the rows each date holds."""
    lake = new_lake(spark, folder, "idempotent")
    lake.ensure_database(spark)
    carts = read_table(spark, folder, "carts")
    ref = lake.bronze
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in carts.schema.fields])
    dates = sorted(r[0] for r in carts.select("ingest_date").distinct().collect())
    tables.replace_dates(spark, ref, carts, dates)
    tables.replace_dates(spark, ref, carts, dates)
    if dates:
        tables.replace_dates(spark, ref, carts.limit(0), [dates[-1]])
    return spark.table(ref.name).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))
