"""Reports over the load-history table: newest snapshot per table, one
table's history, reloads, freshness, gold-to-bronze lineage and the dates
still waiting for promotion.

Table names are ``<namespace>.<layer>_orders``.  The history grows by a few
rows per table and day, so these are small jobs at any data volume; all
per-table choices use ``max_by`` on ``(committed_at, snapshot_id)``, which
makes "newest" deterministic when commit times tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.sources.files import read_table

HISTORY_COLUMNS = [
    "snapshot_id",
    "table_name",
    "committed_at",
    "operation",
    "ingest_date",
    "added_records",
    "source_snapshot_id",
]

# Layers in promotion order: each table is built from the one before it.
PROMOTIONS = [("bronze_orders", "silver_orders"), ("silver_orders", "gold_orders")]


def _newest_key() -> Column:
    return F.struct("committed_at", "snapshot_id")


def namespace_of(table_name: Column) -> Column:
    """The text before the last dot of a table name."""
    return F.regexp_extract(table_name, r"^(.*)\.[^.]*$", 1)


def layer_of(table_name: Column) -> Column:
    """The text after the last dot of a table name."""
    return F.substring_index(table_name, ".", -1)


# ---------------------------------------------------------- latest snapshot

LATEST_SNAPSHOT_SQL = """
SELECT table_name, arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id,
       max(committed_at) AS committed_at
FROM load_history GROUP BY table_name
"""


def latest_snapshot(history: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per table (or for one exact name), the newest committed snapshot.

    A name without history gives no row.
    """
    h = history if table_name is None else history.where(F.col("table_name") == F.lit(table_name))
    return h.groupBy("table_name").agg(
        F.max_by(F.struct("snapshot_id", "committed_at"), _newest_key()).alias("s")
    ).select("table_name", "s.snapshot_id", "s.committed_at")


def run_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshot(read_table(spark, folder, "load_history"))


# --------------------------------------------------------- snapshot history

DEFAULT_AUDIT_TABLE = "lake.shop_000000.silver_orders"

SNAPSHOT_HISTORY_SQL = f"""
SELECT snapshot_id, table_name, committed_at, operation, ingest_date, added_records,
       source_snapshot_id
FROM load_history WHERE table_name = '{DEFAULT_AUDIT_TABLE}'
"""


def snapshot_history(history: DataFrame, table_name: str) -> DataFrame:
    """Every history row of one table (exact name), unchanged."""
    return history.where(F.col("table_name") == F.lit(table_name)).select(*HISTORY_COLUMNS)


def run_snapshot_history(spark: SparkSession, folder: str, table_name: str = DEFAULT_AUDIT_TABLE) -> DataFrame:
    return snapshot_history(read_table(spark, folder, "load_history"), table_name)


# ------------------------------------------------------------- reload audit

RELOAD_AUDIT_SQL = """
SELECT table_name, ingest_date, count(*)::BIGINT AS commits,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at,
       arg_max(snapshot_id, (committed_at, snapshot_id)) AS last_snapshot_id
FROM load_history GROUP BY table_name, ingest_date HAVING count(*) > 1
"""


def reload_audit(history: DataFrame) -> DataFrame:
    """Table dates committed more than once, with first and latest commit."""
    return (
        history.groupBy("table_name", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.min("committed_at").alias("first_committed_at"),
            F.max("committed_at").alias("last_committed_at"),
            F.max_by("snapshot_id", _newest_key()).alias("last_snapshot_id"),
        )
        .where(F.col("commits") > 1)
    )


def run_reload_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reload_audit(read_table(spark, folder, "load_history"))


# ---------------------------------------------------------- table freshness

TABLE_FRESHNESS_SQL = """
WITH t AS (
  SELECT table_name, regexp_extract(table_name, '^(.*)\\.[^.]*$', 1) AS ns,
         max(ingest_date) AS latest_ingest_date,
         count(DISTINCT ingest_date)::BIGINT AS loaded_dates,
         max(committed_at) AS last_committed_at
  FROM load_history GROUP BY table_name)
SELECT table_name, latest_ingest_date, loaded_dates, last_committed_at,
       (max(latest_ingest_date) OVER (PARTITION BY ns) - latest_ingest_date)::INT AS days_behind
FROM t
"""


def table_freshness(history: DataFrame) -> DataFrame:
    """Per table: newest load date, loaded dates, last commit, and how many
    days it trails the most current table of its namespace."""
    per_table = history.groupBy("table_name").agg(
        F.max("ingest_date").alias("latest_ingest_date"),
        F.count_distinct("ingest_date").alias("loaded_dates"),
        F.max("committed_at").alias("last_committed_at"),
    ).withColumn("ns", namespace_of(F.col("table_name")))
    per_ns = per_table.groupBy("ns").agg(F.max("latest_ingest_date").alias("ns_latest"))
    return per_table.join(per_ns, "ns").select(
        "table_name",
        "latest_ingest_date",
        "loaded_dates",
        "last_committed_at",
        F.datediff("ns_latest", "latest_ingest_date").cast("int").alias("days_behind"),
    )


def run_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return table_freshness(read_table(spark, folder, "load_history"))


# --------------------------------------------------------- snapshot lineage

SNAPSHOT_LINEAGE_SQL = """
WITH g AS (SELECT * FROM load_history WHERE table_name LIKE '%.gold_orders'),
b_newest AS (
  SELECT table_name, ingest_date, max((committed_at, snapshot_id)) AS k
  FROM load_history GROUP BY table_name, ingest_date)
SELECT g.snapshot_id AS gold_snapshot_id, g.table_name, g.ingest_date,
       s.snapshot_id AS silver_snapshot_id, b.snapshot_id AS bronze_snapshot_id,
       CASE WHEN b.snapshot_id IS NULL THEN TRUE
            WHEN n.k IS NOT NULL AND n.k > (b.committed_at, b.snapshot_id) THEN TRUE
            ELSE FALSE END AS stale
FROM g
LEFT JOIN load_history s ON s.snapshot_id = g.source_snapshot_id
LEFT JOIN load_history b ON b.snapshot_id = s.source_snapshot_id
LEFT JOIN b_newest n ON n.table_name = regexp_extract(g.table_name, '^(.*)\\.[^.]*$', 1) || '.bronze_orders'
                    AND n.ingest_date = g.ingest_date
"""


def snapshot_lineage(history: DataFrame) -> DataFrame:
    """Each gold publication traced to its silver and bronze loads.

    ``stale`` marks publications with no bronze load behind them, or whose
    bronze load has since been superseded for the same date in the
    namespace.
    """
    h = history.select("snapshot_id", "table_name", "committed_at", "ingest_date", "source_snapshot_id")
    gold = h.where(F.col("table_name").endswith(".gold_orders")).alias("g")
    silver = h.select(
        F.col("snapshot_id").alias("s_id"), F.col("source_snapshot_id").alias("s_src")
    )
    bronze = h.select(
        F.col("snapshot_id").alias("b_id"), F.col("committed_at").alias("b_at")
    )
    newest = (
        h.groupBy("table_name", "ingest_date")
        .agg(F.max(_newest_key()).alias("n_key"))
        .select(
            F.col("table_name").alias("n_table"),
            F.col("ingest_date").alias("n_date"),
            "n_key",
        )
    )
    traced = (
        gold.join(silver, F.col("g.source_snapshot_id") == F.col("s_id"), "left")
        .join(bronze, F.col("s_src") == F.col("b_id"), "left")
        .withColumn("bronze_table", F.concat(namespace_of(F.col("g.table_name")), F.lit(".bronze_orders")))
        .join(
            newest,
            (F.col("bronze_table") == F.col("n_table")) & F.col("g.ingest_date").eqNullSafe(F.col("n_date")),
            "left",
        )
    )
    superseded = F.col("n_key").isNotNull() & (
        F.col("n_key") > F.struct(F.col("b_at").alias("committed_at"), F.col("b_id").alias("snapshot_id"))
    )
    return traced.select(
        F.col("g.snapshot_id").alias("gold_snapshot_id"),
        F.col("g.table_name").alias("table_name"),
        F.col("g.ingest_date").alias("ingest_date"),
        F.col("s_id").alias("silver_snapshot_id"),
        F.col("b_id").alias("bronze_snapshot_id"),
        (F.col("b_id").isNull() | F.coalesce(superseded, F.lit(False))).alias("stale"),
    )


def run_snapshot_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_lineage(read_table(spark, folder, "load_history"))


# ----------------------------------------------------- incremental promotion

INCREMENTAL_PROMOTION_SQL = """
WITH h AS (
  SELECT *, regexp_extract(table_name, '^(.*)\\.[^.]*$', 1) AS ns,
         regexp_extract(table_name, '[^.]*$', 0) AS layer
  FROM load_history),
newest AS (
  SELECT table_name, ns, layer, ingest_date,
         arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id,
         arg_max(source_snapshot_id, (committed_at, snapshot_id)) AS source_snapshot_id
  FROM h WHERE layer IN ('bronze_orders', 'silver_orders', 'gold_orders')
  GROUP BY table_name, ns, layer, ingest_date),
src AS (
  SELECT *, CASE layer WHEN 'bronze_orders' THEN ns || '.silver_orders'
                       ELSE ns || '.gold_orders' END AS target_table
  FROM newest WHERE layer IN ('bronze_orders', 'silver_orders') AND ns <> '')
SELECT src.table_name AS source_table, src.target_table, src.ingest_date,
       src.snapshot_id AS source_snapshot_id
FROM src LEFT JOIN newest t
  ON t.table_name = src.target_table AND t.ingest_date = src.ingest_date
WHERE t.table_name IS NULL OR t.source_snapshot_id IS DISTINCT FROM src.snapshot_id
"""


def newest_per_date(history: DataFrame) -> DataFrame:
    """The newest history row of each table and load date."""
    return history.groupBy("table_name", "ingest_date").agg(
        F.max_by(F.struct("snapshot_id", "source_snapshot_id", "committed_at"), _newest_key()).alias("n")
    ).select("table_name", "ingest_date", "n.snapshot_id", "n.source_snapshot_id", "n.committed_at")


def incremental_promotion(history: DataFrame) -> DataFrame:
    """Source table dates whose newest load the next layer has not taken.

    A date is pending when the target has no row for it, or the target's
    newest row names a different (or no) source snapshot.  The dates are a
    join on (table, date) of two per-date reductions of the history.
    """
    layer = layer_of(F.col("table_name"))
    ns = namespace_of(F.col("table_name"))
    target_of = F.when(layer == "bronze_orders", F.concat(ns, F.lit(".silver_orders"))).when(
        layer == "silver_orders", F.concat(ns, F.lit(".gold_orders"))
    )
    # A layer's neighbours are known by their common namespace only.
    known = history.where(layer.isin("bronze_orders", "silver_orders", "gold_orders") & (ns != ""))
    newest = newest_per_date(known)
    sources = newest.where(target_of.isNotNull()).select(
        F.col("table_name").alias("source_table"),
        target_of.alias("target_table"),
        "ingest_date",
        F.col("snapshot_id").alias("source_snapshot_id"),
    )
    targets = newest.select(
        F.col("table_name").alias("t_table"),
        F.col("ingest_date").alias("t_date"),
        F.col("source_snapshot_id").alias("t_source"),
    )
    joined = sources.join(
        targets,
        (F.col("target_table") == F.col("t_table")) & (F.col("ingest_date") == F.col("t_date")),
        "left",
    )
    pending = F.col("t_table").isNull() | ~F.col("t_source").eqNullSafe(F.col("source_snapshot_id"))
    return joined.where(pending).select("source_table", "target_table", "ingest_date", "source_snapshot_id")


def run_incremental_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_promotion(read_table(spark, folder, "load_history"))
