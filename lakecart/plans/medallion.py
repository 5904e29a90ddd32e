"""The daily jobs: API pages -> bronze -> silver -> gold, with load history.

* :func:`load_bronze` lands the records of good pages for a set of run
  dates, oldest first.  The record types of every date come from one
  distributed aggregation; the table's schema is then folded forward date
  by date on the driver (a few short type strings): new fields become
  nullable columns, fields inside array elements widen the element struct,
  and a date holding text where the table keeps a number is rejected whole.
  All accepted dates are then written in one job that replaces exactly
  those dates.
* :func:`promote_silver` explodes the bronze dates whose newest load silver
  has not taken into line items and replaces those silver dates.
* :func:`publish_gold` copies silver dates not yet published to the
  warehouse target, only when publishing is on.
* :func:`run_dates` chains the three for one or many run dates; rerunning
  it after a failure at any point repairs the partial writes, because every
  layer replaces whole dates and history rows are written last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.keyed import leaf_types_by
from lakecart.operators.lines import DEFAULT_UNIT_PRICE, SILVER_COLUMNS, cart_lines
from lakecart.operators.misfits import MISFITS_DDL, fitting, misfits
from lakecart.operators.schema import (
    ColumnNameCollision,
    FlatSchema,
    can_store,
    extract_column,
    flatten_type,
    names_in_records,
    parse_variant_schema,
    record_type_texts_by,
    storage_type,
    type_text,
    widen,
    with_new_names,
)
from lakecart.plans import history as hist
from lakecart.plans import versions
from lakecart.sources import tables
from lakecart.sources.listings import complete_pages, land_listings
from lakecart.sources.pages import json_path, page_records, with_payload
from lakecart.sources.rest import fetch_and_land, land_listing, read_landed
from lakecart.sources.tables import TableRef

TYPE_NAMES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

# Declared columns of the three layer tables, as in their DDL.
DEFAULT_DECLARED = {
    "bronze_orders": [
        ("userId", "string", False),
        ("id", "string", False),
        ("title", "string", False),
        ("body", "string", False),
        ("ingest_date", "date", True),
    ],
    "silver_orders": [
        ("order_id", "string", False),
        ("customer_id", "string", False),
        ("product_id", "string", False),
        ("quantity", "int", False),
        ("total_amount", "double", False),
        ("shipping_fee", "double", False),
        ("discount", "double", False),
        ("date", "string", False),
        ("ingest_date", "date", True),
    ],
    "gold_orders": [
        ("order_id", "string", False),
        ("customer_id", "string", False),
        ("product_id", "string", False),
        ("quantity", "int", False),
        ("total_amount", "double", False),
        ("shipping_fee", "double", False),
        ("discount", "double", False),
        ("date", "string", False),
        ("ingest_date", "date", False),
    ],
}

# Bronze columns that silver copies by name keep silver's declared type when
# they first appear (a first batch of whole-number fees would infer bigint).
COPIED_TO_SILVER = ("shipping_fee", "discount", "date")


def declared_from_table_schemas(table_schemas: DataFrame) -> dict[str, list[tuple[str, str, bool]]]:
    """Declared columns per table from a ``table_schemas`` frame.

    Rows repeated for the same table and position are copies; one is kept.
    The frame is a small, fixed catalog of column declarations.
    """
    rows = table_schemas.dropDuplicates(["table_name", "position"]).collect()
    out: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["position"])):
        out.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"], bool(r["is_partition"])))
    return out


@dataclass
class GoldTarget:
    """Where gold is published.

    ``table`` targets (any Spark file format) replace a republished date.
    ``fmt``/``options`` targets (e.g. a JDBC or warehouse connector) can
    only append, so a date already published is refused and reported.
    """

    table: TableRef | None = None
    fmt: str | None = None
    options: dict = field(default_factory=dict)


@dataclass
class Lake:
    """Locations and settings of one medallion deployment."""

    root: str
    database: str | None = None
    fmt: str = "parquet"
    unit_price: float = DEFAULT_UNIT_PRICE
    publish: bool = False
    gold: GoldTarget | None = None
    declared: dict = field(default_factory=lambda: dict(DEFAULT_DECLARED))
    #: Stands before the layer names in the load history; the promotion and
    #: lineage reports match layers by it and ignore names without one.
    namespace: str | None = None
    #: Whether objects with ever-changing keys become map columns of bronze.
    #: A table that has a map column is always loaded so.
    find_maps: bool = False
    #: Whether rows are kept when a later load replaces them, so that an
    #: earlier day can be read or restored.
    keep_versions: bool = False

    def ensure_database(self, spark: SparkSession) -> None:
        if self.database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")

    def ref(self, layer: str, partition_by: tuple[str, ...] = ("ingest_date",)) -> TableRef:
        name = f"{self.database}.{layer}" if self.database else layer
        label = f"{self.namespace}.{layer}" if self.namespace else layer
        return TableRef(
            name=name, location=f"{self.root}/{layer}", fmt=self.fmt, partition_by=partition_by, label=label
        )

    @property
    def bronze(self) -> TableRef:
        return self.ref("bronze_orders")

    @property
    def silver(self) -> TableRef:
        return self.ref("silver_orders")

    @property
    def quarantine(self) -> TableRef:
        return self.ref("quarantine_pages", partition_by=("run_date",))

    @property
    def rejections(self) -> TableRef:
        return self.ref("rejected_dates", partition_by=("run_date",))

    @property
    def history(self) -> TableRef:
        return hist.history_ref(self.root, "load_history", self.database)

    def gold_target(self) -> GoldTarget:
        # Gold is partitioned by load date here so a republished date can be
        # replaced; a connector target is append-only.
        return self.gold or GoldTarget(table=self.ref("gold_orders"))

    @property
    def gold_history_name(self) -> str:
        """The name under which published dates stand in the load history."""
        return (self.gold_target().table or self.ref("gold_orders")).history_name

    def columns(self, layer: str) -> list[tuple[str, T.DataType]]:
        return [(n, TYPE_NAMES[t]) for n, t, _ in self.declared[layer]]


@dataclass
class DriftRow:
    run_date: dt.date
    column_name: str
    change: str
    old_type: str | None
    new_type: str | None


@dataclass
class BronzeResult:
    accepted: list[dt.date]
    rejected: dict[dt.date, list[str]]
    drift: list[DriftRow]
    counts: dict[dt.date, int]
    #: The snapshot id of each date's own load; dates that loaded nothing have none.
    snapshots: dict[dt.date, int]
    #: The loaded rows as ``bronze_rows`` gives them.
    rows: DataFrame | None = None


Step = Callable[[str, list], None]


def _noop(step: str, dates: list) -> None:
    return None


def replace_layer_dates(spark: SparkSession, lake: Lake, ref: TableRef, rows: DataFrame, dates: list[dt.date], by_date: bool = False) -> dict[dt.date, int]:
    """``tables.replace_dates`` for a layer table, keeping what it replaces if the lake does so."""
    if lake.keep_versions:
        versions.keep(spark, lake, ref, dates)
    return tables.replace_dates(spark, ref, rows, dates, by_date=by_date)


# ------------------------------------------------------------------ bronze

def fold_schema(
    table: dict[str, tuple[tuple[str, ...], T.DataType]],
    per_date: dict[dt.date, FlatSchema],
    typed: dict[str, T.DataType],
    dates: list[dt.date],
    accept_retyped: bool = False,
) -> tuple[dict, list[dt.date], dict, list[DriftRow]]:
    """Fold the table schema forward over ``dates``, in their order.

    Returns the final ``{column: (key path, type)}``, accepted dates,
    ``{date: [retyped columns]}`` and the drift rows per date. Dates with
    retyped columns are rejected unless ``accept_retyped``; the columns keep
    their types in any case.
    """
    current = dict(table)
    accepted, rejected, drift = [], {}, []
    for d in dates:
        flat = per_date.get(d) or FlatSchema({})
        seen = flat.columns
        rows, retyped = [], []
        changes: dict[str, tuple[tuple[str, ...], T.DataType]] = {}
        for name, (path, t) in seen.items():
            if name not in current:
                target = typed.get(name, storage_type(t))
                rows.append(DriftRow(d, name, "added", None, type_text(t)))
                if not can_store(target, t):
                    retyped.append(name)
                changes[name] = (path, target)
            else:
                have = current[name][1]
                if not can_store(have, t):
                    retyped.append(name)
                    rows.append(DriftRow(d, name, "retyped", have.simpleString(), type_text(t)))
                wider = widen(have, t)
                if wider != have:
                    changes[name] = (current[name][0], wider)
        for name, (_, have) in current.items():
            if name not in seen:
                rows.append(DriftRow(d, name, "missing", have.simpleString(), None))
        drift.extend(rows)
        if retyped:
            rejected[d] = sorted(retyped)
        if accept_retyped or not retyped:
            accepted.append(d)
            current.update(changes)
    return current, accepted, rejected, drift


def flat_per_date(
    records: DataFrame, find_maps: bool = False, known_maps: set[str] = frozenset(), key: str = "run_date"
) -> tuple[dict, dict]:
    """Flattened record schema per run date (or other ``key``); dates whose
    records flatten two different JSON paths to one column name are returned
    apart, with the colliding name, to be rejected."""
    if find_maps or known_maps:
        leaves = leaf_types_by(records, key, known_maps)
    else:
        leaves = {d: flatten_type(parse_variant_schema(text)) for d, text in record_type_texts_by(records, key).items()}
    flats, collisions = {}, {}
    for d, types in leaves.items():
        try:
            flats[d] = FlatSchema.of_leaves(types)
        except ColumnNameCollision as err:
            collisions[d] = [err.column]
    return flats, collisions


def record_columns(spark: SparkSession, ref: TableRef) -> tuple[dict[str, str], dict[str, T.DataType]]:
    """The table's data columns by their names in the records, and their types."""
    types = {n: t for n, t in tables.table_columns(spark, ref) if n not in ref.partition_by}
    stored = names_in_records(list(types))
    return stored, {name: types[column] for name, column in stored.items()}


@dataclass
class Judgement:
    """Which loads bronze takes, and how it stores their records.

    Loads are named by their run date, or by any other key they were judged by.
    """

    #: ``{name in the records: (key path, type)}`` of all of bronze's data columns.
    columns: dict[str, tuple[tuple[str, ...], T.DataType]]
    #: The table column of each of these names.
    stored: dict[str, str]
    accepted: list
    rejected: dict[object, list[str]]
    #: Columns of accepted loads that hold values of the wrong type.
    retyped: dict[object, list[str]]
    drift: list[DriftRow]
    flats: dict[object, FlatSchema]

    def of_dates(self, loads: dict[dt.date, object]) -> Judgement:
        """The judgement on one load of each run date, given as ``{run_date: load}``."""
        dates = {load: d for d, load in loads.items()}
        pick = lambda by_load: {dates[x]: v for x, v in by_load.items() if x in dates}
        flats = pick(self.flats)
        paths = {n: path for flat in flats.values() for n, (path, _) in flat.columns.items()}
        return Judgement(
            {n: (paths.get(n, path), t) for n, (path, t) in self.columns.items()},
            self.stored,
            [dates[x] for x in self.accepted if x in dates],
            pick(self.rejected),
            pick(self.retyped),
            [replace(r, run_date=dates[r.run_date]) for r in self.drift if r.run_date in dates],
            flats,
        )


def judge_loads(
    spark: SparkSession, lake: Lake, records: DataFrame, loads: list, key: str = "run_date", accept_retyped: bool = False
) -> Judgement:
    """Judge ``loads`` in their order by the types of their records, and give
    bronze the columns and nested fields that the accepted ones bring.

    ``key`` names the load of each of the ``records``.
    """
    ref = lake.bronze
    stored, have = record_columns(spark, ref)
    flats, collisions = flat_per_date(records, lake.find_maps, {n for n, t in have.items() if isinstance(t, T.MapType)}, key)
    known = {}
    for flat in flats.values():
        known.update(flat.columns)
    start = {n: (known[n][0] if n in known else tuple(n.split(".")), t) for n, t in have.items()}
    typed = {n: t for n, t in lake.columns("silver_orders") if n in COPIED_TO_SILVER}
    final, accepted, rejected, drift = fold_schema(start, flats, typed, [x for x in loads if x not in collisions], accept_retyped)
    retyped, rejected = (rejected, {}) if accept_retyped else ({}, rejected)
    rejected = dict(sorted({**rejected, **collisions}.items()))

    stored = with_new_names(stored, list(final), ref.partition_by)
    new_cols = [(stored[n], t) for n, (_, t) in final.items() if n not in start]
    widened = [n for n in start if final[n][1] != start[n][1]]
    if widened:
        cols = [(stored[n], final[n][1]) for n in start] + new_cols + [(c, T.DateType()) for c in ref.partition_by]
        tables.replace_definition(spark, ref, cols)
    else:
        tables.add_columns(spark, ref, new_cols)
    return Judgement(final, stored, accepted, rejected, retyped, drift, flats)


def load_bronze(
    spark: SparkSession,
    lake: Lake,
    pages: DataFrame,
    run_dates: list[dt.date],
    on_step: Step = _noop,
    in_given_order: bool = False,
    set_misfits_aside: bool = False,
    judged: Judgement | None = None,
) -> BronzeResult:
    """Land the good pages of ``run_dates`` in bronze, oldest date first.

    The first date to bring a field decides its type. With ``in_given_order``
    the dates count in the order of ``run_dates`` instead.

    Each accepted date is replaced as a whole (a rerun never appends a
    second copy); a rejected date, or one without a good page, leaves the
    table unchanged.  Failed pages
    of the dates are stored in the quarantine table with their reason and
    body.  History rows are written after the data.

    With ``set_misfits_aside`` a date isn't rejected for values of the wrong
    type. Only those values read NULL, and the table ``values_set_aside``
    keeps them with their page, position, column and text.

    ``judged`` is the judgement on these loads if they were judged before.
    """
    run_dates = list(dict.fromkeys(run_dates)) if in_given_order else sorted(set(run_dates))
    ref = lake.bronze
    lake.ensure_database(spark)
    tables.create_if_missing(spark, ref, lake.columns("bronze_orders"))
    pages_of = pages.where(F.col("run_date").isin(run_dates))

    # Cache only what the later steps read: the records of good pages and
    # the body of failed pages (kept in quarantine), not the parsed payload.
    parsed = (
        with_payload(pages_of)
        .select(
            "page_id",
            "endpoint",
            "run_date",
            "fetched_at",
            "http_status",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
            "records",
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "page_id", "endpoint", "fetched_at", "http_status", "reason", "body", "run_date"
        )
        qref = lake.quarantine
        tables.create_if_missing(spark, qref, [(f.name, f.dataType) for f in bad.schema.fields])
        tables.replace_dates(spark, qref, bad, run_dates, date_col="run_date", count_rows=False)
        on_step("quarantine", run_dates)

        records = parsed.where(F.col("reason").isNull()).select(
            "page_id", "run_date", F.posexplode("records").alias("position", "record")
        )
        if judged is None:
            judged = judge_loads(spark, lake, records, run_dates, accept_retyped=set_misfits_aside)
        accepted, rejected, drift = judged.accepted, judged.rejected, judged.drift
        record_rejections(spark, lake, drift, rejected, run_dates)
        on_step("bronze_schema", run_dates)

        # A date without a single good page tells nothing of its records, so
        # what an earlier load wrote for it stays. An empty array does count.
        answered = {r[0] for r in parsed.where(F.col("reason").isNull()).select("run_date").distinct().collect()}
        loaded = [d for d in accepted if d in answered]
        counts: dict[dt.date, int] = {}
        rows = bronze_rows(records.where(F.col("run_date").isin(loaded)), judged.columns, judged.stored, judged.retyped)
        if loaded:
            if set_misfits_aside:
                store_misfits(spark, lake, rows, loaded)
            counts = replace_layer_dates(spark, lake, ref, rows.drop(*BESIDE_THE_ROW), loaded)
        on_step("bronze_write", accepted)
        ids = hist.record_loads(spark, lake.history, [hist.Load(ref.history_name, d, counts.get(d, 0)) for d in loaded])
        on_step("bronze_history", accepted)
        return BronzeResult(accepted, rejected, drift, counts, dict(zip(loaded, ids)), rows)
    finally:
        parsed.unpersist()


# What bronze_rows gives beside the columns of bronze.
BESIDE_THE_ROW = ("_page_id", "_position", "_misfits")


def bronze_rows(records: DataFrame, columns: dict, stored: dict[str, str], retyped: dict[dt.date, list[str]]) -> DataFrame:
    """Records as rows of bronze, with their page, position and values set aside.

    Only the ``retyped`` columns of a date are judged value by value.
    """
    record, run_date = F.col("record"), F.col("run_date")
    out, aside = [], []
    for name, (path, dtype) in columns.items():
        value = extract_column(record, path, dtype)
        dates = [d for d, names in retyped.items() if name in names]
        if dates:
            sent = F.try_variant_get(record, json_path(list(path)), "variant")
            value = F.when(run_date.isin(dates), fitting(sent, dtype)).otherwise(value)
            aside.append(F.when(run_date.isin(dates), misfits(sent, dtype, name)).otherwise(F.array().cast(MISFITS_DDL)))
        out.append(value.alias(stored[name]))
    beside = [F.col("page_id"), F.col("position"), F.concat(F.array().cast(MISFITS_DDL), *aside)]
    return records.select(*out, run_date.alias("ingest_date"), *[c.alias(n) for c, n in zip(beside, BESIDE_THE_ROW)])


def store_misfits(spark: SparkSession, lake: Lake, rows: DataFrame, dates: list[dt.date]) -> None:
    """Replace the dates' rows in ``values_set_aside``, one per value."""
    values = rows.select(
        F.col("_page_id").alias("page_id"), F.col("_position").alias("position"), F.inline("_misfits"), F.col("ingest_date").alias("run_date")
    )
    ref = lake.ref("values_set_aside", partition_by=("run_date",))
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in values.schema.fields])
    tables.replace_dates(spark, ref, values, dates, date_col="run_date", count_rows=False)


def load_rejected_dates(spark: SparkSession, lake: Lake, pages: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Load dates that were rejected for values of the wrong type, through all layers.

    Takes every date in ``rejected_dates`` by default. Returns the loaded bronze
    rows with ``set_aside``, the number of values that each lost. They are worked out
    anew from ``pages`` when read.
    """
    if dates is None:
        tables.create_if_missing(spark, lake.rejections, [(f.name, f.dataType) for f in REJECTION_SCHEMA.fields])
        dates = [r[0] for r in spark.table(lake.rejections.name).select("run_date").distinct().collect()]
    result = load_bronze(spark, lake, pages, dates, set_misfits_aside=True)
    promote_silver(spark, lake, dates)
    publish_gold(spark, lake, dates)
    return result.rows.withColumn("set_aside", F.size("_misfits")).drop(*BESIDE_THE_ROW)


REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("batch_type", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def record_rejections(
    spark: SparkSession,
    lake: Lake,
    drift: list[DriftRow],
    rejected: dict[dt.date, list[str]],
    run_dates: list[dt.date],
) -> None:
    """Store why each rejected run date was refused, one row per column.

    The run dates of this load are replaced, so a date accepted on a rerun
    loses its old rejection rows.
    """
    types = {(r.run_date, r.column_name): (r.old_type, r.new_type) for r in drift if r.change == "retyped"}
    rows = [
        (col, *types.get((d, col), (None, None)), d) for d, cols in sorted(rejected.items()) for col in cols
    ]
    ref = lake.rejections
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in REJECTION_SCHEMA.fields])
    tables.replace_dates(
        spark, ref, spark.createDataFrame(rows, REJECTION_SCHEMA), run_dates, date_col="run_date", count_rows=False
    )


# ------------------------------------------------------------------ silver

@dataclass
class SilverResult:
    """Rows written per promoted date, and the snapshot id of each date's own load."""

    written: dict[dt.date, int]
    snapshots: dict[dt.date, int]


FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("bronze_field", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)


def fields_table(spark: SparkSession, lake: Lake) -> TableRef:
    """The table of bronze fields that silver takes beside its declared columns."""
    ref = lake.ref("added_fields", partition_by=())
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in FIELDS_SCHEMA.fields])
    return ref


def added_fields(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """``{silver column: bronze field}`` of the fields added so far."""
    lake.ensure_database(spark)
    return {r.column_name: r.bronze_field for r in spark.table(fields_table(spark, lake).name).orderBy("added_at", "column_name").collect()}


def promote_silver(
    spark: SparkSession, lake: Lake, dates: list[dt.date] | None = None, on_step: Step = _noop, rebuild: bool = False
) -> SilverResult:
    """Explode the pending bronze dates into silver line items.

    Pending dates are those whose newest bronze load silver was not built
    from (new or reloaded).  The bronze read is pruned to those partitions;
    the line items are written by name in silver's declared order and
    types, replacing each pending date.  With ``rebuild`` all of ``dates``
    that bronze holds are built again.
    """
    sref = lake.silver
    lake.ensure_database(spark)
    tables.create_if_missing(spark, sref, lake.columns("silver_orders"))
    history = hist.read_history(spark, lake.history)
    if rebuild:
        pending = {d: row[0] for d, row in hist.newest_by_date(history, lake.bronze.history_name).items() if dates is None or d in dates}
    else:
        pending = hist.pending_dates(history, lake.bronze.history_name, sref.history_name, dates)
    if not pending:
        return SilverResult({}, {})
    fields = added_fields(spark, lake)
    bronze = spark.table(lake.bronze.name).where(F.col("ingest_date").isin(list(pending)))
    if "products" in bronze.columns:
        lines = cart_lines(bronze, lake.unit_price, fields)
    else:
        lines = spark.createDataFrame([], spark.table(sref.name).schema)
    counts = replace_layer_dates(spark, lake, sref, lines.select(*SILVER_COLUMNS, *fields), list(pending), by_date=True)
    on_step("silver_write", list(pending))
    ids = hist.record_loads(spark, lake.history, [hist.Load(sref.history_name, d, counts[d], pending[d]) for d in pending])
    on_step("silver_history", list(pending))
    return SilverResult(counts, dict(zip(pending, ids)))


# -------------------------------------------------------------------- gold

@dataclass
class GoldResult:
    published: dict[dt.date, int]
    refused: list[dt.date]
    silver_snapshot: int | None
    #: The newest silver load of each date, which gold now holds if publishing is on.
    silver_snapshots: dict[dt.date, int] = field(default_factory=dict)


def publish_gold(
    spark: SparkSession,
    lake: Lake,
    dates: list[dt.date] | None = None,
    on_step: Step = _noop,
    force: list[dt.date] | None = None,
) -> GoldResult:
    """Publish pending silver dates to the warehouse target.

    With publishing off nothing is written and no history row is added;
    the newest silver snapshot is still returned.  A replaceable target
    replaces a republished date; an append-only target refuses any date
    it has been given before.  ``force`` republishes the given dates even
    when gold already holds their newest silver load.
    """
    target = lake.gold_target()
    gold_name = lake.gold_history_name
    silver_name = lake.silver.history_name
    newest = hist.newest_rows(hist.read_history(spark, lake.history), [silver_name, gold_name])
    latest = hist.latest_of(newest[silver_name])
    sources = {d: row[0] for d, row in newest[silver_name].items() if dates is None or d in dates}
    if not lake.publish:
        return GoldResult({}, [], latest, sources)
    pending = hist.pending_between(newest, silver_name, gold_name, dates)
    if force:
        forced = {d: newest[silver_name][d][0] for d in force if d in newest[silver_name]}
        pending = dict(sorted({**pending, **forced}.items()))
    if not pending:
        return GoldResult({}, [], latest, sources)
    silver = spark.table(lake.silver.name).where(F.col("ingest_date").isin(list(pending)))
    refused: list[dt.date] = []
    if target.table is not None:
        tables.create_if_missing(spark, target.table, lake.columns("gold_orders"))
        have = {n for n, _ in tables.table_columns(spark, target.table)}
        tables.add_columns(spark, target.table, [c for c in tables.table_columns(spark, lake.silver) if c[0] not in have])
        counts = replace_layer_dates(spark, lake, target.table, silver, list(pending), by_date=True)
    else:
        published_before = set(newest[gold_name])
        refused = [d for d in pending if d in published_before]
        fresh = [d for d in pending if d not in published_before]
        obs_counts = {d: 0 for d in fresh}
        if fresh:
            # Published rows are silver's rows of those dates; their counts
            # come from silver's partitions, not from a pass over the data.
            obs_counts.update(tables.rows_per_date(spark, lake.silver, fresh))
            rows = silver.where(F.col("ingest_date").isin(fresh)).select(*SILVER_COLUMNS, *added_fields(spark, lake))
            rows.write.format(target.fmt).options(**target.options).mode("append").save()
        counts = obs_counts
        pending = {d: pending[d] for d in fresh}
    on_step("gold_write", list(pending))
    operation = "append" if target.table is None else "overwrite"
    hist.record_loads(spark, lake.history, [hist.Load(gold_name, d, counts[d], pending[d], operation) for d in pending])
    on_step("gold_history", list(pending))
    return GoldResult(counts, refused, latest, sources)


# ---------------------------------------------------------------- run dates

@dataclass
class RunResult:
    bronze: BronzeResult
    silver: SilverResult
    gold: GoldResult


def run_dates(
    spark: SparkSession,
    lake: Lake,
    pages: DataFrame,
    dates: list[dt.date] | None = None,
    resume: bool = False,
    on_step: Step = _noop,
) -> RunResult:
    """Bronze, then silver, then gold for ``dates`` (all page run dates if None).

    With ``resume``, bronze dates that already have a history row are not
    reloaded (a backfill restarted after a stop); silver and gold always
    take whatever the history shows as pending.
    """
    if dates is None:
        dates = [r[0] for r in pages.select("run_date").distinct().collect()]
    dates = sorted(set(dates))
    lake.ensure_database(spark)
    tables.create_if_missing(spark, lake.bronze, lake.columns("bronze_orders"))
    todo = dates
    if resume:
        loaded = set(hist.newest_by_date(hist.read_history(spark, lake.history), lake.bronze.history_name))
        todo = [d for d in dates if d not in loaded]
    bronze = load_bronze(spark, lake, pages, todo, on_step) if todo else BronzeResult([], {}, [], {}, {})
    silver = promote_silver(spark, lake, dates, on_step)
    gold = publish_gold(spark, lake, dates, on_step)
    return RunResult(bronze, silver, gold)


def fetch_and_run(spark: SparkSession, lake: Lake, requests: DataFrame, **fetch_options) -> RunResult:
    """Fetch the requested pages, store them once, and run the daily jobs on
    the stored copy.  ``fetch_options`` are those of ``fetch_pages``."""
    lake.ensure_database(spark)
    captured = lake.ref("captured_pages", partition_by=("run_date",))
    dates = fetch_and_land(spark, requests, captured, **fetch_options)
    return run_dates(spark, lake, read_landed(spark, captured), list(dates))


def fetch_listing_and_run(
    spark: SparkSession, lake: Lake, url: str, run_date: dt.date, page_size: int, expected: int = 0, **fetch_options
) -> RunResult:
    """Fetch a listing to its end and run the daily jobs on the stored pages.
    No layer changes when its end can't be found (see ``land_listing``)."""
    lake.ensure_database(spark)
    captured = lake.ref("captured_pages", partition_by=("run_date",))
    pages = land_listing(spark, url, run_date, page_size, captured, expected, **fetch_options)
    return run_dates(spark, lake, pages, [run_date])


def load_listings(spark: SparkSession, lake: Lake, requests: DataFrame, answer: Callable[[DataFrame], DataFrame]) -> BronzeResult:
    """The bronze job from its first request on.

    ``answer`` turns ``requests`` into answers: ``fetch_listings`` with its
    options, or ``replay_listings`` over recorded ones. All answers are kept in
    the table ``listing_answers``. Only complete listings load; a date without
    one keeps the rows it had.
    """
    lake.ensure_database(spark)
    dates = sorted(r[0] for r in requests.select("run_date").distinct().collect())
    landed = land_listings(spark, answer(requests), lake.ref("listing_answers", partition_by=("run_date",)), dates)
    return load_bronze(spark, lake, complete_pages(landed), dates)


def run_listings(spark: SparkSession, lake: Lake, requests: DataFrame, answer: Callable[[DataFrame], DataFrame]) -> RunResult:
    """``load_listings``, then silver and gold for the dates that loaded."""
    bronze = load_listings(spark, lake, requests, answer)
    dates = list(bronze.snapshots)
    return RunResult(bronze, promote_silver(spark, lake, dates), publish_gold(spark, lake, dates))


def latest_snapshot_id(spark: SparkSession, lake: Lake, layer: str) -> int | None:
    """The newest committed snapshot of a layer table (``bronze_orders``,
    ``silver_orders``, ``gold_orders``), or None when it has no history.
    Equal commit times go to the larger snapshot id."""
    name = lake.gold_history_name if layer == "gold_orders" else lake.ref(layer).history_name
    newest = hist.newest_rows(hist.read_history(spark, lake.history), [name])[name]
    return hist.latest_of(newest)


def read_gold(spark: SparkSession, lake: Lake, dates: list[dt.date] | None = None) -> DataFrame:
    target = lake.gold_target()
    if target.table is None:
        raise ValueError("an append-only gold target is read with its own connector")
    tables.create_if_missing(spark, target.table, lake.columns("gold_orders"))
    df = spark.table(target.table.name)
    if dates is not None:
        df = df.where(F.col("ingest_date").isin(dates))
    return df.select(*SILVER_COLUMNS)


# ----------------------------------------------------------- other entries

def land_bronze_batch(spark: SparkSession, lake: Lake, batch: DataFrame, dates: list[dt.date] | None = None) -> dict[dt.date, int]:
    """Replace bronze dates with an already typed batch of records.

    For record batches that arrive as a table rather than as API pages
    (for example an export of cart records).  Columns the table lacks are
    added first; each date is replaced and gets one history row.
    """
    lake.ensure_database(spark)
    ref = lake.bronze
    tables.create_if_missing(spark, ref, lake.columns("bronze_orders"))
    have = {n for n, _ in tables.table_columns(spark, ref)}
    tables.add_columns(spark, ref, [(f.name, f.dataType) for f in batch.schema.fields if f.name not in have])
    if dates is None:
        dates = [r[0] for r in batch.select("ingest_date").distinct().collect()]
    dates = sorted(dates)
    counts = replace_layer_dates(spark, lake, ref, batch, dates)
    hist.record_loads(spark, lake.history, [hist.Load(ref.history_name, d, counts[d]) for d in dates])
    return counts


def bronze_drift(
    spark: SparkSession,
    lake: Lake,
    pages: DataFrame,
    run_dates: list[dt.date] | None = None,
    parsed: DataFrame | None = None,
) -> tuple[list[DriftRow], list[dt.date], dict[dt.date, list[str]]]:
    """Schema drift of each run date against bronze as loaded so far,
    starting from the declared bronze columns, without writing anything.

    ``parsed`` may pass the pages already run through ``with_payload`` so
    a caller that also needs them parses the bodies once.  Returns the
    drift rows, the accepted dates and the rejected dates with their
    retyped columns.
    """
    if run_dates is not None:
        pages = pages.where(F.col("run_date").isin(run_dates))
        if parsed is not None:
            parsed = parsed.where(F.col("run_date").isin(run_dates))
    if parsed is None:
        records = page_records(pages, keep=("run_date",))
    else:
        records = parsed.select("run_date", F.explode("records").alias("record"))
    dates = sorted(run_dates if run_dates is not None else {r[0] for r in pages.select("run_date").distinct().collect()})
    per_date, collisions = flat_per_date(records, lake.find_maps)
    start = {n: ((n,), t) for n, t in lake.columns("bronze_orders") if n != "ingest_date"}
    typed = {n: t for n, t in lake.columns("silver_orders") if n in COPIED_TO_SILVER}
    _, accepted, rejected, drift = fold_schema(start, per_date, typed, [d for d in dates if d not in collisions])
    return drift, accepted, dict(sorted({**rejected, **collisions}.items()))


def plan_chunks(page_counts: dict[dt.date, int], max_pages: int, max_days: int | None = None) -> list[list[dt.date]]:
    """Group consecutive run dates, oldest first, into chunks of at most
    ``max_pages`` pages (a larger date is a chunk of its own) and at most
    ``max_days`` dates."""
    chunks: list[list[dt.date]] = []
    current: list[dt.date] = []
    size = 0
    for d in sorted(page_counts):
        n = page_counts[d]
        full = current and (size + n > max_pages or (max_days is not None and len(current) >= max_days))
        if full:
            chunks.append(current)
            current, size = [], 0
        current.append(d)
        size += n
    if current:
        chunks.append(current)
    return chunks


def backfill(
    spark: SparkSession,
    lake: Lake,
    pages: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    max_pages_per_chunk: int = 500_000,
    chunk_days: int | None = None,
    resume: bool = False,
    on_step: Step = _noop,
) -> list[RunResult]:
    """Catch up run dates ``[first, last]`` (all page run dates by default).

    Dates are taken oldest first in chunks of consecutive dates holding at
    most ``max_pages_per_chunk`` pages (and at most ``chunk_days`` dates);
    each chunk goes through bronze, silver and gold like one daily run, so
    the table sees fields appear in date order and each job's size is
    bounded by volume rather than by the calendar.  Page counts per date
    read only the ``run_date`` column.  Loaded dates are replaced, a
    rejected date is reported and skipped.  With ``resume``, dates whose
    bronze history row exists are not reloaded.
    """
    sel = pages.select("run_date")
    if first is not None:
        sel = sel.where(F.col("run_date") >= F.lit(first))
    if last is not None:
        sel = sel.where(F.col("run_date") <= F.lit(last))
    counts = {r[0]: r[1] for r in sel.groupBy("run_date").count().collect()}
    out = []
    for chunk in plan_chunks(counts, max_pages_per_chunk, chunk_days):
        out.append(run_dates(spark, lake, pages, chunk, resume=resume, on_step=on_step))
    return out
