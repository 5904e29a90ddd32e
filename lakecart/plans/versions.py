"""Kept versions of the layer tables: read how a table stood after an earlier day's
run, or put all three layers back to it.

With ``keep_versions`` set on the lake, the rows of a load date are copied to a table
of versions before anything replaces them, so only replaced rows take room twice. A
daily run notes which load of each date it left in place. Restoring a date brings the
id of its old load back as the newest one in the load history, so the layers above see
whether they were built from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.plans import history as hist
from lakecart.sources import tables
from lakecart.sources.tables import TableRef

if TYPE_CHECKING:
    from lakecart.plans.medallion import Lake

SNAPSHOT = "kept_snapshot"
LOADED = Row("snapshot_id", "source_snapshot_id", "added_records")
DAY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("source_snapshot_id", T.LongType()),
        T.StructField("added_records", T.LongType()),
        T.StructField("noted_at", T.TimestampType()),
    ]
)


def layers(lake: Lake) -> list[TableRef]:
    """Bronze, silver and gold, each built from the one before it."""
    gold = lake.gold_target().table
    if gold is None:
        raise ValueError("an append-only gold target keeps no versions and can't be put back")
    return [lake.bronze, lake.silver, gold]


def _kept(spark: SparkSession, lake: Lake, ref: TableRef) -> TableRef:
    """The table of ``ref``'s versions, with all columns that ``ref`` has by now."""
    kept = lake.ref(f"{ref.name.split('.')[-1]}_versions", partition_by=("ingest_date", SNAPSHOT))
    data = [c for c in tables.table_columns(spark, ref) if c[0] not in ref.partition_by]
    columns = data + [("ingest_date", T.DateType()), (SNAPSHOT, T.LongType())]
    if not tables.create_if_missing(spark, kept, columns) and dict(tables.table_columns(spark, kept)) != dict(columns):
        tables.replace_definition(spark, kept, columns)
    return kept


def _newest(spark: SparkSession, lake: Lake, ref: TableRef) -> dict[dt.date, Row]:
    """The history row of each date's newest load."""
    rows = hist.read_history(spark, lake.history).where(F.col("table_name") == ref.history_name)
    newest = F.max_by(F.struct("snapshot_id", "source_snapshot_id", "added_records"), F.struct("committed_at", "snapshot_id"))
    return {r.ingest_date: r.n for r in rows.groupBy("ingest_date").agg(newest.alias("n")).collect()}


def _copies(spark: SparkSession, kept: TableRef) -> set[tuple[str, str]]:
    return {(p["ingest_date"], p[SNAPSHOT]) for p in tables.partitions(spark, kept)}


def keep(spark: SparkSession, lake: Lake, ref: TableRef, dates: list[dt.date]) -> None:
    """Copy the rows that ``dates`` hold to the versions, unless they are there already.

    After a stop between a write and its history row, the date's newest noted load
    has its copy, so the unfinished rows are never taken for it.
    """
    held = {d: r.snapshot_id for d, r in _newest(spark, lake, ref).items() if d in dates and r.added_records}
    if not held:
        return
    kept = _kept(spark, lake, ref)
    copies = _copies(spark, kept)
    due = {d: i for d, i in held.items() if (str(d), str(i)) not in copies}
    if due:
        snapshot = F.create_map(*[F.lit(x) for pair in due.items() for x in pair])[F.col("ingest_date")]
        rows = spark.table(ref.name).where(F.col("ingest_date").isin(list(due))).withColumn(SNAPSHOT, snapshot)
        ordered = tables.select_in_table_order(spark, kept, rows)
        ordered.hint("rebalance", "ingest_date").write.insertInto(kept.name, overwrite=True)


def note_day(spark: SparkSession, lake: Lake, days: dict[dt.date, dt.date]) -> None:
    """Note the loads that ``{load date: day of the run}`` left in place in each layer."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [
        (day, ref.history_name, d, held[d].snapshot_id, held[d].source_snapshot_id, held[d].added_records, now)
        for ref in layers(lake)
        for held in [_newest(spark, lake, ref)]
        for d, day in days.items()
        if d in held
    ]
    if rows:
        tables.append(spark, _days(spark, lake), spark.createDataFrame(rows, DAY_SCHEMA))


def _days(spark: SparkSession, lake: Lake) -> TableRef:
    ref = lake.ref("day_versions", partition_by=())
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in DAY_SCHEMA.fields])
    return ref


def _after_day(spark: SparkSession, lake: Lake, ref: TableRef, day: dt.date) -> dict[dt.date, Row]:
    """The load that each date had after the last run up to ``day``."""
    noted = spark.table(_days(spark, lake).name).where((F.col("table_name") == ref.history_name) & (F.col("day") <= F.lit(day)))
    newest = F.max_by(F.struct("snapshot_id", "source_snapshot_id", "added_records"), F.struct("day", "noted_at"))
    return {r.ingest_date: r.n for r in noted.groupBy("ingest_date").agg(newest.alias("n")).collect()}


def _rows_of(spark: SparkSession, lake: Lake, ref: TableRef, loads: dict[dt.date, Row]) -> DataFrame:
    """The kept rows of the given loads; fails if a load's rows weren't kept."""
    kept = _kept(spark, lake, ref)
    copies = _copies(spark, kept)
    filled = {d: r.snapshot_id for d, r in loads.items() if r.added_records}
    lost = sorted(d for d, i in filled.items() if (str(d), str(i)) not in copies)
    if lost:
        raise ValueError(f"{ref.history_name}: no kept version of {', '.join(map(str, lost))}")
    wanted = F.col("ingest_date").isin(list(filled)) & F.col(SNAPSHOT).isin(list(filled.values()))
    return spark.table(kept.name).where(wanted).drop(SNAPSHOT)


def read_after_day(spark: SparkSession, lake: Lake, ref: TableRef, day: dt.date) -> DataFrame:
    """A layer's rows as they stood after the last run up to ``day``; nothing is changed."""
    loads, held = _after_day(spark, lake, ref, day), _newest(spark, lake, ref)
    same = [d for d, r in loads.items() if d in held and held[d].snapshot_id == r.snapshot_id]
    older = _rows_of(spark, lake, ref, {d: r for d, r in loads.items() if d not in same})
    return spark.table(ref.name).where(F.col("ingest_date").isin(same)).unionByName(older)


def restore(spark: SparkSession, lake: Lake, day: dt.date) -> dict[str, list[dt.date]]:
    """Put all layers back to how they stood after the last run up to ``day``.

    Dates first loaded later become empty. What is replaced is kept as well, so a
    later day can be restored afterwards. Returns the dates changed in each table:
    none if it stood so already. Run it again after a stop.
    """
    changed: dict[str, list[dt.date]] = {}
    below = None
    for ref in layers(lake):
        held = _newest(spark, lake, ref)
        if held:
            wanted = _after_day(spark, lake, ref, day)
            # An emptied date always gets the same id, by which a repeat knows it.
            empty = lambda table, d: table and hist.stable_snapshot_id(lake.root, table, d, "emptied")
            for d in held.keys() - wanted.keys():
                wanted[d] = LOADED(empty(ref.history_name, d), empty(below, d), 0)
            due = {d: r for d, r in sorted(wanted.items()) if d not in held or held[d].snapshot_id != r.snapshot_id}
            if due:
                keep(spark, lake, ref, list(due))
                counts = tables.replace_dates(spark, ref, _rows_of(spark, lake, ref, due), list(due))
                loads = [hist.Load(ref.history_name, d, counts[d], r.source_snapshot_id, "restore", r.snapshot_id) for d, r in due.items()]
                hist.record_loads(spark, lake.history, loads)
                changed[ref.history_name] = list(due)
        below = ref.history_name
    return changed


def erase_from_versions(spark: SparkSession, lake: Lake, ref: TableRef, erased: Column) -> None:
    """Delete the rows for which ``erased`` holds from every kept version of ``ref``."""
    kept = _kept(spark, lake, ref)
    rows = spark.table(kept.name)
    touched = [r[0] for r in rows.where(erased).select(SNAPSHOT).distinct().collect()]
    if not touched:
        return
    copy = f"{lake.root}/_rewrites/{uuid.uuid4().hex}/versions"
    rows.where(F.col(SNAPSHOT).isin(touched) & ~erased).write.parquet(copy)
    rest = spark.read.schema(rows.schema).parquet(copy)
    left = {r[0] for r in rest.select(SNAPSHOT).distinct().collect()}
    rest.hint("rebalance", "ingest_date").write.insertInto(kept.name, overwrite=True)
    gone = {str(i) for i in touched if i not in left}
    # Emptied, but still known: the version exists and holds no row any more.
    tables.clear_partitions(spark, kept, [p for p in tables.partitions(spark, kept) if p[SNAPSHOT] in gone])
    tables.delete_folder(spark, copy)
