"""The load-history table: one stored row per committed load of a layer
table and date, written after the data write succeeded.

Rows carry the rows written and the upstream load they were built from, so
promotion can find the dates whose newest upstream load has not been taken
(see :func:`lakecart.plans.history_reports.incremental_promotion`) and a
rerun after a crash repairs exactly the dates without a history row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.sources import tables
from lakecart.sources.tables import TableRef

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("added_records", T.LongType()),
        T.StructField("source_snapshot_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Load:
    """One committed load of one table date."""

    table_name: str
    ingest_date: dt.date
    added_records: int
    source_snapshot_id: int | None = None
    operation: str = "overwrite"
    #: Set where a repeated load must get the id it had before; else a new one is made.
    snapshot_id: int | None = None


def history_ref(root: str, name: str = "load_history", database: str | None = None) -> TableRef:
    qualified = f"{database}.{name}" if database else name
    return TableRef(name=qualified, location=f"{root}/{name}", partition_by=(), label=name)


def ensure_history(spark: SparkSession, ref: TableRef) -> None:
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in HISTORY_SCHEMA.fields])


def new_snapshot_id() -> int:
    """A random positive 63-bit id, unique across writers without coordination."""
    return uuid.uuid4().int & ((1 << 63) - 1)


def stable_snapshot_id(*parts: object) -> int:
    """A positive 63-bit id that equal parts always give."""
    return uuid.uuid5(uuid.NAMESPACE_URL, "/".join(map(str, parts))).int & ((1 << 63) - 1)


def stored_snapshots(spark: SparkSession, ref: TableRef, ids: list[int]) -> set[int]:
    """Those of ``ids`` that have a history row."""
    return {r[0] for r in read_history(spark, ref).where(F.col("snapshot_id").isin(ids)).select("snapshot_id").collect()}


def record_loads(spark: SparkSession, ref: TableRef, loads: list[Load], now: dt.datetime | None = None) -> list[int]:
    """Append one history row per load, in the given order.

    ``committed_at`` is strictly increasing in load order and later than
    every row already stored.  Returns each load's snapshot id.
    """
    ensure_history(spark, ref)
    if not loads:
        return []
    last = spark.table(ref.name).agg(F.max("committed_at")).first()[0]
    # Zone-aware throughout: Spark reads a datetime without a zone as local time.
    clock = now or dt.datetime.now(dt.timezone.utc)
    clock = clock if clock.tzinfo else clock.replace(tzinfo=dt.timezone.utc)
    if last is not None:
        clock = max(clock, last.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
    rows = []
    for i, load in enumerate(loads):
        rows.append(
            (
                load.table_name,
                load.snapshot_id or new_snapshot_id(),
                clock + dt.timedelta(microseconds=i),
                load.operation,
                load.ingest_date,
                int(load.added_records),
                load.source_snapshot_id,
            )
        )
    tables.append(spark, ref, spark.createDataFrame(rows, HISTORY_SCHEMA))
    return [row[1] for row in rows]


def read_history(spark: SparkSession, ref: TableRef) -> DataFrame:
    ensure_history(spark, ref)
    return spark.table(ref.name)


def newest_per_table_date(history: DataFrame, table_names: list[str]) -> DataFrame:
    """Newest row per table and load date of the named tables, as a frame."""
    return (
        history.where(F.col("table_name").isin(list(table_names)))
        .groupBy("table_name", "ingest_date")
        .agg(
            F.max_by(
                F.struct("snapshot_id", "source_snapshot_id", "committed_at"),
                F.struct("committed_at", "snapshot_id"),
            ).alias("n")
        )
        .select("table_name", "ingest_date", "n.snapshot_id", "n.source_snapshot_id", "n.committed_at")
    )


def newest_rows(history: DataFrame, table_names: list[str]) -> dict[str, dict[dt.date, tuple]]:
    """Newest row per load date of each named table, from one query.

    Returns ``{table: {ingest_date: (snapshot_id, source_snapshot_id,
    committed_at)}}``; the history holds a few rows per table and date, so
    the result is small whatever the data volume.
    """
    rows = (
        history.where(F.col("table_name").isin(list(table_names)))
        .groupBy("table_name", "ingest_date")
        .agg(
            F.max_by(
                F.struct("snapshot_id", "source_snapshot_id", "committed_at"),
                F.struct("committed_at", "snapshot_id"),
            ).alias("n")
        )
        .collect()
    )
    out: dict[str, dict] = {name: {} for name in table_names}
    for r in rows:
        n = r["n"]
        out[r["table_name"]][r["ingest_date"]] = (n["snapshot_id"], n["source_snapshot_id"], n["committed_at"])
    return out


def newest_by_date(history: DataFrame, table_name: str) -> dict[dt.date, tuple[int, int | None]]:
    """``{ingest_date: (snapshot_id, source_snapshot_id)}`` of a table's newest rows."""
    return {d: v[:2] for d, v in newest_rows(history, [table_name])[table_name].items()}


def pending_between(
    newest: dict[str, dict], source: str, target: str, dates: list[dt.date] | None = None
) -> dict[dt.date, int]:
    """Source dates whose newest load the target has not been built from.

    Returns ``{date: source snapshot id}``; restricted to ``dates`` if given.
    """
    src, tgt = newest.get(source, {}), newest.get(target, {})
    out = {}
    for d, (snap, _, _) in src.items():
        if dates is not None and d not in dates:
            continue
        if d not in tgt or tgt[d][1] != snap:
            out[d] = snap
    return dict(sorted(out.items()))


def pending_dates(history: DataFrame, source: str, target: str, dates: list[dt.date] | None = None) -> dict[dt.date, int]:
    """Source dates whose newest load the target has not been built from."""
    return pending_between(newest_rows(history, [source, target]), source, target, dates)


def latest_of(newest: dict[dt.date, tuple]) -> int | None:
    """The newest snapshot of a table from its newest row per date."""
    if not newest:
        return None
    return max(newest.values(), key=lambda v: (v[2], v[0]))[0]
