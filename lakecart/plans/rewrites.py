"""Rewrite load dates from their own rows without losing any, also after a stop.

The new rows are first written aside in full, and a log names that copy; only then
do they replace the dates. A run that stops part way therefore loses nothing: the
next one first puts in place what the log shows as written aside only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakecart.plans import history as hist
from lakecart.plans import medallion as m
from lakecart.sources import tables
from lakecart.sources.tables import TableRef

LOG_SCHEMA = T.StructType(
    [
        T.StructField("rewrite_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("ingest_dates", T.ArrayType(T.DateType())),
        T.StructField("copy_path", T.StringType()),
        T.StructField("state", T.StringType()),  # copied, then replaced
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def layer_table(lake: m.Lake, layer: str) -> TableRef:
    """The table of ``bronze``, ``silver`` or ``gold``."""
    ref = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold_target().table}[layer]
    if ref is None:
        raise ValueError("an append-only gold target can't be rewritten; change the rows there with its own tools")
    return ref


def _log(spark: SparkSession, lake: m.Lake, *entry) -> None:
    row = (*entry, dt.datetime.now(dt.timezone.utc))
    tables.append(spark, _log_table(spark, lake), spark.createDataFrame([row], LOG_SCHEMA))


def _log_table(spark: SparkSession, lake: m.Lake) -> TableRef:
    ref = lake.ref("rewrites", partition_by=())
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in LOG_SCHEMA.fields])
    return ref


def _record(spark: SparkSession, lake: m.Lake, layer: str, rows: dict[dt.date, int]) -> None:
    """History rows of the rewritten dates, built from the newest load of the layer below."""
    below = {"silver": lake.bronze.history_name, "gold": lake.silver.history_name}.get(layer)
    source = hist.newest_by_date(hist.read_history(spark, lake.history), below) if below else {}
    name = layer_table(lake, layer).history_name
    hist.record_loads(spark, lake.history, [hist.Load(name, d, n, source.get(d, (None,))[0]) for d, n in sorted(rows.items())])


def finish_rewrites(spark: SparkSession, lake: m.Lake) -> list[str]:
    """Put rows in place that a stopped run had only written aside.

    Dates that were loaded anew since then are left as they are. Returns the
    layers that needed it.
    """
    log = spark.table(_log_table(spark, lake).name)
    done = log.where("state = 'replaced'").select("rewrite_id", "layer")
    finished = []
    for row in log.where("state = 'copied'").join(done, ["rewrite_id", "layer"], "left_anti").orderBy("logged_at").collect():
        ref = layer_table(lake, row.layer)
        newest = hist.newest_rows(hist.read_history(spark, lake.history), [ref.history_name])[ref.history_name]
        dates = [d for d in row.ingest_dates if d not in newest or newest[d][2] < row.logged_at]
        _record(spark, lake, row.layer, tables.replace_dates(spark, ref, spark.read.parquet(row.copy_path), dates))
        _log(spark, lake, row.rewrite_id, row.layer, row.ingest_dates, row.copy_path, "replaced")
        finished.append(row.layer)
    return finished


def rewrite_dates(
    spark: SparkSession, lake: m.Lake, layer: str, rows: DataFrame, dates: list[dt.date], on_step: Callable[[str, list], None]
) -> dict[dt.date, int]:
    """Make ``rows``, which may be read from the table itself, all that it holds for ``dates``.

    Each date gets a history row. Returns the rows that each date now holds.
    """
    rewrite_id = uuid.uuid4().hex
    copy = f"{lake.root}/_rewrites/{rewrite_id}/{layer}"
    rows.write.parquet(copy)
    _log(spark, lake, rewrite_id, layer, dates, copy, "copied")
    on_step(f"{layer}_copied", dates)
    counts = tables.replace_dates(spark, layer_table(lake, layer), spark.read.parquet(copy), dates, by_date=True)
    on_step(f"{layer}_replaced", dates)
    _record(spark, lake, layer, counts)
    _log(spark, lake, rewrite_id, layer, dates, copy, "replaced")
    tables.delete_folder(spark, copy)
    return counts
