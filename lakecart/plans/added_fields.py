"""Bring bronze fields into silver and gold, for past load dates as well as new ones."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.lines import SILVER_COLUMNS, has_value
from lakecart.plans import history as hist
from lakecart.plans import medallion as m
from lakecart.sources import tables


def add_fields(spark: SparkSession, lake: m.Lake, fields: dict[str, str]) -> list[dt.date]:
    """Fill the new text column of each ``{column: bronze field}`` in silver and gold.

    ``products.<field>`` is a field of the line's own element; any other name is a
    column of bronze. Later loads fill the columns too. Past dates that hold a value
    are built again from bronze, and published again if gold had their present load.
    Returns those dates: none if the fields are there already. Run it again after a stop.
    """
    known = m.added_fields(spark, lake)
    taken = {c.lower() for c in SILVER_COLUMNS}
    wrong = [c for c, field in fields.items() if c.lower() in taken or known.get(c, field) != field]
    if wrong:
        raise ValueError(f"silver has these columns with another meaning: {', '.join(wrong)}")

    lake.ensure_database(spark)
    tables.create_if_missing(spark, lake.silver, lake.columns("silver_orders"))
    have = {n for n, _ in tables.table_columns(spark, lake.silver)}
    tables.add_columns(spark, lake.silver, [(c, T.StringType()) for c in fields if c not in have])
    history = hist.read_history(spark, lake.history)
    new = {c: field for c, field in fields.items() if c not in known}
    if new:
        # No load so far is later than this, and every further one is.
        last = F.greatest(F.max("committed_at"), F.current_timestamp()).alias("added_at")
        entries = spark.createDataFrame(list(new.items()), "column_name string, bronze_field string")
        tables.append(spark, m.fields_table(spark, lake), entries.join(F.broadcast(history.agg(last))))

    bronze_name, silver_name = lake.bronze.history_name, lake.silver.history_name
    newest = hist.newest_rows(history, [bronze_name, silver_name, lake.gold_history_name])
    loaded = {d: row[0] for d, row in newest[bronze_name].items()}
    added = spark.table(m.fields_table(spark, lake).name).where(F.col("column_name").isin(list(fields))).agg(F.max("added_at")).first()[0]
    # Dates that silver has yet to take from bronze get the fields when it does.
    older = [d for d, (_, source, at) in newest[silver_name].items() if at <= added and source == loaded.get(d)]
    bronze = spark.table(lake.bronze.name).where(F.col("ingest_date").isin(older))
    filled = reduce(lambda a, b: a | b, [has_value(bronze, field) for field in fields.values()])
    due = sorted(r[0] for r in bronze.where(filled).select("ingest_date").distinct().collect())
    m.promote_silver(spark, lake, due, rebuild=True)

    # Gold dates that were held back stay so: their gold comes from an earlier bronze load.
    sources = {r[0]: r[1] for r in history.where(F.col("table_name") == silver_name).select("snapshot_id", "source_snapshot_id").collect()}
    m.publish_gold(spark, lake, [d for d, row in newest[lake.gold_history_name].items() if sources.get(row[1]) == loaded.get(d)])
    return due
