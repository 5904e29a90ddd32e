"""Delete all records of given customers from bronze, silver and gold.

Only load dates that hold such records are rewritten, in steps that a later run can
finish (see :mod:`lakecart.plans.rewrites`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.plans import medallion as m
from lakecart.plans import versions
from lakecart.plans.rewrites import finish_rewrites, layer_table, rewrite_dates

CUSTOMER_COLUMNS = {"bronze": "userId", "silver": "customer_id", "gold": "customer_id"}
REPORT_DDL = "layer string, ingest_date date, rows_before bigint, erased_rows bigint, remaining_rows bigint"


def _per_date(rows: DataFrame, erased) -> dict[dt.date, tuple[int, int]]:
    counts = rows.groupBy("ingest_date").agg(F.count("*"), F.count_if(erased))
    return {r[0]: (r[1], r[2]) for r in counts.collect()}


def erase_customers(
    spark: SparkSession, lake: m.Lake, customer_ids: list[str], on_step: Callable[[str, list], None] = lambda step, dates: None
) -> DataFrame:
    """Delete every row of ``customer_ids`` and report each layer and load date.

    Ids compare as exact text; a null id never matches. Rewritten dates get a
    history row. Kept versions lose the customers' rows too. Captured and quarantined page bodies are not touched: they are
    raw answers with a retention of their own.
    """
    refs = {layer: layer_table(lake, layer) for layer in CUSTOMER_COLUMNS}
    finish_rewrites(spark, lake)
    report = []
    for layer, ref in refs.items():
        rows = spark.table(ref.name)
        erased = F.coalesce(F.col(CUSTOMER_COLUMNS[layer]).isin(list(customer_ids)), F.lit(False))
        before = _per_date(rows, erased)
        dates = sorted(d for d, (_, n) in before.items() if n)
        if lake.keep_versions:
            versions.keep(spark, lake, ref, dates)
            versions.erase_from_versions(spark, lake, ref, erased)
        if dates:
            rewrite_dates(spark, lake, layer, rows.where(F.col("ingest_date").isin(dates) & ~erased), dates, on_step)
        after = _per_date(spark.table(ref.name), erased)
        report += [(layer, d, n, k, after.get(d, (0, 0))[0]) for d, (n, k) in sorted(before.items())]
    return spark.createDataFrame(report, REPORT_DDL)
