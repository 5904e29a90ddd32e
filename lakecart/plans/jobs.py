"""The three jobs as a scheduler calls them, and the state it keeps.

:func:`bronze_job`, :func:`silver_job` and :func:`gold_job` each work on one run
date, return a snapshot id and raise :class:`JobFailed` when there is nothing to
go on with. :func:`run_jobs` runs all three for any number of dates and stores
how each of them ended, so that a later call takes up only what isn't done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.plans import medallion as m
from lakecart.plans.history import newest_by_date, read_history
from lakecart.sources import tables
from lakecart.sources.tables import TableRef

STATE_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("written_rows", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)
REPORT_COLUMNS = ["run_date", "job", "status", "written_rows", "snapshot_id"]


class JobFailed(RuntimeError):
    """A job left its table as it was; the jobs after it have nothing to do."""


def bronze_job(spark: SparkSession, lake: m.Lake, pages: DataFrame, run_date: dt.date) -> int:
    """Land the date's pages; the snapshot id of this load."""
    result = m.load_bronze(spark, lake, pages, [run_date])
    if run_date in result.rejected:
        raise JobFailed(f"bronze {run_date}: columns changed their type: {', '.join(result.rejected[run_date])}")
    if run_date not in result.snapshots:
        raise JobFailed(f"bronze {run_date}: no page could be read")
    return result.snapshots[run_date]


def silver_job(spark: SparkSession, lake: m.Lake, run_date: dt.date) -> int:
    """Promote the date; the snapshot id of this load, or of the one that already took bronze's newest."""
    made = m.promote_silver(spark, lake, [run_date]).snapshots
    if not made:
        made = {d: v[0] for d, v in newest_by_date(read_history(spark, lake.history), lake.silver.history_name).items()}
    if run_date not in made:
        raise JobFailed(f"silver {run_date}: bronze has no load of this date")
    return made[run_date]


def gold_job(spark: SparkSession, lake: m.Lake, run_date: dt.date) -> int:
    """Publish the date if publishing is on; the snapshot id of its newest silver load in any case."""
    result = m.publish_gold(spark, lake, [run_date])
    if run_date not in result.silver_snapshots:
        raise JobFailed(f"gold {run_date}: silver has no load of this date")
    if run_date in result.refused:
        raise JobFailed(f"gold {run_date}: the target can't replace what it was given before")
    return result.silver_snapshots[run_date]


def job_states(lake: m.Lake) -> TableRef:
    """The table of how each date's jobs last ended."""
    return lake.ref("job_states", partition_by=("run_date",))


def _states(result: m.RunResult, dates: list[dt.date]) -> list[tuple]:
    rows = []
    for d in dates:
        bronze, silver = result.bronze.snapshots.get(d), result.silver.snapshots.get(d)
        if bronze is None or silver is None:
            rows += [("bronze", "failed", None, None, d), ("silver", "skipped", None, None, d), ("gold", "skipped", None, None, d)]
            continue
        rows += [("bronze", "done", result.bronze.counts.get(d, 0), bronze, d), ("silver", "done", result.silver.written[d], silver, d)]
        refused = d in result.gold.refused
        rows.append(("gold", "failed", None, None, d) if refused else ("gold", "done", result.gold.published.get(d, 0), silver, d))
    return rows


def run_jobs(
    spark: SparkSession, lake: m.Lake, pages: DataFrame, dates: list[dt.date] | None = None, only_open: bool = False, max_pages: int = 500_000
) -> DataFrame:
    """Run bronze, silver and gold for each date (all run dates of ``pages`` by
    default), oldest first, and return how each job ended.

    Consecutive dates of at most ``max_pages`` pages go through each layer
    together, with the same rows and schema as one by one. With ``only_open``,
    dates whose three jobs are all done are left out. A failed date leaves every
    table as it was; its later jobs are ``skipped``.
    """
    counts = {r[0]: r[1] for r in pages.groupBy("run_date").count().collect() if r[0] is not None}
    ref = job_states(lake)
    lake.ensure_database(spark)
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in STATE_SCHEMA.fields])
    chosen = sorted(counts if dates is None else set(dates))
    if only_open:
        done = spark.table(ref.name).where("status = 'done'").groupBy("run_date").count().where("count = 3").collect()
        chosen = [d for d in chosen if d not in {r[0] for r in done}]
    for chunk in m.plan_chunks({d: counts.get(d, 0) for d in chosen}, max_pages):
        states = _states(m.run_dates(spark, lake, pages, chunk), chunk)
        tables.replace_dates(spark, ref, spark.createDataFrame(states, STATE_SCHEMA), chunk, date_col="run_date", count_rows=False)
    return spark.table(ref.name).where(F.col("run_date").isin(chosen)).select(*REPORT_COLUMNS)
