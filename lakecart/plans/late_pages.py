"""Daily loads that see only what was fetched by then, and reload earlier dates
when their late pages arrive.

A run belongs to one UTC day of fetching. It loads every run date that got a page
on that day, from all pages of that date seen so far, through bronze, silver and
gold. A backlog of days is worked off together: all its loads are judged in the order
of the runs, then the first load of every date is made, then every second one, and so
on. So each load really takes place, with its own history row, and the number of
passes is that of the most often reloaded date, however many days are due.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.functions.dates import utc_date
from lakecart.plans import medallion as m
from lakecart.plans import versions
from lakecart.sources import tables
from lakecart.sources.pages import with_payload


@dataclass
class ReloadedDate:
    """How the load of a run date on a day of fetching ended."""

    day: dt.date
    run_date: dt.date
    status: str  # loaded, rejected or no_good_page
    columns: list[str]


def arrivals(pages: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """``(day, run_date)`` of every load that is due, in order: one per run date
    and UTC day on which a page of it was fetched."""
    days = pages.select(utc_date(F.col("fetched_at")).alias("day"), "run_date").where("day is not null and run_date is not null")
    return sorted(tuple(r) for r in days.distinct().collect())


def plan_passes(due: list[tuple[dt.date, dt.date]]) -> list[dict[dt.date, dt.date]]:
    """Deal the due loads to passes of ``{run_date: day}``: each date's first load to the first one, and so on."""
    passes: list[dict[dt.date, dt.date]] = []
    made: Counter[dt.date] = Counter()
    for day, run_date in due:
        if made[run_date] == len(passes):
            passes.append({})
        passes[made[run_date]][run_date] = day
        made[run_date] += 1
    return passes


def plan_stretches(due: list[tuple[dt.date, dt.date]]) -> list[dict[dt.date, dt.date]]:
    """Cut the due loads into stretches of ``{run_date: day}`` without a repeated run date."""
    stretches: list[dict[dt.date, dt.date]] = []
    for day, run_date in due:
        if not stretches or run_date in stretches[-1]:
            stretches.append({})
        stretches[-1][run_date] = day
    return stretches


def _seen_by(pages: DataFrame, last_days: dict[dt.date, dt.date]) -> DataFrame:
    """The pages of each run date that were fetched up to the end of its day."""
    last = F.create_map(*[F.lit(d) for pair in last_days.items() for d in pair])[F.col("run_date")]
    return pages.where(F.col("run_date").isin(list(last_days))).where(utc_date(F.col("fetched_at")) <= last)


def _judge(spark: SparkSession, lake: m.Lake, pages: DataFrame, due: list[tuple[dt.date, dt.date]]) -> m.Judgement:
    """Judge all due loads in their order, each by the pages it sees; bodies are parsed once."""
    days: dict[dt.date, list[dt.date]] = {}
    for day, run_date in due:
        days.setdefault(run_date, []).append(day)
    of_date = F.create_map(*[x for d, dates in days.items() for x in (F.lit(d), F.array(*map(F.lit, dates)))])[F.col("run_date")]
    seeing = F.filter(of_date, lambda day: day >= utc_date(F.col("fetched_at")))
    good = with_payload(pages.where(F.col("run_date").isin(list(days)))).where("reason is null")
    loads = good.select("run_date", "records", F.explode(seeing).alias("day"))
    records = loads.select(F.struct("day", "run_date").alias("load"), F.explode("records").alias("record"))
    lake.ensure_database(spark)
    tables.create_if_missing(spark, lake.bronze, lake.columns("bronze_orders"))
    return m.judge_loads(spark, lake, records, due, "load")


def _has_maps(spark: SparkSession, lake: m.Lake) -> bool:
    """Whether bronze has map columns or may get some."""
    return lake.find_maps or (
        tables.exists(spark, lake.bronze) and any(isinstance(t, T.MapType) for _, t in tables.table_columns(spark, lake.bronze))
    )


def load_arrivals(
    spark: SparkSession, lake: m.Lake, pages: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> list[ReloadedDate]:
    """Make the runs of the days ``first`` to ``last`` (all days by default), in order.

    For a daily run both are that day. Running the newest day again changes
    nothing. A rejected load, or one without a good page, leaves the date as it
    was in all layers. Pages without a fetch time are never seen.
    """
    due = [x for x in arrivals(pages) if (first is None or x[0] >= first) and (last is None or x[0] <= last)]
    # Which objects are maps depends on the batch that is looked at, so such loads are judged as they come.
    passes = plan_stretches(due) if _has_maps(spark, lake) else plan_passes(due)
    judged = None if len(passes) < 2 or _has_maps(spark, lake) else _judge(spark, lake, pages, due)
    outcome = []
    for stretch in passes:
        dates = list(stretch)
        verdict = judged and judged.of_dates({d: (day, d) for d, day in stretch.items()})
        bronze = m.load_bronze(spark, lake, _seen_by(pages, stretch), dates, in_given_order=True, judged=verdict)
        m.promote_silver(spark, lake, dates)
        m.publish_gold(spark, lake, dates)
        if lake.keep_versions:
            versions.note_day(spark, lake, {d: stretch[d] for d in bronze.snapshots})
        for d, day in stretch.items():
            status = "rejected" if d in bronze.rejected else "loaded" if d in bronze.snapshots else "no_good_page"
            outcome.append(ReloadedDate(day, d, status, bronze.rejected.get(d, [])))
    return sorted(outcome, key=lambda o: (o.day, o.run_date))
