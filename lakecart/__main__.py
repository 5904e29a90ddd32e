"""Command line for the daily jobs.

    python -m lakecart daily    --pages PATH --root PATH --run-date 2026-03-02 [--publish]
    python -m lakecart daily    --url URL [--page-size N [--total N]] [--header KEY=VALUE] [--retries N] --root PATH --run-date D
    python -m lakecart daily    --requests PATH [--header KEY=VALUE] [--retries N] --root PATH --run-date D
    python -m lakecart backfill --pages PATH --root PATH [--first D] [--last D] [--resume] [--publish]

``--pages`` is a Parquet folder of page captures.  With ``--url`` that address is
fetched instead, and the pages that its ``Link`` headers name after it;
``--requests`` is a Parquet folder of many such addresses (``request_id, run_date,
url``), of which the run date's are taken.  With ``--page-size`` the listing is
fetched by ``limit`` and ``skip`` to its end; ``--total``, the expected number of
records, only saves rounds.  ``--root`` is the shared folder holding the lake's tables; ``--database`` the catalog database for
them.  ``--namespace`` stands before the table names in the load history (by
default the database, or ``lake``).  ``--publish`` writes gold to a table of the lake, or with ``--gold-format``
and any number of ``--gold-option KEY=VALUE`` through that connector, which
only appends.  The printed summary ends with each layer's newest snapshot id.
A fetched date of which nothing could be loaded ends with exit code 1.
The session comes from ``spark-submit`` (or a local default).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakecart.plans import history as hist
from lakecart.plans import medallion as m
from lakecart.session import RECOMMENDED_CONF
from lakecart.sources.listings import fetch_listings


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _option(text: str) -> tuple[str, str]:
    key, found, value = text.partition("=")
    if not key or not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="lakecart")
    ap.add_argument("command", choices=["daily", "backfill"])
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages")
    source.add_argument("--url")
    source.add_argument("--requests")
    ap.add_argument("--retries", type=int, default=2)
    ap.add_argument("--total", type=int, default=0)
    ap.add_argument("--page-size", type=int)
    ap.add_argument("--header", type=_option, action="append", default=[])
    ap.add_argument("--namespace")
    ap.add_argument("--root", required=True)
    ap.add_argument("--database", default=None)
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--unit-price", type=float, default=m.DEFAULT_UNIT_PRICE)
    ap.add_argument("--publish", action="store_true")
    ap.add_argument("--find-maps", action="store_true", help="store objects with ever-changing keys as map columns")
    ap.add_argument("--gold-format")
    ap.add_argument("--gold-option", type=_option, action="append", default=[])
    ap.add_argument("--run-date", type=_date)
    ap.add_argument("--first", type=_date)
    ap.add_argument("--last", type=_date)
    ap.add_argument("--resume", action="store_true")
    args = ap.parse_args(argv)
    if args.gold_option and not args.gold_format:
        ap.error("--gold-option needs --gold-format")
    if args.command == "daily" and args.run_date is None:
        ap.error("daily needs --run-date")
    if args.command == "backfill" and not args.pages:
        ap.error("backfill needs --pages")

    builder = SparkSession.builder.appName(f"lakecart-{args.command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    gold = m.GoldTarget(fmt=args.gold_format, options=dict(args.gold_option)) if args.gold_format else None
    lake = m.Lake(
        root=args.root,
        database=args.database,
        fmt=args.format,
        unit_price=args.unit_price,
        publish=args.publish,
        gold=gold,
        namespace=args.database or "lake" if args.namespace is None else args.namespace,
        find_maps=args.find_maps,
    )
    options = {"headers": dict(args.header), "retries": args.retries}
    if args.url and args.page_size:
        results = [m.fetch_listing_and_run(spark, lake, args.url, args.run_date, args.page_size, args.total, **options)]
    elif not args.pages:
        if args.url:
            requests = spark.createDataFrame([(1, args.run_date, args.url)], "request_id long, run_date date, url string")
        else:
            requests = spark.read.parquet(args.requests).where(F.col("run_date") == F.lit(args.run_date))
        results = [m.run_listings(spark, lake, requests, lambda r: fetch_listings(r, **options))]
    elif args.command == "daily":
        results = [m.run_dates(spark, lake, spark.read.parquet(args.pages), [args.run_date])]
    else:
        results = m.backfill(spark, lake, spark.read.parquet(args.pages), args.first, args.last, resume=args.resume)
    layers = {"bronze": lake.bronze.history_name, "silver": lake.silver.history_name, "gold": lake.gold_history_name}
    newest = hist.newest_rows(hist.read_history(spark, lake.history), list(layers.values()))
    summary = {
        "accepted": [str(d) for r in results for d in r.bronze.accepted],
        "rejected": {str(d): cols for r in results for d, cols in r.bronze.rejected.items()},
        "silver_rows": {str(d): n for r in results for d, n in r.silver.written.items()},
        "gold_rows": {str(d): n for r in results for d, n in r.gold.published.items()},
        "refused": [str(d) for r in results for d in r.gold.refused],
        "loads": {str(d): {"bronze": i, "silver": r.silver.snapshots.get(d)} for r in results for d, i in r.bronze.snapshots.items()},
        "snapshots": {layer: hist.latest_of(newest[name]) for layer, name in layers.items()},
    }
    print(json.dumps(summary))
    # Like a failed request, a listing that can't be had fails the job.
    return 0 if args.pages or any(r.bronze.snapshots for r in results) else 1


if __name__ == "__main__":
    raise SystemExit(main())
