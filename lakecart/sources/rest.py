"""Fetch API pages over HTTP on the executors.

A DataFrame of requests ``(page_id, endpoint, run_date, url)`` is spread
evenly over tasks, and every task fetches its pages with the standard
library HTTP client.  The result has the page-capture shape
``(page_id, endpoint, run_date, fetched_at, http_status, body)``: an HTTP
error keeps its status and body, a page with no response (timeout, refused
connection) gets NULL status and body, so the quarantine rules apply
unchanged.  Callers land the result once (``land_pages``) and parse the
landed copy, so a retried downstream task never fetches a page again.
"""

from __future__ import annotations

import sys

import datetime as dt
import functools
import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.sources import tables
from lakecart.sources.pages import with_payload
from lakecart.sources.tables import TableRef

# Functions of this module run inside Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPTURE_DDL = (
    "page_id long, endpoint string, run_date date, fetched_at timestamp, http_status int, body string"
)

Transport = Callable[[str, float], "tuple[int | None, str | None]"]


#: No response, too many requests, and a server that is busy: worth another try.
RETRIED = (None, 429, 503)


def http_get(url: str, timeout: float, headers: dict[str, str] | None = None) -> tuple[int | None, str | None]:
    """GET ``url``; ``(status, text)``, or ``(None, None)`` with no response."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers or {}), timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        try:
            text = err.read().decode("utf-8", errors="replace")
        except Exception:
            text = None
        return err.code, text
    except (urllib.error.URLError, OSError, ValueError):
        return None, None


def fetch_pages(
    requests: DataFrame,
    timeout: float = 30.0,
    transport: Transport | None = None,
    retries: int = 2,
    pages_per_task: int = 50,
    max_in_flight: int = 1,
    headers: dict[str, str] | None = None,
    wait: float = 1.0,
) -> DataFrame:
    """Fetch every requested URL on the executors, about ``pages_per_task``
    pages per task, at most ``max_in_flight`` requests at a time within a
    task.  ``headers`` go with every request.

    A page with no response, or with status 429 or 503, is tried ``retries``
    more times, after ``wait`` seconds and then twice as long each time.  The
    last answer counts.
    """
    get = transport or functools.partial(http_get, headers=headers)
    pages = requests.select("page_id").distinct().count()
    n = max(1, -(-pages // max(1, pages_per_task)))
    spread = requests.repartitionByRange(n, "page_id")

    def one(row) -> dict:
        status, body = None, None
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            status, body = get(row.url, timeout)
            if status not in RETRIED:
                break
        return {
            "page_id": row.page_id,
            "endpoint": row.endpoint,
            "run_date": row.run_date,
            "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)),
            "http_status": status,
            "body": body,
        }

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, max_in_flight)) as pool:
            for pdf in batches:
                out = list(pool.map(one, pdf.itertuples(index=False)))
                frame = pd.DataFrame(out, columns=["page_id", "endpoint", "run_date", "fetched_at", "http_status", "body"])
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return spread.mapInPandas(fetch, CAPTURE_DDL)


def land_pages(spark: SparkSession, fetched: DataFrame, ref: TableRef, run_dates: list) -> dict:
    """Store fetched pages once, replacing ``run_dates`` (taken from the
    requests, so the fetch runs only for the write); rows per date."""
    tables.create_if_missing(
        spark,
        ref,
        [(f.name, f.dataType) for f in spark.createDataFrame([], CAPTURE_DDL).schema.fields],
    )
    return tables.replace_dates(spark, ref, fetched, sorted(run_dates), date_col="run_date")


def fetch_and_land(spark: SparkSession, requests: DataFrame, ref: TableRef, **fetch_options) -> dict:
    """Fetch every request on the executors and land the responses, each
    page fetched once per run."""
    dates = [r[0] for r in requests.select("run_date").distinct().collect()]
    return land_pages(spark, fetch_pages(requests, **fetch_options), ref, dates)


def read_landed(spark: SparkSession, ref: TableRef) -> DataFrame:
    """Landed pages in capture column order."""
    return spark.table(ref.name).select("page_id", "endpoint", "run_date", "fetched_at", "http_status", "body")


def page_requests(pages: DataFrame, base_url: str) -> DataFrame:
    """Requests for the endpoints of earlier captures against ``base_url``."""
    return pages.select(
        "page_id", "endpoint", "run_date", F.concat(F.lit(base_url.rstrip("/")), F.col("endpoint")).alias("url")
    )


def listing_requests(spark: SparkSession, url: str, run_date: dt.date, total: int, page_size: int, first: int = 0) -> DataFrame:
    """Requests for the pages of a listing that takes ``limit`` and ``skip``,
    from page ``first`` up to ``total`` records."""
    start = url + ("&" if "?" in url else "?") + f"limit={page_size}&skip="
    parts = urllib.parse.urlsplit(start)
    skip = (F.col("id") * page_size).cast("string")
    return spark.range(first, max(first + 1, -(-total // page_size))).select(
        F.xxhash64(F.lit(start), F.lit(run_date), "id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("page_id"),
        F.concat(F.lit(f"{parts.path}?{parts.query}"), skip).alias("endpoint"),
        F.lit(run_date).alias("run_date"),
        F.concat(F.lit(start), skip).alias("url"),
    )


def _skip() -> Column:
    return F.regexp_extract("endpoint", r"skip=(\d+)$", 1).cast("long")


def _page_sizes(pages: DataFrame) -> list:
    """``skip``, ``http_status``, ``good``, the number of records ``n``, the
    listing's own ``total`` and a hash of the body of each page, in order.
    An object around the records has them in its longest list."""
    payload = F.col("payload")
    lists = F.transform(F.map_values(payload.try_cast("map<string,variant>")), lambda v: F.size(v.try_cast("array<variant>")))
    n = F.when(F.col("kind") == "array", F.size("records")).otherwise(F.greatest(F.array_max(lists), F.lit(0)))
    total = F.when(F.col("kind") == "object", F.try_variant_get(payload, "$.total", "long"))
    rows = with_payload(pages).select(
        _skip().alias("skip"), "http_status", F.col("reason").isNull().alias("good"), n.alias("n"), total.alias("total"), F.md5("body").alias("mark")
    )
    return sorted(rows.collect(), key=lambda r: r.skip)


def land_listing(
    spark: SparkSession, url: str, run_date: dt.date, page_size: int, ref: TableRef, expected: int = 0, **fetch_options
) -> DataFrame:
    """Fetch a listing to its end, land its pages and return them.

    Pages are fetched in rounds, each twice as large as the one before, until
    the listing's own total is reached or, without one, a page comes back
    short.  ``expected`` records only set the size of the first round.  Raises
    ``RuntimeError`` when the answers don't show where the listing ends.
    """
    first, count, last = 0, max(2, -(-expected // page_size) + 1), None
    while True:
        requests = listing_requests(spark, url, run_date, (first + count) * page_size, page_size, first)
        if first == 0:
            fetch_and_land(spark, requests, ref, **fetch_options)
        else:
            tables.append(spark, ref, fetch_pages(requests, **fetch_options))
        landed = read_landed(spark, ref).where(F.col("run_date") == F.lit(run_date))
        pages = _page_sizes(landed.where(_skip() >= first * page_size))
        end = None
        for page in (p for p in pages if p.good):
            if end is not None:
                if page.n and page.mark != last:
                    raise RuntimeError(f"{url}: records follow the short page at {end}; ask for smaller pages")
                continue
            if page.n and page.mark == last:
                raise RuntimeError(f"{url}: the page at {page.skip} repeats the one before it")
            last = page.mark
            if page.n < page_size and page.total is not None and page.skip + page.n < page.total:
                raise RuntimeError(f"{url}: {page.n} of {page_size} records at {page.skip}, but {page.total} in all; ask for smaller pages")
            if page.n < page_size or (page.total is not None and page.skip + page.n >= page.total):
                end = page.skip
        if end is None and not any(p.good for p in pages):
            if first == 0 or any(p.http_status != 404 for p in pages):
                raise RuntimeError(f"{url}: no page from {first * page_size} on could be read")
            end = (first - 1) * page_size
        if end is not None:
            return landed.where(_skip() <= end)
        first, count = first + count, 2 * count


def pages_from_files(spark: SparkSession, path: str, run_date) -> DataFrame:
    """Page captures from raw API responses landed as files, one response
    per file (e.g. by an external fetcher), for one run date.

    Each file becomes one page: ``endpoint`` is the file name, the body its
    whole text, ``fetched_at`` the file's modification time, the status
    200; ``page_id`` is a 63-bit hash of the full path, stable across
    reruns.
    """
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("page_id"),
        F.col("_metadata.file_name").alias("endpoint"),
        F.lit(run_date).cast("date").alias("run_date"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )
