"""Paged API listings, followed from page to page by their ``Link`` headers.

A request names a listing by the address of its first page. Each page may name
the next one; a page that the listing already asked for ends it. Answers come
from the API itself (:func:`fetch_listings`) or from answers recorded earlier
(:func:`replay_listings`). Both give one row for every time a page was asked
for, in :data:`ANSWER_DDL`, so what follows doesn't tell them apart.

:func:`land_listings` stores all answers, errors included, and returns the pages
of complete listings for the bronze job. A listing with a page that could not be
had loads nothing: half a listing would replace a whole one.
"""

from __future__ import annotations

import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.session import new_work_dir
from lakecart.sources import tables
from lakecart.sources.pages import with_payload
from lakecart.sources.rest import RETRIED
from lakecart.sources.tables import TableRef

# Functions of this module run inside Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_DDL = (
    "request_id long, run_date date, url string, attempt int, http_status int, "
    "headers array<struct<name: string, value: string>>, body string"
)
#: One entry of a Link header: the address, then ``rel`` naming ``next`` among its words.
NEXT_LINK = r'<([^<>]*)>[^<]*?;\s*rel\s*=\s*(?:next\b|"(?:[^"]*\s)?next(?:\s[^"]*)?")'

#: ``(status, headers, text)``; all None without a response.
Answer = tuple[int | None, list[tuple[str, str]] | None, str | None]


def _links(headers: Column) -> Column:
    return F.array_join(F.transform(F.filter(headers, lambda h: F.lower(h["name"]) == "link"), lambda h: h["value"]), ", ")


def next_url(headers: Column) -> Column:
    """The address that a ``Link`` header marks as next, NULL without one."""
    return F.nullif(F.regexp_extract(_links(headers), f"(?i){NEXT_LINK}", 1), F.lit(""))


# ------------------------------------------------------------------ live API

def http_answer(url: str, timeout: float, headers: dict[str, str]) -> Answer:
    """GET ``url``; errors keep their status, headers and text."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.headers.items(), response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.headers.items(), error.read().decode("utf-8", "replace")
    except (OSError, ValueError):
        return None, None, None


def _follow(first: str, ask: Callable[[str], Answer], retries: int, wait: float) -> Iterator[tuple]:
    """``(url, attempt, *answer)`` for each time a listing asks for a page."""
    url, asked = first, set()
    while url and url not in asked:
        asked.add(url)
        for attempt in range(1, retries + 2):
            if attempt > 1:
                time.sleep(wait * 2 ** (attempt - 2))
            status, headers, body = ask(url)
            yield url, attempt, status, headers, body
            if status not in RETRIED:
                break
        good = status is not None and 200 <= status < 300
        links = ", ".join(v for k, v in headers or [] if k.lower() == "link")
        found = re.search(NEXT_LINK, links, re.IGNORECASE) if good else None
        url = urllib.parse.urljoin(url, found[1]) if found else None


def fetch_listings(
    requests: DataFrame,
    headers: dict[str, str] | None = None,
    retries: int = 2,
    wait: float = 1.0,
    timeout: float = 30.0,
    listings_per_task: int = 20,
    ask: Callable[[str], Answer] | None = None,
) -> DataFrame:
    """Follow each of ``requests`` (``request_id``, ``run_date``, ``url``) on the executors.

    Pages refused with 429 or 503, or not answered, are asked for up to
    ``retries`` more times, after ``wait`` seconds and then twice as long each
    time. ``headers`` go with every request. A task holds one answer at a time.
    """
    ask = ask or (lambda url: http_answer(url, timeout, headers or {}))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for url, attempt, status, sent, body in _follow(row.url, ask, retries, wait):
                    named = None if sent is None else [{"name": k, "value": v} for k, v in sent]
                    answer = {"request_id": row.request_id, "run_date": row.run_date, "url": url, "attempt": attempt, "http_status": status, "headers": named, "body": body}
                    yield pd.DataFrame({k: pd.Series([v], dtype=object) for k, v in answer.items()})

    tasks = max(1, -(-requests.count() // listings_per_task))
    return requests.select("request_id", "run_date", "url").repartitionByRange(tasks, "request_id").mapInPandas(fetch, ANSWER_DDL)


# ---------------------------------------------------------- recorded answers

def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replay_listings(requests: DataFrame, answers: DataFrame, retries: int = 2) -> DataFrame:
    """What :func:`fetch_listings` would have got from an API that gives ``answers``.

    ``answers`` has one row per ``run_date``, ``url`` and ``attempt``; a missing
    row is no response. How a page ends doesn't depend on the listing, so each
    page is settled once. Listings are then followed in doubling steps: a round
    joins all pages reached so far with the pages 1, 2, 4, 8... links further on,
    and the longest listing takes only the logarithm of its pages in rounds.
    """
    asked = answers.where(F.col("attempt").between(1, retries + 1))
    settled = F.col("http_status").isNotNull() & ~F.col("http_status").isin([s for s in RETRIED if s])
    last = F.min(F.when(settled, F.struct("attempt", F.col("http_status").between(200, 299).alias("good"), next_url(F.col("headers")).alias("next"))))
    pages = _written(asked.groupBy("run_date", "url").agg(last.alias("last")).select("run_date", "url", "last.*"), "settled-pages")

    jumps = pages.where("good and next is not null").select("run_date", "url", "next")
    reached = _written(requests.select("request_id", "run_date", "url").distinct(), "reached-pages")
    count = reached.count()
    while True:
        onward = reached.join(jumps, ["run_date", "url"]).select("request_id", "run_date", F.col("next").alias("url"))
        reached = _written(reached.union(onward).distinct(), "reached-pages")
        before, count = count, reached.count()
        if count == before:
            break
        further = jumps.select("run_date", F.col("url").alias("next"), F.col("next").alias("after"))
        jumps = _written(jumps.join(further, ["run_date", "next"]).select("run_date", "url", F.col("after").alias("next")), "page-jumps")

    tries = F.explode(F.sequence(F.lit(1), F.coalesce(F.col("attempt"), F.lit(retries + 1)))).alias("attempt")
    times = reached.join(pages.select("run_date", "url", "attempt"), ["run_date", "url"], "left").select("request_id", "run_date", "url", tries)
    return times.join(asked.select("run_date", "url", "attempt", "http_status", "headers", "body"), ["run_date", "url", "attempt"], "left").select(
        "request_id", "run_date", "url", "attempt", "http_status", "headers", "body"
    )


# ------------------------------------------------------------------- landing

def land_listings(spark: SparkSession, answers: DataFrame, ref: TableRef, run_dates: list) -> DataFrame:
    """Store ``answers`` once, replacing ``run_dates``, each with the ``reason``
    why it can't be loaded (NULL for a good one); the stored rows."""
    judged = with_payload(answers).select(*answers.columns, "reason")
    tables.create_if_missing(spark, ref, [(f.name, f.dataType) for f in judged.schema.fields])
    tables.replace_dates(spark, ref, judged, run_dates, date_col="run_date")
    return spark.table(ref.name).where(F.col("run_date").isin(run_dates))


def _last_answers(landed: DataFrame) -> DataFrame:
    """The attempt that counts for each page of each listing, and its reason."""
    return landed.groupBy("run_date", "request_id", "url").agg(F.max(F.struct("attempt", "reason", "http_status")).alias("last")).select(
        "run_date", "request_id", "url", "last.*"
    )


def incomplete_listings(landed: DataFrame) -> DataFrame:
    """The page that each incomplete listing could not get, and why."""
    return _last_answers(landed).where("reason is not null").select("run_date", "request_id", "url", "attempt", "http_status", "reason")


def complete_pages(landed: DataFrame) -> DataFrame:
    """The good pages of complete listings, as captures for the bronze job."""
    failed = incomplete_listings(landed).select("run_date", "request_id").distinct()
    path = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return landed.where("reason is null").join(failed, ["run_date", "request_id"], "left_anti").select(
        F.xxhash64("request_id", "run_date", "url").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("page_id"),
        path.alias("endpoint"),
        "run_date",
        F.lit(None).cast("timestamp").alias("fetched_at"),
        "http_status",
        "body",
    )
