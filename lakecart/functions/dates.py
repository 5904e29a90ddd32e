"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def order_date(text: Column) -> Column:
    """Calendar date at the start of an order-date text, else NULL.

    Surrounding white space is removed; the text must begin with a valid
    ``yyyy-MM-dd`` (any time part after it is ignored).  Other shapes such as
    ``dd/MM/yyyy`` and impossible dates such as ``2026-02-30`` give NULL.
    """
    # Any surrounding white space (spaces, tabs, line breaks), not only spaces.
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    head = F.substring(t, 1, 10)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(head, "yyyy-MM-dd")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hours_since_midnight_utc(ts: Column, day: Column) -> Column:
    """Whole hours (rounded down) from ``day`` 00:00 UTC to ``ts``."""
    start = F.unix_date(day).cast("bigint") * F.lit(_MICROS_PER_DAY)
    return F.floor((F.unix_micros(ts) - start) / F.lit(_MICROS_PER_HOUR)).cast("bigint")
