"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.session import new_work_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Characters of text after which a worker hands on the results it holds.
HELD_CHARS = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def beside(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` packed into the column ``row``, with ``columns`` beside it.

    Working columns then never clash with those of ``docs``, whatever their names.
    """
    return docs.select(F.struct("*").alias("row"), *columns)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation
    of everything before it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_udf(returns: str, make: Callable[[], Callable[[str | None], tuple]]):
    """A vectorised function of a text column that returns a struct.

    ``make`` runs once per task and returns the function applied to each text,
    which gives the struct's fields in order. Results are handed on in small
    parts, since those of a whole batch can take several times its memory.
    Marked non-deterministic only so that the optimizer never evaluates it
    twice for one row.
    """
    names = [part.split()[0] for part in returns.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({n: pd.Series(list(c), dtype=object) for n, c in zip(names, zip(*rows))}, columns=names)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = make()
        for texts in batches:
            rows, held = [], 0
            for t in texts:
                t = t if isinstance(t, (str, bytes)) else None
                rows.append(of_text(t))
                held += len(t or "")
                if held >= HELD_CHARS:
                    yield frame(rows)
                    rows, held = [], 0
            if rows:
                yield frame(rows)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, returns).asNondeterministic()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
