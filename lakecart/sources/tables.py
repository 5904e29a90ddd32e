"""Layer tables: create if missing, append, replace whole load dates, add
columns and widen nested structs, all through Spark's catalog and SQL.

Tables are external catalog tables (``USING <format> ... LOCATION``) so the
data outlives any one session: when a session finds no catalog entry but
files at the location, it registers the table again over them, with the
columns the files hold, and recovers the partitions.

Replacing dates uses ``INSERT OVERWRITE``: the table is created with the
option ``partitionOverwriteMode=dynamic``, so an overwrite replaces exactly
the dates present in the batch and never touches the others; a date whose
batch is empty is cleared with a static ``PARTITION (ingest_date = ...)``
overwrite of no rows.  Writers are assumed to be one per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partitions that are emptied at the same time.
_AT_ONCE = 8


@dataclass(frozen=True)
class TableRef:
    """Where a layer table lives and how it is stored."""

    name: str
    location: str | None = None
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ("ingest_date",)
    options: dict = field(default_factory=dict, hash=False, compare=False)
    label: str | None = None

    @property
    def history_name(self) -> str:
        """The name load-history rows use for this table."""
        return self.label or self.name


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(columns: list[tuple[str, T.DataType]]) -> str:
    return ", ".join(f"{_q(n)} {t.simpleString()}" for n, t in columns)


def _files_schema(spark: SparkSession, ref: TableRef) -> T.StructType | None:
    """Merged schema of the data files at the table location, if any."""
    if not ref.location or not path_exists(spark, ref.location):
        return None
    try:
        return spark.read.format(ref.fmt).option("mergeSchema", "true").load(ref.location).schema
    except AnalysisException:
        return None


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, through Hadoop's FileSystem for the URI."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def exists(spark: SparkSession, ref: TableRef) -> bool:
    return spark.catalog.tableExists(ref.name)


def create_if_missing(spark: SparkSession, ref: TableRef, columns: list[tuple[str, T.DataType]]) -> bool:
    """Create ``ref`` with ``columns`` unless it exists; True if created.

    An existing table and its rows are left untouched.  If the location
    already holds files (written by an earlier session), the table is
    registered over them with the union of the declared columns and the
    columns found in the files, and its partitions are recovered.
    """
    if exists(spark, ref):
        return False
    cols = list(columns)
    found = _files_schema(spark, ref)
    if found is not None:
        have = {n for n, _ in cols}
        cols += [(f.name, f.dataType) for f in found.fields if f.name not in have]
    data_cols = [(n, t) for n, t in cols if n not in ref.partition_by]
    part_cols = [(n, t) for n, t in cols if n in ref.partition_by]
    opts = {"partitionOverwriteMode": "dynamic", **ref.options}
    stmt = f"CREATE TABLE IF NOT EXISTS {ref.name} ({_ddl(data_cols + part_cols)}) USING {ref.fmt}"
    stmt += " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in opts.items()) + ")"
    if ref.partition_by:
        stmt += " PARTITIONED BY (" + ", ".join(_q(c) for c in ref.partition_by) + ")"
    if ref.location:
        stmt += f" LOCATION '{ref.location}'"
    spark.sql(stmt)
    if found is not None and ref.partition_by:
        spark.sql(f"ALTER TABLE {ref.name} RECOVER PARTITIONS")
    return True


def table_columns(spark: SparkSession, ref: TableRef) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in spark.table(ref.name).schema.fields]


def temp_view(df: DataFrame) -> str:
    name = f"batch_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def select_in_table_order(spark: SparkSession, ref: TableRef, df: DataFrame) -> DataFrame:
    """Batch columns matched by name to the table, in table order and types."""
    target = table_columns(spark, ref)
    names = {n for n, _ in target}
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise ValueError(f"{ref.name}: batch has columns the table lacks: {extra}")
    return df.select(
        *[
            (F.col(_q(n)).cast(t) if n in df.columns else F.lit(None).cast(t)).alias(n)
            for n, t in target
        ]
    )


def append(spark: SparkSession, ref: TableRef, df: DataFrame) -> None:
    """Append rows by column name, with no deduplication."""
    view = temp_view(select_in_table_order(spark, ref, df))
    try:
        spark.sql(f"INSERT INTO {ref.name} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_dates(
    spark: SparkSession,
    ref: TableRef,
    df: DataFrame,
    dates: list[dt.date],
    date_col: str = "ingest_date",
    count_rows: bool = True,
    by_date: bool = False,
) -> dict[dt.date, int]:
    """Make the rows of each date in ``dates`` exactly the batch's rows.

    ``by_date`` tells that the batch is read from files laid out by date. Its rows
    are then written where they are read, without a shuffle.

    Dates outside ``dates`` are never touched.  A date with no rows in the
    batch ends up empty.  Returns the rows each date now holds, counted
    from the written partitions (Parquet footers only), which is what a
    history row records (with ``count_rows=False``, 1 marks a date that
    received rows and the partitions are not read back).
    """
    if not dates:
        return {}
    if date_col not in ref.partition_by:
        raise ValueError(f"{ref.name} is not partitioned by {date_col}; dates cannot be replaced")
    batch = select_in_table_order(spark, ref, df.where(F.col(date_col).isin(list(dates))))
    # The dates the batch holds are collected while it is written (one
    # set-valued aggregate, bounded by the number of dates), not by a
    # second pass over the batch.
    obs = Observation(f"dates_{uuid.uuid4().hex[:12]}")
    observed = batch.observe(obs, F.collect_set(F.col(date_col)).alias("dates"))
    # Rebalance on the date: with adaptive execution each date becomes
    # files of the advisory size, a large date is split over many tasks and
    # small dates are not scattered into one file per task.
    (observed if by_date else observed.hint("rebalance", date_col)).write.insertInto(ref.name, overwrite=True)
    try:
        written = set(obs.get["dates"])
    except Exception:
        # The optimizer removes the observation when it proves the batch
        # empty, and metrics can be lost. Only the batch itself can tell.
        written = {r[0] for r in batch.select(date_col).distinct().collect()}
    # Finer partitions that the batch doesn't name hold the date's old rows.
    finer = [c for c in ref.partition_by if c != date_col and c not in df.columns]
    if finer:
        clear_partitions(spark, ref, [p for p in partitions(spark, ref) if _as_date(p[date_col]) in dates and any(p[c] for c in finer)])
    if count_rows and written:
        counts = rows_per_date(spark, ref, [d for d in dates if d in written], date_col)
    else:
        counts = {d: 1 for d in written}
    counts = {d: counts.get(d, 0) for d in dates}
    clear_partitions(spark, ref, [p for p in partitions(spark, ref) if counts.get(_as_date(p[date_col])) == 0])
    return counts


def partitions(spark: SparkSession, ref: TableRef) -> list[dict[str, str | None]]:
    """The values of each partition, from the catalog (no data read)."""
    rows = [dict(part.split("=", 1) for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {ref.name}").collect()]
    return [{k: None if v in ("null", "__HIVE_DEFAULT_PARTITION__") else v for k, v in row.items()} for row in rows]


def _as_date(value: str | None) -> dt.date | None:
    return dt.date.fromisoformat(value) if value else None


def drop_partitions(spark: SparkSession, ref: TableRef, partitions: list[dict[str, str | None]]) -> None:
    """Empty whole partitions and take them out of the catalog."""
    clear_partitions(spark, ref, partitions)
    if partitions:
        spark.sql(f"ALTER TABLE {ref.name} DROP IF EXISTS " + ", ".join(f"PARTITION ({_spec(p)})" for p in partitions))


def _spec(values: dict[str, str | None]) -> str:
    return ", ".join(f"{_q(c)} = " + ("NULL" if v is None else f"'{v}'") for c, v in values.items())


def clear_partitions(spark: SparkSession, ref: TableRef, partitions: list[dict[str, str | None]]) -> None:
    """Overwrite whole partitions with no rows; they stay in the catalog."""
    if not partitions:
        return
    data = [T.StructField(n, t) for n, t in table_columns(spark, ref) if n not in ref.partition_by]
    nothing = spark.createDataFrame([], T.StructType(data))
    if ref.location and len(partitions) > 1:
        # Writes through the table share its folder for temporary files and so must
        # wait for each other. Those to the partitions' own folders need not.
        def clear(values: dict[str, str | None]) -> None:
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if values[c] is None else values[c]}" for c in ref.partition_by)
            nothing.write.format(ref.fmt).mode("overwrite").save(f"{ref.location}/{folder}")

        with ThreadPoolExecutor(_AT_ONCE) as pool:
            list(pool.map(clear, partitions))
        spark.catalog.refreshTable(ref.name)
        return
    view = temp_view(nothing)
    try:
        for values in partitions:
            spark.sql(f"INSERT OVERWRITE TABLE {ref.name} PARTITION ({_spec(values)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def partition_dates(spark: SparkSession, ref: TableRef, date_col: str = "ingest_date") -> set[dt.date]:
    """Dates that currently have a partition, from the catalog (no data read)."""
    return {_as_date(p[date_col]) for p in partitions(spark, ref)} - {None}


def rows_per_date(spark: SparkSession, ref: TableRef, dates: list[dt.date], date_col: str = "ingest_date") -> dict[dt.date, int]:
    rows = (
        spark.table(ref.name)
        .where(F.col(date_col).isin(list(dates)))
        .groupBy(date_col)
        .count()
        .collect()
    )
    return {r[date_col]: r["count"] for r in rows}


def add_columns(spark: SparkSession, ref: TableRef, columns: list[tuple[str, T.DataType]]) -> None:
    """Add top-level nullable columns; existing rows read NULL."""
    if columns:
        spark.sql(f"ALTER TABLE {ref.name} ADD COLUMNS ({_ddl(columns)})")


def replace_definition(spark: SparkSession, ref: TableRef, columns: list[tuple[str, T.DataType]]) -> None:
    """Re-register an external table with a wider schema over the same files.

    Used to add fields inside nested structs (e.g. array elements), which
    ``ALTER TABLE`` cannot do for file tables.  Only the catalog entry is
    replaced: the table is external, so its data files stay as they are and
    older files read the new fields as NULL.
    """
    if not ref.location:
        raise ValueError(f"{ref.name}: nested fields can only be added to tables with a location")
    spark.sql(f"DROP TABLE IF EXISTS {ref.name}")
    create_if_missing(spark, ref, columns)
    if ref.partition_by:
        spark.sql(f"ALTER TABLE {ref.name} RECOVER PARTITIONS")
