"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever storage it lies."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop)
    return bool(status.isDirectory())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    Column pruning and filters are left to Catalyst, which pushes them into
    the Parquet scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
