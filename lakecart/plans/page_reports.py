"""Reports over the API page captures: quarantined pages, the records of
good pages, the schema their records need and pages fetched late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.functions.dates import hours_since_midnight_utc, utc_date
from lakecart.operators.schema import infer_record_type, inferred_columns
from lakecart.sources.files import read_table
from lakecart.sources.pages import (
    page_records,
    quarantined_pages,
    record_key_count,
    record_text_field,
)


def run_quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that yield no records, with the reason.  (The quarantine table
    written by the bronze job also keeps each page's body.)"""
    return quarantined_pages(read_table(spark, folder, "api_pages")).select(
        "page_id", "run_date", "http_status", "reason"
    )


def parse_payloads(pages: DataFrame) -> DataFrame:
    """One row per record of every good page, with its top-level id,
    userId (as text) and key count."""
    recs = page_records(pages, keep=("page_id",))
    return recs.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        record_text_field(F.col("record"), "id").alias("id"),
        record_text_field(F.col("record"), "userId").alias("userId"),
        record_key_count(F.col("record")).cast("int").alias("n_keys"),
    )


def run_parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return parse_payloads(read_table(spark, folder, "api_pages"))


def infer_record_schema(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(column_name, data_type)`` every record of every good page needs,
    nested objects flattened to dot-joined names."""
    cols = inferred_columns(infer_record_type(page_records(pages, keep=())))
    return spark.createDataFrame(cols, "column_name string, data_type string")


def run_infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    return infer_record_schema(spark, read_table(spark, folder, "api_pages"))


LATE_PAGE_REPORT_SQL = """
SELECT run_date, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE (fetched_at AT TIME ZONE 'UTC')::DATE > run_date)::BIGINT AS late_pages,
       max(floor((epoch_us(fetched_at) - epoch_us(run_date::TIMESTAMP)) / 3600000000))::BIGINT
         AS max_delay_hours
FROM api_pages GROUP BY run_date
"""


def late_page_report(pages: DataFrame) -> DataFrame:
    """Per run date: pages, pages fetched on a later UTC day, and the
    largest whole-hour delay from the run date's midnight UTC."""
    return pages.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(utc_date(F.col("fetched_at")) > F.col("run_date"), F.lit(1))).alias("late_pages"),
        F.max(hours_since_midnight_utc(F.col("fetched_at"), F.col("run_date"))).alias("max_delay_hours"),
    )


def run_late_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_page_report(read_table(spark, folder, "api_pages"))
