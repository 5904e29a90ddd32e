"""Loads keep what they can't replace, and fail rather than lose a value."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.lines import cart_lines
from lakecart.operators.schema import parse_variant_schema, type_text
from lakecart.plans import medallion as m
from lakecart.plans.history_reports import incremental_promotion
from lakecart.plans.layer_runs import conform_posts, new_lake
from lakecart.session import new_work_dir, unique_name
from lakecart.sources import tables
from lakecart.sources.pages import page_records

DAY = dt.date(2026, 1, 5)
PAGES = "page_id bigint, endpoint string, run_date date, fetched_at timestamp, http_status int, body string"


def pages(spark, *answers, endpoint="/carts"):
    """Made-up captures of one day from (status, body) pairs."""
    at = dt.datetime(2026, 1, 5, 3)
    return spark.createDataFrame([(i, endpoint, DAY, at, s, b) for i, (s, b) in enumerate(answers)], PAGES)


def test_quantity_beyond_int_fails(spark):
    carts = "id string, userId string, products array<struct<productId:string,quantity:bigint>>, ingest_date date"
    lines = lambda n: cart_lines(spark.createDataFrame([("1", "2", [("3", n)], DAY)], carts)).collect()
    assert lines(2**31 - 1)[0].quantity == 2**31 - 1 and lines(None)[0].quantity is None
    with pytest.raises(Exception, match="beyond the int range"):
        lines(3_000_000_000)


@pytest.mark.parametrize("numbers, expected", [("2.0", "double"), ("100.0", "double"), ("4", "bigint"), ("4,4.5", "double")])
def test_a_fraction_makes_a_double(spark, numbers, expected):
    found = spark.sql(f"SELECT schema_of_variant_agg(parse_json(x)) FROM VALUES {', '.join(f"('{n}')" for n in numbers.split(','))} AS t(x)").first()[0]
    assert type_text(parse_variant_schema(found)) == expected


def test_last_value_of_a_repeated_key_counts(spark):
    record = page_records(pages(spark, (200, '[{"id":1,"id":2}]'))).select(F.col("record").cast("string")).first()[0]
    assert record == '{"id":2}'


def test_posts_endpoint_with_a_suffix(spark, sf001):
    declared = [("id", T.StringType()), ("ingest_date", T.DateType())]
    assert [tuple(r) for r in conform_posts(spark, pages(spark, (200, '[{"id":7}]'), endpoint="/posts.json"), declared).collect()] == [("7", DAY)]


def test_an_outage_on_a_rerun_keeps_the_date(spark, sf001):
    lake = new_lake(spark, sf001, "outage")
    m.load_bronze(spark, lake, pages(spark, (200, '[{"id":1}]')), [DAY])
    m.load_bronze(spark, lake, pages(spark, (503, "busy"), (None, None)), [DAY])
    assert spark.table(lake.bronze.name).count() == 1
    m.load_bronze(spark, lake, pages(spark, (200, "[]")), [DAY])
    assert spark.table(lake.bronze.name).count() == 0


def test_a_lost_metric_deletes_nothing(spark, monkeypatch):
    class Lost(tables.Observation):
        @property
        def get(self):
            raise RuntimeError("metric lost")

    monkeypatch.setattr(tables, "Observation", Lost)
    ref = tables.TableRef(unique_name("metric"), f"{new_work_dir(spark, 'metric')}/t")
    tables.create_if_missing(spark, ref, [("id", T.LongType()), ("ingest_date", T.DateType())])
    rows = spark.createDataFrame([(1, DAY), (2, DAY)], "id bigint, ingest_date date")
    assert tables.replace_dates(spark, ref, rows, [DAY]) == {DAY: 2}
    assert spark.table(ref.name).count() == 2


def test_a_reload_replaces_streamed_pieces(spark):
    ref = tables.TableRef(unique_name("pieces"), f"{new_work_dir(spark, 'pieces')}/t", partition_by=("ingest_date", "stream_batch"))
    tables.create_if_missing(spark, ref, [("id", T.LongType()), ("ingest_date", T.DateType()), ("stream_batch", T.LongType())])
    other = DAY + dt.timedelta(1)
    tables.append(spark, ref, spark.createDataFrame([(1, DAY, 0), (2, DAY, 1), (3, other, 1)], "id bigint, ingest_date date, stream_batch bigint"))
    tables.replace_dates(spark, ref, spark.createDataFrame([(9, DAY)], "id bigint, ingest_date date"), [DAY])
    assert sorted(r.id for r in spark.table(ref.name).collect()) == [3, 9]


def test_names_without_a_namespace_are_no_layers(spark):
    rows = [("silver_orders", 1, dt.datetime(2026, 1, 6), DAY, None), ("lake.a.silver_orders", 2, dt.datetime(2026, 1, 6), DAY, None)]
    history = spark.createDataFrame(rows, "table_name string, snapshot_id bigint, committed_at timestamp, ingest_date date, source_snapshot_id bigint")
    assert [r.source_table for r in incremental_promotion(history).collect()] == ["lake.a.silver_orders"]


def test_commit_times_are_utc_wherever_the_driver_runs():
    code = (
        "import datetime as dt, tempfile; from pyspark.sql import SparkSession; from lakecart.plans import history as h\n"
        "d = tempfile.mkdtemp(prefix='run-', dir='/tmp')\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.sql.warehouse.dir', d)"
        ".config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
        "t = h.TableRef(name='loads', location=d + '/loads', partition_by=())\n"
        "h.record_loads(s, t, [h.Load('a.silver_orders', dt.date(2026, 1, 5), 1)], dt.datetime(2026, 1, 6, 12))\n"
        "print('AT', s.table('loads').selectExpr('cast(committed_at as string)').first()[0])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], cwd=root, env=os.environ | {"TZ": "America/New_York"}, capture_output=True, text=True, timeout=300)
    assert "AT 2026-01-06 12:00:00" in run.stdout, run.stderr[-2000:]
