import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecart.operators.schema import (
    ColumnNameCollision,
    FlatSchema,
    infer_record_type,
    inferred_columns,
)
from lakecart.plans.page_reports import parse_payloads
from lakecart.sources.pages import page_records, with_payload

PAGES_DDL = "page_id long, endpoint string, run_date date, fetched_at timestamp, http_status int, body string"


def pages(spark, bodies):
    """Page captures around bodies made up for each test."""
    d = dt.date(2026, 1, 1)
    t = dt.datetime(2026, 1, 1, 5)
    rows = [(i, "/carts?skip=0", d, t, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES_DDL)


def test_quarantine_reasons(spark):
    # Made-up bodies, some deliberately broken (truncated, trailing text).
    df = pages(
        spark,
        [
            (200, '{"id": 1}'),
            (200, "[]"),
            (200, '  [{"id":1},{"id":2}]  '),
            (200, '{"x":1} trailing'),
            (200, "{bad"),
            (200, '[{"a":1}, 2]'),
            (200, '"text"'),
            (None, None),
            (200, None),
            (404, '{"error":"missing"}'),
            (503, "<html>busy</html>"),
            (204, '{"carts":[{"id":1}],"total":1}'),
        ],
    )
    got = {r.page_id: r.reason for r in with_payload(df).select("page_id", "reason").collect()}
    assert got == {
        0: None,
        1: None,
        2: None,
        3: "malformed_json",
        4: "malformed_json",
        5: "not_records",
        6: "not_records",
        7: "no_response",
        8: "no_response",
        9: "http_status",
        10: "http_status",
        11: None,
    }


def test_parse_payloads_positions_ids_and_keys(spark):
    df = pages(
        spark,
        [
            (200, '[{"id": 5, "userId": 7, "n": null, "m": {}}, {"id": "x"}]'),
            (200, '{"carts":[{"id":1}],"total":1}'),
            (200, "[]"),
        ],
    )
    got = sorted(tuple(r) for r in parse_payloads(df).collect())
    assert got == [(0, 0, "5", "7", 4), (0, 1, "x", None, 1), (1, 0, None, None, 2)]


def test_inference_merges_types(spark):
    df = pages(
        spark,
        [
            (200, '[{"id":1,"fee":2,"s":{"g":{"lat":1.5}},"p":[{"q":1}],"t":"a","z":null,"e":{}}]'),
            (200, '[{"id":2,"fee":2.5,"p":[{"q":2,"c":"red"}],"t":3,"b":true}]'),
        ],
    )
    cols = dict(inferred_columns(infer_record_type(page_records(df))))
    assert cols == {
        "b": "boolean",
        "fee": "double",
        "id": "bigint",
        "p": "array<struct<c:string,q:bigint>>",
        "s.g.lat": "double",
        "t": "string",
    }


def test_flatten_collision_raises(spark):
    df = pages(spark, [(200, '[{"a.b":1,"a":{"b":2}}]')])
    with pytest.raises(ColumnNameCollision):
        FlatSchema.of(infer_record_type(page_records(df)))


def test_records_keep_repeats(spark):
    df = pages(spark, [(200, '[{"id":1},{"id":1}]'), (200, '[{"id":1},{"id":1}]')])
    assert page_records(df).count() == 4
    assert page_records(df).where(F.col("position") == 1).count() == 2


def test_empty_arrays_infer_as_text_arrays(spark):
    df = pages(spark, [(200, '[{"id":1,"tags":[]},{"id":2,"tags":[null]}]')])
    assert dict(inferred_columns(infer_record_type(page_records(df))))["tags"] == "array<string>"


def test_empty_arrays_fit_an_array_of_structs_column(spark):
    from pyspark.sql import types as T

    from lakecart.operators.schema import can_store, parse_variant_schema, storage_type, widen

    products = T.ArrayType(T.StructType([T.StructField("productId", T.LongType())]))
    unknown = FlatSchema.of(parse_variant_schema("OBJECT<products: ARRAY<VOID>>")).types()["products"]
    assert can_store(products, unknown) and widen(products, unknown) == products
    assert storage_type(unknown) == T.ArrayType(T.StringType())


def test_conform_matches_by_name(spark):
    from pyspark.sql import types as T

    from lakecart.operators.schema import conform

    df = spark.createDataFrame([(2, "7", 1.5)], "quantity long, customer_id string, shipping_fee double")
    target = [
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("shipping_fee", T.DoubleType()),
    ]
    out = conform(df, target)
    assert out.columns == ["order_id", "customer_id", "quantity", "shipping_fee"]
    assert tuple(out.first()) == (None, "7", 2, 1.5)
    with pytest.raises(ValueError):
        conform(df.withColumn("extra", F.lit(1)), target)
    with pytest.raises(ValueError):
        conform(df, target, allow_missing=False)


def test_inference_keeps_keys_that_differ_in_case(spark):
    df = pages(spark, [(200, '[{"userId": 1, "userid": "x"}]')])
    assert dict(inferred_columns(infer_record_type(page_records(df)))) == {"userId": "bigint", "userid": "string"}


def test_conform_posts_fails_on_a_field_the_table_lacks(spark):
    from pyspark.sql import types as T

    from lakecart.plans.layer_runs import conform_posts

    declared = [(n, T.StringType()) for n in ("userId", "id", "title", "body")] + [("ingest_date", T.DateType())]
    d = dt.date(2026, 1, 1)
    t = dt.datetime(2026, 1, 1, 5)
    # Made-up post records; the second page carries an undeclared field.
    ok = spark.createDataFrame([(1, "/posts?skip=0", d, t, 200, '[{"userId": 3, "id": 10, "title": " Hi\\t"}]')], PAGES_DDL)
    rows = [tuple(r) for r in conform_posts(spark, ok, declared).collect()]
    assert rows == [("3", "10", " Hi\t", None, d)]
    bad = ok.union(spark.createDataFrame([(2, "/posts?skip=10", d, t, 200, '[{"id": 11, "likes": 4}]')], PAGES_DDL))
    with pytest.raises(ValueError):
        conform_posts(spark, bad, declared)
