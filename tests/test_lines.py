import datetime as dt

from lakecart.operators.lines import SILVER_COLUMNS, cart_lines

CARTS_DDL = (
    "id string, userId string, date string, "
    "products array<struct<productId:string,quantity:int,color:string>>, "
    "shipping_fee double, discount double, ingest_date date"
)


def test_explode_edge_cases(spark):
    # Made-up carts covering empty, absent, null and repeated elements.
    d = dt.date(2026, 1, 1)
    rows = [
        ("1", "7", "2026-01-01T09:30:00Z", [("1", 4, None), ("2", 1, None)], 4.5, 0.25, d),
        ("2", "7", " 2026-01-01 ", [], None, None, d),
        ("3", "7", None, None, None, None, d),
        ("4", "7", "x", [None], None, None, d),
        ("5", "7", "x", [("3", None, "red")], None, None, d),
        ("6", "7", "x", [("4", 2, None), ("4", 2, None)], None, None, d),
        ("7", None, "x", [("5", 0, None), ("6", -1, None)], 1.0, None, d),
    ]
    got = cart_lines(spark.createDataFrame(rows, CARTS_DDL))
    assert got.columns == SILVER_COLUMNS
    out = sorted(((r.order_id, r.product_id, r.quantity, r.total_amount) for r in got.collect()), key=str)
    assert out == sorted(
        [
            ("1", "1", 4, 40.0),
            ("1", "2", 1, 10.0),
            ("4", None, None, None),
            ("5", "3", None, None),
            ("6", "4", 2, 20.0),
            ("6", "4", 2, 20.0),
            ("7", "5", 0, 0.0),
            ("7", "6", -1, -10.0),
        ],
        key=str,
    )
    fees = {r.order_id: (r.shipping_fee, r.discount, r.date) for r in got.collect()}
    assert fees["1"] == (4.5, 0.25, "2026-01-01T09:30:00Z")


def test_unit_price_is_a_parameter(spark):
    df = spark.createDataFrame([("1", "7", "x", [("1", 3, None)], None, None, dt.date(2026, 1, 1))], CARTS_DDL)
    assert cart_lines(df, 2.5).first().total_amount == 7.5


def test_plan_is_narrow_without_python(spark, sf001):
    df = cart_lines(spark.read.parquet(f"{sf001}/carts.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
