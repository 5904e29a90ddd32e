"""Properties of the cart explode over random small batches (the carts are
generated for the test): silver holds exactly one line per products
element, and the reconciliation report balances."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import multiset
from lakecart.operators.lines import cart_lines
from lakecart.plans.silver_reports import silver_reconciliation

CARTS_DDL = (
    "id string, userId string, date string, "
    "products array<struct<productId:string,quantity:int,color:string>>, "
    "shipping_fee double, discount double, ingest_date date"
)

element = st.one_of(
    st.none(),
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["1", "2", "3"])),
        st.one_of(st.none(), st.integers(-2, 1000)),
        st.one_of(st.none(), st.sampled_from(["red", "blue"])),
    ),
)
cart = st.tuples(
    st.one_of(st.none(), st.sampled_from(["10", "11", "12"])),
    st.one_of(st.none(), st.sampled_from(["999", "7"])),
    st.one_of(st.none(), st.sampled_from(["2026-01-01", " 2026-01-02T03:04:05Z ", "05/01/2026"])),
    st.one_of(st.none(), st.lists(element, max_size=4)),
    st.one_of(st.none(), st.sampled_from([0.5, 2.0])),
    st.one_of(st.none(), st.sampled_from([0.25])),
    st.sampled_from([dt.date(2026, 1, 1), dt.date(2026, 1, 2)]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cart, max_size=12))
def test_one_line_per_element(spark, rows):
    carts = spark.createDataFrame(rows, CARTS_DDL)
    want = []
    for oid, uid, date, products, fee, disc, day in rows:
        for e in products or []:
            pid, q, _ = e if e is not None else (None, None, None)
            want.append((oid, uid, pid, q, None if q is None else q * 10.0, fee, disc, date, day))
    lines = cart_lines(carts)
    assert multiset(lines.collect()) == multiset(want)
    assert all(r.balanced for r in silver_reconciliation(carts, lines).collect())


DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]
load = st.tuples(
    st.lists(st.sampled_from(DAYS), min_size=1, max_size=3, unique=True),
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(DAYS)), max_size=6),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(load, min_size=1, max_size=3))
def test_each_date_holds_its_last_batch(spark, loads):
    from pyspark.sql import types as T

    from lakecart.session import new_work_dir, unique_name
    from lakecart.sources import tables

    ref = tables.TableRef(unique_name("p"), new_work_dir(spark, "p"))
    tables.create_if_missing(spark, ref, [("v", T.LongType()), ("ingest_date", T.DateType())])
    expected: dict = {}
    for dates, rows in loads:
        batch = spark.createDataFrame(rows, "v long, ingest_date date")
        counts = tables.replace_dates(spark, ref, batch, dates)
        for d in dates:
            expected[d] = sorted(v for v, day in rows if day == d)
            assert counts[d] == len(expected[d])
    got: dict = {}
    for r in spark.table(ref.name).collect():
        got.setdefault(r.ingest_date, []).append(r.v)
    assert {d: sorted(v) for d, v in got.items()} == {d: v for d, v in expected.items() if v}


text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-/T: Z", max_size=14),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(1990, 2030),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", "T10:00:00Z", " 09:01:34", "x"]),
    ).map(lambda s: s),
    st.sampled_from(["  2026-01-04 ", "05/01/2026", "2026-02-29", "2024-02-29", "\t2026-01-01\n"]),
)


def _python_order_date(s):
    if s is None:
        return None
    t = s.strip()
    head = t[:10]
    if len(head) == 10 and head[4] == "-" and head[7] == "-" and (head[:4] + head[5:7] + head[8:]).isdigit():
        try:
            return dt.date.fromisoformat(head)
        except ValueError:
            return None
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=40))
def test_order_date_matches_python(spark, values):
    from lakecart.functions.dates import order_date

    df = spark.createDataFrame([(v,) for v in values], "date string")
    got = [r[0] for r in df.select(order_date(df["date"])).collect()]
    assert got == [_python_order_date(v) for v in values]
