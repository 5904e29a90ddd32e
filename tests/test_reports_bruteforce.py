"""Reports without an exact SQL statement, checked against plain Python
over the collected rows of small tables."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from lakecart.plans import bronze_reports as br
from lakecart.plans import sketches as sk
from lakecart.plans.silver_reports import silver_lines
from lakecart.sources.files import read_table


def test_current_carts_picks_a_row_of_the_latest_date(spark, odd):
    carts = read_table(spark, odd, "carts")
    got = {r.order_id: r for r in br.run_current_carts(spark, odd).collect()}
    rows = defaultdict(list)
    for r in carts.collect():
        if r.id is not None:
            rows[r.id].append(r)
    assert set(got) == set(rows)
    for oid, rs in rows.items():
        g = got[oid]
        dates = {r.ingest_date for r in rs}
        assert g.first_ingest_date == min(dates) and g.last_ingest_date == max(dates)
        assert g.load_dates == len(dates)
        latest = {(r.userId, None if r.products is None else len(r.products)) for r in rs if r.ingest_date == max(dates)}
        assert (g.customer_id, g.n_products) in latest


def test_merging_dates_in_order_equals_one_pass(spark, sf001):
    carts = read_table(spark, sf001, "carts")
    dates = sorted(r[0] for r in carts.select("ingest_date").distinct().collect())[:6]
    some = carts.where(F.col("ingest_date").isin(dates))
    state = br.cart_snapshot(some.where(F.col("ingest_date") == dates[0]))
    for d in dates[1:] + [dates[-1]]:
        state = br.merge_cart_batch(state, some.where(F.col("ingest_date") == d))
    key = lambda r: (r.order_id, r.first_ingest_date, r.last_ingest_date, r.load_dates)
    assert sorted(map(key, state.collect())) == sorted(map(key, br.current_carts(some).collect()))


def test_sketches_within_bounds(spark, sf001):
    lines = silver_lines(spark, sf001).collect()
    per_date = defaultdict(set)
    qty = defaultdict(list)
    per_customer = defaultdict(int)
    for r in lines:
        if r.customer_id is not None:
            per_date[r.ingest_date].add(r.customer_id)
            per_customer[r.customer_id] += 1
        if r.quantity is not None:
            qty[r.ingest_date].append(r.quantity)
    for r in sk.run_approx_distinct_customers_per_date(spark, sf001).collect():
        exact = len(per_date[r.ingest_date])
        assert r.customers == exact if exact <= 100 else abs(r.customers - exact) <= 0.05 * exact
    for r in sk.run_approx_quantity_quantiles(spark, sf001).collect():
        vals = sorted(qty[r.ingest_date])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    top = sk.run_approx_top_customers(spark, sf001).collect()
    total = len(lines)
    kth = sorted(per_customer.values(), reverse=True)[len(top) - 1]
    names = {r.customer_id for r in top}
    for r in top:
        assert per_customer[r.customer_id] <= r.lines <= per_customer[r.customer_id] + 0.001 * total
    for c, n in per_customer.items():
        if n > kth + 0.001 * total:
            assert c in names


def test_late_arrival_reads_only_leading_iso_dates(spark):
    rows = [
        ("2026-01-01T10:00:00Z", dt.date(2026, 1, 5)),
        ("  2026-01-04 ", dt.date(2026, 1, 5)),
        ("05/01/2026", dt.date(2026, 1, 5)),
        ("2026-02-30", dt.date(2026, 3, 5)),
        (None, dt.date(2026, 1, 5)),
        ("2026-01-03 23:59:59", dt.date(2026, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "date string, ingest_date date")
    got = {r.ingest_date: (r.rows, r.late_rows, r.unreadable_rows) for r in br.late_arrival_report(df).collect()}
    assert got == {dt.date(2026, 1, 5): (5, 2, 2), dt.date(2026, 3, 5): (1, 0, 1)}


def test_current_state_table_merges_in_place(spark, sf001):
    from lakecart.plans.current_state import merge_date
    from lakecart.session import new_work_dir, unique_name
    from lakecart.sources.tables import TableRef

    carts = read_table(spark, sf001, "carts")
    dates = sorted(r[0] for r in carts.select("ingest_date").distinct().collect())[:5]
    ref = TableRef(unique_name("current"), new_work_dir(spark, "current"), partition_by=())
    for d in dates:
        merge_date(spark, ref, carts.where(F.col("ingest_date") == d))
    key = lambda r: (r.order_id, r.first_ingest_date, r.last_ingest_date, r.load_dates)
    once = sorted(map(key, br.current_carts(carts.where(F.col("ingest_date").isin(dates))).collect()))
    assert sorted(map(key, spark.table(ref.name).collect())) == once
    merge_date(spark, ref, carts.where(F.col("ingest_date") == dates[-1]))
    assert sorted(map(key, spark.table(ref.name).collect())) == once
