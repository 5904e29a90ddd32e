"""Bronze fields brought into silver and gold afterwards. The carts are made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from test_pages_bruteforce import _by_date, _rejected, captured, folder, text  # noqa: F401
from test_tables_and_jobs import D1, D2, D3, PAGES_DDL, lake

from lakecart.plans import layer_runs as lr
from lakecart.plans import medallion as m
from lakecart.plans.added_fields import add_fields
from lakecart.plans.history import read_history

FIELDS = {"color": "products.color", "shipping_city": "shipping.address.city"}


def test_every_line_has_its_color_and_city(spark, folder, captured):
    rejected, want = _rejected(captured), Counter()
    for d, records in _by_date(captured).items():
        for rec in records if d not in rejected else []:
            city = ((rec.get("shipping") or {}).get("address") or {}).get("city")
            for e in rec.get("products") or []:
                want[text(rec.get("id")), text((e or {}).get("productId")), (e or {}).get("quantity"), d, (e or {}).get("color"), city] += 1
    assert any(k[4] for k in want) and any(k[5] for k in want)
    got = lr.run_add_fields_to_gold(spark, folder).select("order_id", "product_id", "quantity", "ingest_date", *FIELDS)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_only_dates_with_values_are_built_again(spark):
    cart = {"id": 1, "userId": 7, "products": [{"productId": 1, "quantity": 4}]}
    rich = {"id": 2, "userId": 7, "products": [{"productId": 1, "quantity": 4, "color": "red"}, None], "shipping": {"address": {"city": "Oslo"}}}
    page = lambda i, d, *carts: (i, "/carts", d, dt.datetime(2026, 1, 5), 200, json.dumps(carts))
    pages = spark.createDataFrame([page(1, D1, cart), page(2, D2, rich), page(3, D3, rich)], PAGES_DDL)
    lk = lake(spark, publish=True)
    m.run_dates(spark, lk, pages, [D1, D2])
    loads = lambda: Counter((r.table_name, r.ingest_date) for r in read_history(spark, lk.history).collect())
    before = loads()
    assert add_fields(spark, lk, FIELDS) == [D2]
    assert loads() - before == Counter({("silver_orders", D2): 1, ("gold_orders", D2): 1})
    before = loads()
    assert add_fields(spark, lk, FIELDS) == [] and loads() == before
    m.run_dates(spark, lk, pages, [D3])
    gold = spark.table(lk.gold_target().table.name)
    lines = Counter((r.ingest_date, r.color, r.shipping_city) for r in gold.collect())
    assert lines == {(D1, None, None): 1, (D2, "red", "Oslo"): 1, (D2, None, "Oslo"): 1, (D3, "red", "Oslo"): 1, (D3, None, "Oslo"): 1}
    with pytest.raises(ValueError):
        add_fields(spark, lk, {"color": "title"})
    with pytest.raises(ValueError):
        add_fields(spark, lk, {"Quantity": "title"})
