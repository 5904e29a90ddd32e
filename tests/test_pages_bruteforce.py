"""Page parsing, schema inference and bronze landing checked against a
plain-Python version built on the standard ``json`` module, over the
captured pages of sf0.01."""

import json
from collections import Counter, defaultdict

import pytest

from lakecart.plans import layer_runs as lr
from lakecart.plans.page_reports import infer_record_schema, parse_payloads
from lakecart.sources.files import read_table
from lakecart.sources.pages import quarantined_pages


def classify(status, body):
    if status is None or body is None:
        return "no_response", None
    if not 200 <= status <= 299:
        return "http_status", None
    try:
        value = json.loads(body)
    except ValueError:
        return "malformed_json", None
    if isinstance(value, dict):
        return None, [value]
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return None, value
    return "not_records", None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def captured(spark, folder):
    rows = read_table(spark, folder, "api_pages").collect()
    out = []
    for r in rows:
        reason, records = classify(r.http_status, r.body)
        out.append((r, reason, records))
    return out


def test_quarantine_reasons(spark, folder, captured):
    got = {r.page_id: r.reason for r in quarantined_pages(read_table(spark, folder, "api_pages")).collect()}
    want = {r.page_id: reason for r, reason, _ in captured if reason is not None}
    assert got == want


def test_parse_payloads(spark, folder, captured):
    want = Counter()
    for r, reason, records in captured:
        for i, rec in enumerate(records or []):
            want[(r.page_id, i, text(rec.get("id")), text(rec.get("userId")), len(rec))] += 1
    got = Counter(tuple(x) for x in parse_payloads(read_table(spark, folder, "api_pages")).collect())
    assert got == want


def merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", merge(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        fields = dict(a[1])
        for k, t in b[1]:
            fields[k] = merge(fields.get(k), t)
        return ("struct", tuple(sorted(fields.items())))
    return "string"


def type_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        t = None
        for x in v:
            t = merge(t, type_of(x))
        return ("array", t)
    return ("struct", tuple(sorted((k, type_of(x)) for k, x in v.items())))


def render(t):
    if t is None:
        return None
    if isinstance(t, str):
        return t
    if t[0] == "array":
        inner = render(t[1])
        return f"array<{inner or 'string'}>" if not (isinstance(t[1], tuple) and inner is None) else None
    fields = [(k, render(x)) for k, x in t[1]]
    fields = [(k, x) for k, x in fields if x is not None]
    return "struct<" + ",".join(f"{k}:{x}" for k, x in fields) + ">" if fields else None


def flatten(t, prefix=""):
    out = {}
    for k, x in t[1]:
        name = prefix + k
        if isinstance(x, tuple) and x[0] == "struct":
            out.update(flatten(x, name + "."))
        else:
            rendered = render(x)
            if rendered is not None:
                out[name] = rendered
    return out


def test_infer_record_schema(spark, folder, captured):
    t = None
    for _, _, records in captured:
        for rec in records or []:
            t = merge(t, type_of(rec))
    got = {r.column_name: r.data_type for r in infer_record_schema(spark, read_table(spark, folder, "api_pages")).collect()}
    assert got == flatten(t)


def test_bronze_rows_of_accepted_dates(spark, folder, captured):
    numeric = {"shipping_fee", "discount"}
    by_date = defaultdict(list)
    for r, reason, records in captured:
        by_date[r.run_date].extend(records or [])
    rejected = set()
    for d in sorted(by_date):
        seen_numeric = set()
        bad = False
        for rec in by_date[d]:
            for k, v in rec.items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    seen_numeric.add(k)
                if k in numeric and isinstance(v, str):
                    bad = True
        if bad:
            rejected.add(d)
        else:
            numeric |= seen_numeric
    want = Counter()
    for d, records in by_date.items():
        if d in rejected:
            continue
        for rec in records:
            products = rec.get("products")
            fee, disc = rec.get("shipping_fee"), rec.get("discount")
            want[
                (
                    text(rec.get("id")),
                    text(rec.get("userId")),
                    text(rec.get("date")),
                    text(rec.get("title")),
                    text(rec.get("body")),
                    None if products is None else len(products),
                    None if fee is None else float(fee),
                    None if disc is None else float(disc),
                    d,
                )
            ] += 1
    got = Counter(tuple(x) for x in lr.run_bronze_ingest(spark, folder).collect())
    assert got == want


def _by_date(captured):
    by_date = defaultdict(list)
    for r, reason, records in captured:
        by_date[r.run_date].extend(records or [])
    return by_date




def _rejected(captured):
    numeric = {"shipping_fee", "discount"}
    rejected = set()
    by_date = _by_date(captured)
    for d in sorted(by_date):
        seen, bad = set(), False
        for rec in by_date[d]:
            for k, v in rec.items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    seen.add(k)
                if k in numeric and isinstance(v, str):
                    bad = True
        if bad:
            rejected.add(d)
        else:
            numeric |= seen
    return rejected


def test_conform_posts(spark, folder, captured):
    want = Counter()
    for r, reason, records in captured:
        if r.endpoint.startswith("/posts"):
            for rec in records or []:
                want[(text(rec.get("userId")), text(rec.get("id")), rec.get("title"), rec.get("body"), r.run_date)] += 1
    got = Counter(tuple(x) for x in lr.run_conform_posts_to_bronze(spark, folder).collect())
    assert got == want


def test_page_load_summary(spark, folder, captured):
    rejected = _rejected(captured)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r, reason, records in captured:
        w = want[r.run_date]
        w[0] += 1
        w[1 if reason is None else 2] += 1
        w[3] += len(records or [])
    want = {d: (*v, d in rejected) for d, v in want.items()}
    got = {r.run_date: tuple(r)[1:] for r in lr.run_page_load_summary(spark, folder).collect()}
    assert got == want


def _leaf_paths(rec, prefix=""):
    out = {}
    for k, v in rec.items():
        if isinstance(v, dict):
            out.update(_leaf_paths(v, prefix + k + "."))
        else:
            out[prefix + k] = v
    return out


def test_schema_evolution_and_nested_fields(spark, folder, captured):
    rejected = _rejected(captured)
    by_date = {d: recs for d, recs in _by_date(captured).items() if d not in rejected}
    columns = {"userId", "id", "title", "body"}
    for recs in by_date.values():
        for rec in recs:
            columns |= {p for p, v in _leaf_paths(rec).items() if v is not None}
    want = {}
    nested = {}
    for d, recs in by_date.items():
        leaves = [_leaf_paths(rec) for rec in recs]
        for c in columns:
            want[(d, c)] = sum(1 for leaf in leaves if leaf.get(c) is not None)
        elements = [e for rec in recs for e in (rec.get("products") or [])]
        if elements:
            nested[d] = (
                len(elements),
                sum(1 for e in elements if e is not None and e.get("color") is not None),
                sum(1 for e in elements if e is not None and e.get("quantity") is not None),
            )
    got = {(r.ingest_date, r.column_name): r.non_null for r in lr.run_schema_evolution(spark, folder).collect()}
    assert got == want
    got_nested = {r.ingest_date: tuple(r)[1:] for r in lr.run_nested_field_evolution(spark, folder).collect()}
    assert got_nested == nested


def test_daily_run_gold_rows(spark, folder, captured):
    by_date = _by_date(captured)
    day = max(by_date)
    want = Counter()
    for rec in by_date[day]:
        for e in rec.get("products") or []:
            q = None if e is None else e.get("quantity")
            fee, disc = rec.get("shipping_fee"), rec.get("discount")
            want[
                (
                    text(rec.get("id")),
                    text(rec.get("userId")),
                    None if e is None else text(e.get("productId")),
                    q,
                    None if q is None else q * 10.0,
                    None if fee is None else float(fee),
                    None if disc is None else float(disc),
                    text(rec.get("date")),
                    day,
                )
            ] += 1
    got = Counter(tuple(x) for x in lr.run_daily_medallion_run(spark, folder).collect())
    assert got == want


def test_record_load_history(spark, folder):
    carts = read_table(spark, folder, "carts").collect()
    lines = Counter()
    for r in carts:
        lines[r.ingest_date] += len(r.products or [])
    rows = sorted(lr.run_record_load_history(spark, folder).collect(), key=lambda r: r.ingest_date)
    assert [r.ingest_date for r in rows] == sorted(lines)
    assert all(r.table_name == "silver_orders" and r.operation == "overwrite" for r in rows)
    assert {r.ingest_date: r.added_records for r in rows} == dict(lines)
    assert len({r.snapshot_id for r in rows}) == len(rows)
    times = [r.committed_at for r in rows]
    assert all(a < b for a, b in zip(times, times[1:]))
    assert all(r.source_snapshot_id is not None for r in rows)


def _fits(table, value):
    """Whether a column of type ``table`` stores ``value`` without loss."""
    if value is None or table == value:
        return True
    if table == "string":
        return isinstance(value, str)
    if table == "double":
        return value in ("bigint", "double")
    if isinstance(table, tuple) and isinstance(value, tuple) and table[0] == value[0] == "array":
        return _fits(table[1], value[1])
    if isinstance(table, tuple) and isinstance(value, tuple) and table[0] == value[0] == "struct":
        have = dict(table[1])
        return all(_fits(have[k], t) for k, t in value[1] if k in have)
    return False


def _flat_types(t, prefix=""):
    out = {}
    for k, x in (t[1] if t else ()):
        if isinstance(x, tuple) and x[0] == "struct":
            out.update(_flat_types(x, prefix + k + "."))
        elif x is not None and not (isinstance(x, tuple) and x[0] == "struct"):
            if isinstance(x, tuple) and x[0] == "array" and isinstance(x[1], tuple) and render(x[1]) is None:
                continue
            out[prefix + k] = x
    return out


def _widen(table, value):
    if isinstance(table, tuple) and isinstance(value, tuple) and table[0] == value[0] == "array":
        return ("array", _widen(table[1], value[1]) if value[1] is not None else table[1])
    if isinstance(table, tuple) and isinstance(value, tuple) and table[0] == value[0] == "struct":
        fields = dict(table[1])
        for k, t in value[1]:
            fields[k] = _widen(fields[k], t) if k in fields else t
        return ("struct", tuple(sorted(fields.items())))
    return table


def test_schema_drift(spark, folder, captured):
    table = {"userId": "string", "id": "string", "title": "string", "body": "string"}
    money = {"shipping_fee": "double", "discount": "double", "date": "string"}
    want = set()
    for d, recs in sorted(_by_date(captured).items()):
        t = None
        for rec in recs:
            t = merge(t, type_of(rec))
        seen = _flat_types(t)
        changes, bad = {}, False
        for name, vt in seen.items():
            if name not in table:
                want.add((d, name, "added", None, render(vt) or "array<string>"))
                target = money.get(name, vt)
                bad |= not _fits(target, vt)
                changes[name] = target if not (isinstance(target, tuple) and target == ("array", None)) else ("array", "string")
            elif not _fits(table[name], vt):
                bad = True
                want.add((d, name, "retyped", render(table[name]), render(vt)))
            else:
                changes[name] = _widen(table[name], vt)
        for name, tt in table.items():
            if name not in seen:
                want.add((d, name, "missing", render(tt), None))
        if not bad:
            table.update(changes)
    got = {tuple(r) for r in lr.run_schema_drift(spark, folder).collect()}
    assert got == want


def test_layer_reconciliation(spark, folder, captured):
    rejected = _rejected(captured)
    want = {}
    for d, recs in _by_date(captured).items():
        if d in rejected or not recs:
            continue
        elements = sum(len(rec.get("products") or []) for rec in recs)
        want[d] = (len(recs), elements, elements, elements, True, True, True)
    got = {r.ingest_date: tuple(r)[1:] for r in lr.run_layer_reconciliation(spark, folder).collect()}
    assert got == want
