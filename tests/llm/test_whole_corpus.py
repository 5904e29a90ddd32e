"""Repeated rows, missing ids, and hosts with many and deep sections."""

from lakecart.llm import minhash, url_templates


def test_one_row_stays_of_repeated_rows_and_null_ids_are_kept(spark):
    text = lambda k: " ".join(f"{k}w{i}" for i in range(40))
    rows = [(5, text("a"), "x"), (5, text("a"), "x"), (3, text("a") + " end", "y"), (None, text("b"), "z"), (None, text("c"), "z"), (None, text("c"), "z"), (7, text("c"), "k"), (7, text("d"), "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [rows[2], rows[3], rows[6], rows[7]]


def test_sections_stay_apart_among_many_siblings_and_far_down(spark):
    # Made-up addresses: two large sections among 40 stray pages, and two that part at the fifth segment.
    urls = [(f"/{part}/{i}", part == "bad") for part in ("bad", "good") for i in range(60)] + [(f"/stray{i}", None if i % 2 else i % 4 == 0) for i in range(40)]
    deep = [(f"/a/b/c/d/{part}/{i}", part == "bad") for part in ("bad", "good") for i in range(60)]
    rows = spark.createDataFrame([("wide.test", *u) for u in urls] + [("deep.test", *u) for u in deep], "host string, path string, blocked boolean")
    got = {r.template: r["count"] for r in url_templates.path_templates(rows).groupBy("template").count().collect()}
    assert got == {"wide.test/bad/*": 60, "wide.test/good/*": 60, "wide.test/*": 40, "deep.test/*/*/*/*/bad/*": 60, "deep.test/*/*/*/*/good/*": 60}
