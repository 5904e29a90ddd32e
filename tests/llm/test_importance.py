"""Importance resampling against a plain version of the same sums."""

import hashlib
import math
import re
import zlib
from collections import Counter

from lakecart.llm import importance as imp


def plain_draw(docs, target, buckets, share, min_words):
    """Rows (id, words, weight, score, rank) of texts given as (id, text)."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % buckets
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, text in docs:
        found = words(text)
        weight = sum(gain(bucket(w)) for w in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {r: n for n, r in enumerate(fit[: len(fit) * share // 100], 1)}
    return [(*r, ranks.get(r)) for r in rows]


def test_equals_plain_sums_on_odd_texts(spark):
    texts = [None, "", "é É 12 Ab ab AB", "x" * 5000 + " b c", "日本語 text。" * 9, "a b c d\u007fe", "the word " * 3000]
    docs = [(2**60 + i, texts[i % 7] if i % 2 else f"{texts[i % 7]} word{i % 5} more words {i}") for i in range(90)] + [(None, "a lone row without an id")]
    target = ["Word4 more words", None, "the 日本語"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, weight string").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    gains = imp.bucket_gains(imp.bucket_counts(rows, buckets=50), imp.bucket_counts(items, buckets=50))
    got = imp.draw(imp.with_weights(rows, gains), "doc_id", share_percent=30, min_words=3)
    assert sorted(got.columns) == ["doc_id", "n_features", "rank", "score", "text", "weight"]
    found = {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert found == set(plain_draw(docs, target, 50, 30, 3))


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c")] * 10 + [(2, "c")], "doc_id long, text string")
    gains = imp.bucket_gains(imp.bucket_counts(rows), imp.bucket_counts(rows.limit(0)))
    got = imp.draw(imp.with_weights(rows, gains), "doc_id", share_percent=50, min_words=2).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len(got) == 11
    assert imp.draw(imp.with_weights(rows.limit(0), gains), "doc_id").collect() == []


def test_registered_draw_equals_plain_sums(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain_draw([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.collect()], 10_000, 10, 20)
    assert {tuple(r) for r in imp.document_importance(spark, sf001).collect()} == set(expected)
