"""Spelling variants against a plain comparison of every two words."""

import random

import pytest
from pyspark.sql import functions as F

from lakecart.llm.spelling import latin_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("tile_words", [3, 1000])
def test_equals_comparing_every_two_words(spark, tile_words):
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(220)}
    words |= {"x" * n for n in range(1, 9)} | {"long" * 40, "long" * 40 + "s", "lang" + "long" * 39}
    counts = {w: rng.choice([1, 2, 4, 9, 20, 50, 300]) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    got = {tuple(r) for r in spelling_variants(rows, tile_words=tile_words).collect()}
    assert got == plain_variants(counts)


def test_no_words_and_a_ratio_that_could_loop(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(empty, min_ratio=1)


def test_latin_words_of_odd_texts(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "Été ÉTÉ a-b\u0000c 12", "x"), (2, "😀don't😀", "x")]
    got = latin_words(spark.createDataFrame(rows, "doc_id int, text string, word string"))
    assert sorted((r.word for r in got.collect())) == sorted(["Été", "ÉtÉ", "a", "b", "c", "don", "t"])
    assert got.columns == ["doc_id", "text", "word"] and got.where(F.col("doc_id").isNull()).count() == 5
