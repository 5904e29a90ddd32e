"""Ids beyond 2^53 and null ones, many languages, and pages with formulas."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakecart.llm import chat_format, html_text, language_id, minhash

BIG = 2**60


def test_near_duplicates_keep_large_ids_apart(spark):
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(200)] for _ in range(3)]
    rows = [(BIG + 10 * i + k, " ".join(t[:-k] + ["new"] * k if k else t)) for i, t in enumerate(texts) for k in range(4)]
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, BIG + (i - BIG) // 10 * 10) for i, _ in rows}


def test_conversations_with_large_and_null_ids(spark):
    # The turns are made up for this test.
    ids = [2**53 + 1, 2**53, BIG + 1, None, None]
    turns = spark.createDataFrame([(c, t, role, f"{c}") for c in ids for t, role in enumerate(["user", "assistant"])], "conv_id long, turn int, role string, text string")
    want = {2**53: 2, 2**53 + 1: 2, BIG + 1: 2, None: 4}
    assert {r.conv_id: r.n_turns for r in chat_format.format_digests(turns).collect()} == want
    assert {r.conv_id for r in chat_format.format_conversations(turns).collect()} == set(want)


def test_small_languages_keep_their_words(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    # 120 made-up languages of 200 words each.
    vocabulary = {f"l{i:03}": [word() for _ in range(200)] for i in range(120)}
    rows = [(i * 100 + k, " ".join(rng.choices(words, k=400)), lang) for i, (lang, words) in enumerate(vocabulary.items()) for k in range(6)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    known = set(model.words)
    assert all(len(known & set(words)) >= 195 for words in vocabulary.values())
    for lang, words in vocabulary.items():
        assert model.predict(" ".join(words[:30]))[0] == lang
    assert [model.predict(t) for t in ("½ ² Ⅷ ①", None, "12")] == [("und", 0.0)] * 3


def test_all_words_of_a_block_reach_its_features_and_formulas_its_text():
    found = html_text.blocks("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <svg><style>a{}</style><text>y</text></svg> be.</p></article>")
    assert [text for _, text, _ in found] == ["Let x=2 and y be."]
    early, late = (html_text._features([((), f"{'word ' * 60}{last}", 0)])[0] for last in ("alpha", "beta"))
    assert not np.array_equal(early, late)
