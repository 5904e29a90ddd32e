"""Models trained on the sample corpus, judged on rows they didn't learn from."""

import os
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecart.llm import context_tree, html_text, language_id


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_held_out_languages(spark, sf001, corpus):
    got = language_id.document_languages(spark, sf001).where("held_out").join(corpus.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_and_models_without_rows(spark, corpus):
    model = language_id.fit_languages(corpus)
    rows = spark.createDataFrame([(None,), ("",), ("12 # 3",), ("the",), ("the " * 50_000,)], "text string")
    got = language_id.with_language(rows, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "en"] and all(0 <= r.score <= 1 for r in got)
    assert language_id.with_language(rows, language_id.fit_languages(corpus.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_context_tree_beats_word_frequencies_on_held_out_texts(spark, sf001):
    total = context_tree.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_scores_without_text_or_training_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, "b a", None), (4, "a a", "x")], "doc_id bigint, text string, lang string")
    for learn in (F.col("doc_id") > 2, F.lit(False)):
        got = {r.doc_id: r for r in context_tree.score_texts(rows, learn).collect()}
        assert [got[i].n_tokens for i in range(1, 5)] == [1, 1, 3, 3]
        assert all(r.score < 0 for r in got.values())
        assert got[1].score == got[2].score


def test_byte_chances_sum_to_one(spark):
    grams = spark.createDataFrame([(ord("\n") << 8 | b, int(b == 65) * 5) for b in range(256)], "gram bigint, n bigint")
    rows = context_tree.byte_scores(grams, 2).agg(F.sum(F.expr("pow(10d, score)"))).first()
    assert 1 - 1e-9 < rows[0] <= 1 + 1e-9


def test_order_of_words_counts_with_and_without_broadcast_entries(spark, monkeypatch):
    texts = ["red fox ran home"] * 20 + ["red fox ran home", "home ran fox red", "new words"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = lambda: {r.doc_id: r for r in context_tree.score_texts(rows, F.col("doc_id") < 20).collect()}
    got = scores()
    assert got[20].base_score == pytest.approx(got[21].base_score)
    assert got[20].score > got[21].score + 1
    monkeypatch.setattr(context_tree, "HOT_WORDS", 0)
    monkeypatch.setattr(context_tree, "HOT_GRAMS", 0)
    for i, r in scores().items():
        assert (r.n_known, r.base_score, r.score) == pytest.approx((got[i].n_known, got[i].base_score, got[i].score))


def test_main_text_of_unseen_layouts():
    texts = ["Some words to read. They are many, and they go on. " * 9, "Another text with other words in it; it ends here."]
    labeller = html_text.fit_labeller(texts)
    page = (
        "<body><nav><a href=/>Home</a> <a href=/b>News</a></nav><script>var x='<p>no</p>'</script><div class=content><h1>A &amp; B</h1>"
        "<p>First   text that is long enough to read,<br>with a break.<p>Second text, which also goes on for a while.</div>"
        "<div class=comments><p>I liked it!</p></div><footer>&copy; Site</footer>"
    )
    expected = "A & B\nFirst text that is long enough to read, with a break.\nSecond text, which also goes on for a while."
    assert html_text.main_texts(labeller, [page, None, "", "<p>"]) == [expected, "", "", ""]


def test_pipeline_runs_on_odd_rows(spark, odd):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, odd)
    assert rows.where("not exact").count() == 0
    assert 500 < rows.count() < 1000


def test_gram_scores_are_found_whatever_their_hashes():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 1 << 56, 50_000))
    scores = -rng.random(len(grams))
    asked = rng.permutation(np.concatenate([grams[::3], grams[:500], rng.integers(0, 1 << 56, 5_000), [0, (1 << 56) - 1]]))
    by_gram = dict(zip(grams.tolist(), scores.tolist()))
    for known in (len(grams), 1, 0):
        table = dict(list(by_gram.items())[:known])
        found, others = context_tree.GramScores(grams[:known], scores[:known]).find(asked)
        assert found.tolist() == [table[g] for g in asked.tolist() if g in table]
        assert others.tolist() == [g for g in asked.tolist() if g not in table]


def test_language_model_shares_one_table_and_forgets_old_chunks(monkeypatch):
    units = [f"w{i}" for i in range(1000)]
    table = np.random.default_rng(1).random((1000, 2), np.float32)
    frequencies = language_id.Frequencies(units, table)
    model = pickle.loads(pickle.dumps(language_id.LanguageModel(["a", "b"], frequencies, frequencies)))
    # One array for all words: arrays of their own would take several times the memory in each worker.
    assert model.words.get("w7").base is model.words.get("w8").base and model.words.get("x") is None
    assert model.words.get("w7").tolist() == table[7].tolist()
    monkeypatch.setattr(language_id, "REMEMBERED", 50)
    texts = [f"word{'x' * i} again" for i in range(200)]
    first = [model.predict(t) for t in texts]
    assert len(model.rows) < 60 and first == [model.predict(t) for t in texts]
