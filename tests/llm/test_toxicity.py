"""Toxicity scores on documents that were held out, and on odd tables."""

import numpy as np
from pyspark.sql import functions as F

from lakecart.llm import toxicity as tox


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = tox.document_toxicity(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert held[0] > 0.97 and held[1] > 0.85


def test_gradient_is_that_of_the_corrected_risk():
    rng = np.random.default_rng(3)
    toxic = np.arange(12) < 5
    sigmoid = lambda z: 1 / (1 + np.exp(-z))

    def risk(z, prior):
        positive, clean = np.log1p(np.exp(-z)), np.log1p(np.exp(z))
        rest = clean[~toxic].mean() - prior * clean[toxic].mean()
        return prior * positive[toxic].mean() + rest if rest >= 0 else -rest

    for shift, prior in ((0, 0.2), (-3, 0.9)):  # the second has a negative rest
        z = rng.normal(size=12) + np.where(toxic, 2, shift)
        got = tox.non_negative_gradient(sigmoid(z), toxic, prior)
        step = 1e-6 * np.eye(12)
        assert np.allclose(got, [(risk(z + s, prior) - risk(z - s, prior)) / 2e-6 for s in step], atol=1e-6)


def test_odd_rows_and_missing_examples(spark):
    clean = [(i, f"a quiet day number{i} by the sea") for i in range(300)]
    # "blarg" stands for an insult; it is made up for this test.
    rude = [(1000 + i, f"you blarg number{i} by the sea") for i in range(100)]
    odd = [(None, "you blarg"), (2**60, None), (2**60 + 1, ""), (2**60 + 2, "sea " * 90_000 + "blarg"), (5, "a quiet day")]
    docs = spark.createDataFrame([(*r, "x") for r in clean + rude + odd], "doc_id long, text string, score string")
    marks = [(i, 0) for i in range(60)] + [(1000 + i, 1) for i in range(20)] + [(1001, 1), (None, 1), (7, None)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    got = tox.with_toxicity(docs, tox.learn_toxicity(docs, labels))
    assert got.columns == ["doc_id", "text", "score"] and got.count() == 405
    wrong = got.where((F.col("score") >= 0.5) != F.coalesce(F.col("text").contains("blarg"), F.lit(False)))
    assert wrong.collect() == []
    for none in (labels.limit(0), labels.where("toxic = 0")):
        assert tox.with_toxicity(docs, tox.learn_toxicity(docs, none)).agg(F.max("score")).first()[0] < 1e-9
    assert tox.with_toxicity(docs.limit(0), tox.learn_toxicity(docs.limit(0), labels)).collect() == []
