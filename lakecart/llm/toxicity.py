"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it can't stand for clean text as
it is. The share of toxic documents tells how much of its risk comes from them;
that part is taken off, but never below zero, where a model only learns its
examples by heart (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import table
from lakecart.llm.importance import WordBuckets

BUCKETS = 1 << 20
#: About so many toxic and unlabelled documents are learned from.
TOXIC_DOCS, UNLABELLED_DOCS = 5000, 20_000
#: Words count whose share of toxic texts lies so many standard errors from that of unlabelled ones.
MIN_DEVIATION = 6
STEPS, RATE, DECAY = 200, 0.1, 3e-5


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityModel:
    """The weight of each word bucket that counts, and the score without any."""

    weights: np.ndarray
    bias: float

    def scores(self, buckets: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
        """Scores of ``docs`` texts; ``buckets`` are their distinct words, ``doc`` the texts that hold them.

        A text without words isn't toxic and scores 0.
        """
        score = _sigmoid(np.bincount(doc, self.weights[buckets], docs) + self.bias)
        return np.where(np.bincount(doc, minlength=docs) > 0, score, 0.0)


def _distinct(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, and the text's place, in order."""
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    both = np.unique(doc * BUCKETS + ids)
    return both % BUCKETS, both // BUCKETS


def non_negative_gradient(score: np.ndarray, toxic: np.ndarray, prior: float) -> np.ndarray:
    """How the corrected risk changes with the evidence for each text.

    ``toxic`` marks the confirmed examples, all others are unlabelled. The risk
    is ``prior`` times that of the examples, plus that of taking the unlabelled
    for clean less the part that the toxic ones among them cause. Where that
    difference is negative, it is raised instead.
    """
    n, m = toxic.sum(), (~toxic).sum()
    as_clean = -np.log(np.maximum(1 - score, 1e-12))
    rest = as_clean[~toxic].sum() / m - prior * as_clean[toxic].sum() / n
    change = np.where(toxic, -prior * score / n, score / m)
    if rest < 0:
        return -change
    return change + np.where(toxic, prior * (score - 1) / n, 0)


def fit_toxicity(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Learn from the distinct word buckets of toxic and unlabelled texts; copies count once."""
    weights = np.zeros(BUCKETS)
    groups = [list({t.tobytes(): t for t in texts}.values()) for texts in (toxic, unlabelled)]
    n, m = map(len, groups)
    if not (n and m and 0 < prior < 1):
        return ToxicityModel(weights, -30.0 if prior < 1 else 30.0)
    share_toxic, share = (np.bincount(np.concatenate(texts), minlength=BUCKETS) / len(texts) for texts in groups)
    pooled = (share_toxic * n + share * m) / (n + m)
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / n + 1 / m))
    used = np.flatnonzero(abs(share_toxic - share) >= MIN_DEVIATION * error)

    texts = groups[0] + groups[1]
    is_toxic = np.arange(n + m) < n
    column, counts = np.full(BUCKETS, -1), np.array([len(t) for t in texts])
    column[used] = np.arange(len(used))
    word, doc = column[np.concatenate(texts)], np.repeat(np.arange(n + m), counts)
    word, doc = word[word >= 0], doc[word >= 0]
    model = np.append(np.zeros(len(used)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, STEPS + 1):  # Adam
        score = _sigmoid(np.bincount(doc, model[word], n + m) + model[-1])
        change = non_negative_gradient(score, is_toxic, prior)
        gradient = np.append(np.bincount(word, change[doc], len(used)) + DECAY * model[:-1], change.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        model -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[used] = model[:-1]
    return ToxicityModel(weights, float(model[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_DOCS, unlabelled_docs: int = UNLABELLED_DOCS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0, 1 or null).

    About ``toxic_docs`` and ``unlabelled_docs`` documents are taken, chosen by a
    hash of their id; the driver gets only their distinct word buckets. Rows
    without an id are not learned from. Without toxic examples every score is 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def part(most: int, of: int, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < min(1.0, most / max(1, of)) * (1 << 20)

    # At most about ``toxic_docs`` ids, so every task can hold them.
    examples = F.broadcast(labels.where((F.col("toxic") == 1) & part(toxic_docs, toxic or 0, 1)).select("doc_id", F.lit(True).alias("toxic")))
    unlabelled = part(unlabelled_docs, docs.count(), 2)
    chosen = docs.join(examples, "doc_id", "left").select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), unlabelled.alias("unlabelled"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = WordBuckets(BUCKETS)
        for batch in batches:
            words = []
            for ids, ends in hashed.by_text(batch.text):
                buckets, doc = _distinct(ids, ends)
                words += [w.astype(np.int32).tobytes() for w in np.split(buckets, np.searchsorted(doc, np.arange(1, len(ends))))]
            yield pd.DataFrame({"toxic": batch.toxic, "unlabelled": batch.unlabelled, "words": pd.Series(words, batch.index, object)})

    rows = chosen.where("toxic or unlabelled").mapInPandas(read, "toxic boolean, unlabelled boolean, words binary").collect()
    texts = [[np.frombuffer(r.words, np.int32) for r in rows if r[kind]] for kind in ("toxic", "unlabelled")]
    return fit_toxicity(*texts, prior=(toxic or 0) / max(1, labelled))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, for each whole text; 0 for null and texts without words.

    All rows and other columns stay; a column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashed = WordBuckets(BUCKETS)
        for texts in batches:
            blocks = [shared.value.scores(*_distinct(ids, ends), len(ends)) for ids, ends in hashed.by_text(texts)]
            yield pd.Series(np.concatenate([np.zeros(0), *blocks]))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("score", F.pandas_udf(score, "double").asNondeterministic()(F.col(text).cast("binary")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of them is held out from learning."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = with_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
