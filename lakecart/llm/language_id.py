"""Language identification by words first, then by ever shorter character n-grams.

A known word scores each language by the logarithm of its frequency there. An
unseen word is scored by its longest character n-grams that are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import beside, table, text_udf

#: About so many documents of each language are learned from.
DOCS_PER_LANGUAGE = 1000
#: Words and n-grams found less often in every language tell little; they are left to shorter n-grams.
MIN_COUNT = 2
GRAMS = (5, 4, 3, 2, 1)
#: Chunks of text whose scores a worker remembers; each takes some 200 bytes.
REMEMBERED = 100_000
#: Words after which further evidence no longer raises the certainty.
FULL_EVIDENCE = 20

_LETTERS = regex.compile(r"\p{L}+")


class Frequencies:
    """Log frequencies of words or n-grams in each language: one row of a shared table for each unit."""

    def __init__(self, units: list[str], table: np.ndarray):
        self.units, self.table = units, table
        self.row = {u: i for i, u in enumerate(units)}

    def __reduce__(self):
        return type(self), (self.units, self.table)

    def __iter__(self) -> Iterator[str]:
        return iter(self.units)

    def get(self, unit: str) -> np.ndarray | None:
        return None if (i := self.row.get(unit)) is None else self.table[i]


class LanguageModel:
    """Log frequencies of words and n-grams in each of ``languages``."""

    def __init__(self, languages: list[str], words: Frequencies, grams: Frequencies):
        self.languages, self.words, self.grams = languages, words, grams
        self._forget()

    def __reduce__(self):
        return type(self), (self.languages, self.words, self.grams)

    def _forget(self) -> None:
        # Scores by text between spaces, remembered while a worker lives. Row 0 is for those without letters.
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1 << 12, len(self.languages) + 1), np.float32)
        self.used = 1

    def word_scores(self, word: str) -> np.ndarray:
        """The score of one lower-case word in each language."""
        if (known := self.words.get(word)) is not None:
            return known
        marked = f"<{word}>"
        for n in GRAMS:
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def _row(self, chunk: str) -> int:
        """Score a chunk's words and remember it; the last column counts its words."""
        words = _LETTERS.findall(chunk.lower())
        if not words:
            row = 0
        else:
            if self.used == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            row = self.used
            self.used += 1
            self.scores[row, :-1] = sum(self.word_scores(w) for w in words)
            self.scores[row, -1] = len(words)
        self.rows[chunk] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        if len(self.rows) > REMEMBERED:
            self._forget()
        known = self.rows.get
        rows = [row if (row := known(chunk)) is not None else self._row(chunk) for chunk in (text or "").split()]
        if not rows or not self.languages:
            return "und", 0.0
        *total, n = self.scores[np.array(rows)].sum(0, dtype=np.float64)
        if n == 0:
            return "und", 0.0
        total = np.array(total) / n * min(n, FULL_EVIDENCE)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _frequencies(counts: DataFrame, unit: str, languages: list[str]) -> Frequencies:
    """Smoothed log frequency of each unit in each language."""
    wide = counts.groupBy(unit).agg(*[F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)])
    totals = np.array(wide.agg(*[F.sum(f"n{i}") for i in range(len(languages))]).first(), dtype=float)
    rows = wide.where(F.array_max(F.array(*[f"n{i}" for i in range(len(languages))])) >= MIN_COUNT).collect()
    counted = np.array([r[1:] for r in rows], float).reshape(-1, len(languages))
    return Frequencies([r[0] for r in rows], np.log((counted + 0.1) / (totals + 0.1 * len(rows))).astype(np.float32))


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a ``lang``.

    From each language about ``docs_per_language`` documents are taken, chosen
    by a hash of their ``key``. Without such rows the model knows no language.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = Frequencies([], np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing)
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(min(1.0, docs_per_language / n))) for x, n in sizes.items()])
    chosen = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = chosen.select("lang", words).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")).cache()
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    # Unseen words are rare ones, so n-grams count each different word once.
    grams = F.explode(F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("word") + 3 - n)), lambda i, n=n: F.substring(marked, i, F.lit(n))) for n in GRAMS])))
    gram_counts = counts.select("lang", grams.alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n"))
    model = LanguageModel(languages, _frequencies(counts, "word", languages), _frequencies(gram_counts, "gram", languages))
    counts.unpersist()
    return model


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. All rows
    and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = text_udf("lang_pred string, score double", lambda: shared.value.predict)
    return docs.withColumn("_language", predict(F.col(text))).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose text is clearly in one of the languages that ``lang`` names."""
    judged = with_language(beside(docs, "text"), fit_languages(docs))
    return judged.where((F.col("lang_pred") != "und") & (F.col("score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
