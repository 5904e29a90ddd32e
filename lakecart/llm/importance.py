"""Importance resampling: draw the documents that look most like a target corpus.

Words are hashed into buckets. A bucket gains as it is more frequent in the
target than in the corpus; a document's weight is the sum of its words' gains.
Adding Gumbel noise to the weights and taking the highest draws documents
without replacement, in proportion to their importance.

The checksums are computed for many words at once: distinct words of equal
length form a matrix of bytes, which is worked through column by column.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.llm.common import table, written

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

#: Texts are worked on in blocks of about so many bytes.
_BLOCK_BYTES = 1 << 20
#: Longer words are too rare to fill a matrix.
_LONG_WORD = 1 << 10
#: Words remembered in a Python worker.
_KNOWN_WORDS = 400_000

#: Lower-cases A to Z and turns all other ASCII but digits and a to z into spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _crc_steps() -> np.ndarray:
    """The checksum's change for each byte value (CRC-32, reflected polynomial)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def crc32_of_all(words: list[bytes]) -> np.ndarray:
    """The CRC-32 of each of many words."""
    out = np.empty(len(words), np.uint32)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for length, places in itertools.groupby(order, key=lambda i: len(words[i])):
        places = list(places)
        if length > _LONG_WORD:
            out[places] = [zlib.crc32(words[i]) for i in places]
            continue
        matrix = np.frombuffer(b"".join([words[i] for i in places]), np.uint8).reshape(len(places), length)
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[places] = ~crc
    return out


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A to Z lower-cased."""
    return text.translate(_WORD_BYTES).split() if text else []


class WordBuckets:
    """Hash words into buckets, remembering those of common words."""

    def __init__(self, buckets: int):
        self.buckets, self.known = buckets, {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, (crc32_of_all(new) % self.buckets).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def by_text(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of texts: the buckets of all their words, and where each text's words end."""
        block, size = [], 0
        for text in texts:
            block.append(words_of(text))
            size += len(text or b"")
            if size >= _BLOCK_BYTES:
                yield self._block(block)
                block, size = [], 0
        if block:
            yield self._block(block)

    def _block(self, block: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        return self(list(itertools.chain.from_iterable(block))), np.cumsum([len(words) for words in block])


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Each task sends its sums only."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed, total = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for ids, _ in hashed.by_text(batch.text):
                total += np.bincount(ids, minlength=buckets)
        used = total.nonzero()[0]
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down."""
    s, t, size = corpus.tolist(), target.tolist(), len(corpus)
    all_s, all_t = sum(s) + size, sum(t) + size
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_features``, the number of words, and ``weight``, the sum of their gains.

    A null text or one without words has 0 of both. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashed = WordBuckets(len(shared.value))
        for texts in batches:
            n, weight = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for ids, ends in hashed.by_text(texts):
                sums = np.concatenate([[0], shared.value[ids].cumsum()])
                n.append(np.diff(ends, prepend=0))
                weight.append(np.diff(sums[ends], prepend=0))
            yield pd.DataFrame({"n_features": np.concatenate(n), "weight": np.concatenate(weight)})

    weigh.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    of_text = F.pandas_udf(weigh, "n_features long, weight long").asNondeterministic()
    return docs.withColumn("_weighed", of_text(F.col(text).cast("binary"))).withColumns(
        {"n_features": F.col("_weighed.n_features"), "weight": F.col("_weighed.weight")}
    ).drop("_weighed")


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variable that only ``seed`` and ``key`` decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296)))


def draw(weighed: DataFrame, key: str, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score``, weight plus noise, and ``rank`` among the drawn rows, from 1.

    Drawn are the highest scores, ``share_percent`` of the rows with at least
    ``min_words`` words; equal scores go to the smaller key, equal keys in any
    order. Rows not drawn have a null rank. A null key counts as empty text.
    Columns named ``score`` and ``rank`` are replaced.
    """
    score = F.col("weight") + gumbel_noise(F.col(key), seed)
    rows = weighed.drop("score", "rank")
    packed = rows.select(F.struct("*").alias("row"), score.alias("score"), (F.col("n_features") >= min_words).alias("fit"), F.col(key).alias("key"))
    scored = written(packed, "scored")
    drawn = scored.where("fit").count() * share_percent // 100
    # Ranges of the order are ranked apart, each after the rows of the ranges before it.
    ranges = written(scored.repartitionByRange(F.desc("fit"), F.desc("score"), F.asc("key")).withColumn("part", F.spark_partition_id()), "ranges")
    before = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("fit"), F.desc("score"), F.asc("key"))) + F.col("before")
    ranked = ranges.join(F.broadcast(before), "part").withColumn("place", place)
    return ranked.select("row.*", "score", F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the corpus towards the style of the benchmark texts."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(table(spark, folder, "benchmark")))
    return draw(with_weights(docs, gains).drop("text"), "doc_id")
