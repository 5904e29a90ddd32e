"""Language-model scores by context-tree weighting over bytes.

A text is read as its words with one space between them and a line feed behind
the last one. Each byte is eight binary decisions. For every decision and every
context of the last 0 to ``depth`` bytes, Krichevsky-Trofimov estimates are
made from the counts; the tree mixes the estimates of all depths by how well
each would have coded the training text. Contexts run over the spaces between
words and end only where the text begins, so the order of the words counts.

Words and contexts are counted over the whole corpus. Only a fixed number of
the most frequent ones is broadcast. The others, none of which is frequent, are
looked up with a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import table, text_udf, written

DEPTH = 6
#: Contexts are dealt to tasks by their last bytes, so many of them.
CUT = 2
#: Entries that are broadcast; a word takes some 100 bytes in a Python worker, a gram 16.
HOT_WORDS, HOT_GRAMS = 200_000, 2_000_000
_FLUSH = 200_000
#: Bytes of text whose grams are made at once, and different grams that are held together.
_PIECE, _HELD = 1 << 20, 1 << 22
#: Stands before and behind every text; no word contains it.
_END = ord("\n")


def tokens(text: str | None) -> list[bytes]:
    """The words of a text between white space, A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _grams(texts: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """Each byte of the texts, and the line feed behind each text, with its context as one number.

    The byte is the lowest one, the last byte of its context the next. The line
    feed before a text is its first context; what lies before that is zero.
    """
    whole = np.frombuffer(b"\n" * (depth + 1) + b"\n".join(texts) + b"\n", np.uint8)
    for at in range(depth + 1, len(whole), _PIECE):
        end = min(len(whole), at + _PIECE)
        code = whole[at:end].astype(np.int64)
        inside = np.ones(len(code), bool)
        for back in range(1, depth + 1):
            before = whole[at - back : end - back]
            code |= np.where(inside, before, 0).astype(np.int64) << (8 * back)
            inside &= before != _END
        yield code


def word_counts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Every different word of all texts with ``n``, its count in those to ``learn`` from."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def flush() -> pd.DataFrame:
            rows = [(w, n if learned else 0) for learned, c in found.items() for w, n in c.items()]
            for c in found.values():
                c.clear()
            return pd.DataFrame(rows, columns=["word", "n"])

        for batch in batches:
            for t, learned in zip(batch["text"].tolist(), batch["learn"].tolist()):
                found[bool(learned)].update(tokens(t if isinstance(t, str) else None))
                if sum(map(len, found.values())) > _FLUSH:
                    yield flush()
        yield flush()

    rows = docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted table of grams and counts from several."""
    codes, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts[order], first)


def gram_counts(docs: DataFrame, learn: Column, depth: int = DEPTH, text: str = "text") -> DataFrame:
    """Every different gram of all texts with ``n``, its count in those to ``learn`` from.

    Each task adds up its own texts first, so common grams are sent once a task.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for learned, part in batch.groupby("learn"):
                texts = [b" ".join(tokens(t if isinstance(t, str) else None)) for t in part["text"].tolist()]
                for code in _grams(texts, depth):
                    codes, counts = np.unique(code, return_counts=True)
                    held.append((codes, counts if learned else np.zeros_like(counts)))
                    if sum(len(c) for c, _ in held[1:]) > _HELD // 2:
                        held = [_added_up(held)]
                        if len(held[0][0]) > _HELD:
                            yield pd.DataFrame(dict(zip(["gram", "n"], held.pop())))
        if held:
            yield pd.DataFrame(dict(zip(["gram", "n"], _added_up(held))))

    rows = docs.select(F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInPandas(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps up where it is exact to ten digits."""
    y, steps = x + 7, x
    for i in range(1, 7):
        steps = steps * (x + i)
    return (y - 0.5) * np.log(y) - y + math.log(2 * math.pi) / 2 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


@dataclass
class _Level:
    """All decisions after contexts of one length: what was counted and how the tree weighs it.

    A ``node`` is a context with the bits of its next byte that are decided
    already, behind a leading 1, in the lowest byte. ``up`` is the place of each
    node in the level of the next shorter contexts.
    """

    node: np.ndarray
    n0: np.ndarray
    n1: np.ndarray
    coded: np.ndarray
    stop: np.ndarray
    up: np.ndarray | None = None


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes of each gram, and the bit that follows each of them."""
    k = np.arange(8)
    byte = grams[:, None] & 255
    return (grams[:, None] & ~255) | (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1


def _climb(node: np.ndarray, n0: np.ndarray, n1: np.ndarray, below: np.ndarray | None, longest: int, shortest: int) -> tuple[list[_Level], tuple]:
    """The levels from ``longest`` to ``shortest`` contexts, shortest first, and the sums for the level above."""
    levels: list[_Level] = []
    for d in range(longest, shortest - 1, -1):
        here = _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - math.log(math.pi) - _log_gamma(n0 + n1 + 1.0)
        # Half the weight on stopping here, half on the longer contexts together.
        coded = here if below is None else np.logaddexp(here, below) - math.log(2)
        level = _Level(node, n0, n1, coded, np.exp(here - math.log(2) - coded))
        node, level.up = np.unique(node & ((1 << 8 * d) - 1), return_inverse=True)
        n0, n1, below = (np.bincount(level.up, x, len(node)) for x in (n0, n1, coded))
        levels.insert(0, level)
    return levels, (node, n0, n1, below)


def _descend(levels: list[_Level], mixed: np.ndarray) -> np.ndarray:
    """Mix the estimates of ever longer contexts.

    ``mixed`` has, for each node above the first level, what stopped contexts
    give a 1 already, the weight that is still open, and the chance of a 1 if
    nothing longer is known. A context never seen leaves them as they are.
    """
    for level in levels:
        sure, left, p = mixed[:, level.up]
        total = level.n0 + level.n1
        one, stop = (level.n1 + 0.5) / (total + 1), level.stop
        known = np.stack([sure + left * stop * one, left * (1 - stop), sure + left * one])
        mixed = np.where(total > 0, known, np.stack([sure, left, p]))
    return mixed


def _subtree(grams: np.ndarray, n: np.ndarray, depth: int) -> tuple[list[_Level], tuple, np.ndarray, np.ndarray]:
    """Levels of the contexts of ``CUT`` bytes and more, with each gram's place in the last one and its bits."""
    nodes, bits = _decisions(grams)
    node, place = np.unique(nodes, return_inverse=True)
    place, times = place.reshape(bits.shape), np.repeat(n.astype(float)[:, None], 8, 1)
    n0, n1 = (np.bincount(place.ravel(), (times * (bits == b)).ravel(), len(node)) for b in (0, 1))
    return *_climb(node, n0, n1, None, depth, CUT), place, bits


def byte_scores(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Add ``score``, the log10 probability of a gram's byte after its context, to counted ``grams``.

    Grams with count 0 add contexts but no evidence: an empty context leaves
    the mixture of the shorter ones as it is. Contexts with the same last
    ``CUT`` bytes form a tree of their own, made by one task. The driver joins
    these trees; it gets at most 255 decisions for each of 256 bytes.
    """
    trees = grams.groupBy(F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * CUT) - 1)))

    def roots(group: pd.DataFrame) -> pd.DataFrame:
        _, above, _, _ = _subtree(group.gram.to_numpy(), group.n.to_numpy(), depth)
        return pd.DataFrame(dict(zip(["node", "n0", "n1", "below"], above)))

    sums = trees.applyInPandas(roots, "node long, n0 double, n1 double, below double").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "below")])
    top = sums.orderBy("node").toPandas()
    levels, (root, *_) = _climb(*(top[c].to_numpy() for c in ("node", "n0", "n1", "below")), CUT - 1, 0)
    start = np.repeat([[0.0], [1.0], [0.5]], len(root), 1)
    shared = grams.sparkSession.sparkContext.broadcast((top.node.to_numpy(), _descend(levels, start)))

    def scores(group: pd.DataFrame) -> pd.DataFrame:
        levels, (node, *_), place, bits = _subtree(group.gram.to_numpy(), group.n.to_numpy(), depth)
        known, mixed = shared.value
        one = _descend(levels, mixed[:, np.searchsorted(known, node)])[2][place]
        return group.assign(score=np.log10(np.where(bits == 1, one, 1 - one)).sum(1))

    return trees.applyInPandas(scores, "gram long, n long, score double")


class GramScores:
    """Scores by gram, found by a hash of the gram.

    Grams with the same hash stand together, so the first place looked at is
    nearly always the right one. A binary search over so many grams would wait
    for the memory at every step.
    """

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.shift = np.uint64(63 - max(1, len(grams)).bit_length())
        hashes = self._hash(grams)
        order = np.argsort(hashes, kind="stable")
        self.start = np.append(0, np.cumsum(np.bincount(hashes, minlength=1 << 64 - int(self.shift)))).astype(np.int32)
        self.longest = int(np.diff(self.start).max())
        # The last row is for hashes above all others.
        self.grams, self.scores = np.append(grams[order], -1), np.append(scores[order], 0.0)

    def _hash(self, grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of those ``grams`` that are known, in their order, and the others."""
        hashes = self._hash(grams)
        place = self.start[hashes]
        there = self.grams[place] == grams
        rest = np.flatnonzero(~there)
        for step in range(1, self.longest):
            at = self.start[hashes[rest]] + step
            inside = at < self.start[hashes[rest] + 1]
            rest, at = rest[inside], at[inside]
            if not len(rest):
                break
            hit = self.grams[at] == grams[rest]
            place[rest[hit]], there[rest[hit]] = at[hit], True
            rest = rest[~hit]
        return self.scores[place[there]], grams[~there]


def _most_frequent(rows: DataFrame, most: int) -> Column:
    """Holds for the rows with the largest ``n``, at most ``most`` of them; equal counts stay together."""
    least, taken = None, 0
    for n, count in rows.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        taken += count
        if taken > most:
            break
        least = n
    return F.lit(False) if least is None else F.col("n") >= least


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every whole text by a model of the rows for which ``learn`` holds.

    Returns the unique ``key``, ``n_tokens`` (words and one end), ``n_known``
    of them, ``train_tokens``, the unigram ``base_score``, the model's
    ``score`` (both log10 probabilities) and ``bits_per_byte``. A null or empty
    text is an end alone. Without rows to learn from all words are unknown.
    """
    texts = docs.where(learn).count()
    words = written(word_counts(docs, learn, text), "words")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, different = total + texts, different + (texts > 0)
    base = lambda n: F.log10((n + 0.5) / (total + 0.5 * (different + 1)))
    words = words.withColumn("base", base(F.col("n")))
    grams = written(byte_scores(written(gram_counts(docs, learn, depth, text), "grams"), depth), "grams")
    hot_words = words.where(_most_frequent(words, HOT_WORDS)).toArrow()
    hot_grams = grams.where(_most_frequent(grams, HOT_GRAMS)).select("gram", "score").toArrow()
    # The last row is for words that aren't there.
    values = np.vstack([np.column_stack([hot_words["n"].to_numpy() > 0, hot_words["base"].to_numpy()]), np.zeros(2)])
    known = GramScores(hot_grams["gram"].to_numpy(), hot_grams["score"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((hot_words["word"].to_pylist(), values, known))

    def make():
        names, values, known = shared.value
        row = {w: i for i, w in enumerate(names)}.get

        def of_text(t: str | None) -> tuple:
            found = tokens(t)
            at = np.fromiter((row(w, -1) for w in found), np.int64, len(found))
            n_known, base_score = values[at].sum(0).tolist()
            other_words = [found[i] for i in np.flatnonzero(at < 0)]
            score, other_grams = 0.0, []
            for code in _grams([b" ".join(found)], depth):
                scores, others = known.find(code)
                score += float(scores.sum())
                other_grams += others.tolist()
            return len(found), len((t or "").encode("utf-8", "replace")), int(n_known), base_score, score, other_words or None, other_grams or None

        return of_text

    sums = text_udf("n bigint, size bigint, known bigint, base double, score double, words array<binary>, grams array<bigint>", make)
    parts = written(docs.select(F.col(key).alias("key"), sums(F.col(text)).alias("s")).select("key", "s.*"), "parts")
    more_words = parts.select("key", F.explode("words").alias("word")).join(words, "word").groupBy("key")
    more_words = more_words.agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"), F.sum("base").alias("more_base"))
    more_grams = parts.select("key", F.explode("grams").alias("gram")).join(grams.select("gram", "score"), "gram").groupBy("key").agg(F.sum("score").alias("more_score"))
    whole = parts.drop("words", "grams").join(more_words, "key", "left").join(more_grams, "key", "left").fillna(0)
    return whole.withColumn("score", F.col("score") + F.col("more_score")).select(
        F.col("key").alias(key),
        (F.col("n") + 1).alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("more_base") + base(F.lit(texts))).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / (F.col("size") + 1)).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learns from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
