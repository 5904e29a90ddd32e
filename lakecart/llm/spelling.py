"""Spelling variants: words one edit apart, traced to their commonest form.

One inserted, deleted or replaced letter leaves either the first or the second
half of a word as it was. Words that share such a half are laid into tiles of
bounded size, and each tile compares all its words at once as padded matrices
of code points: two words are one edit apart when their common beginning and
common ending together reach the longer length less one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.common import ascii_lower, written

#: About so many words lie in a tile.
TILE_WORDS = 1000
#: A word's form is at least so many times as frequent.
MIN_RATIO = 2

_FOUND = "word string, n_near long, form string, form_n long"


def latin_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row per run of Latin letters in ``text``, as ``word``.

    Only A to Z are lower-cased. Null texts and texts without letters give no row;
    a column ``word`` of ``docs`` is replaced.
    """
    words = F.explode(F.split(ascii_lower(F.col(text)), "[^a-zÀ-ÿ]+"))
    return docs.withColumn("word", words).where("word <> ''")


def _code_points(words: list[str]) -> np.ndarray:
    """The words' code points, one row each, padded with zeros at the end."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _common_start(points: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For the ``pairs`` set in a square matrix, how many leading code points agree."""
    alike, length = pairs.copy(), np.zeros(pairs.shape, np.int32)
    for column in points.T:
        alike &= column[:, None] == column
        if not alike.any():
            break
        length += alike
    return length


def _near_words(tile: pd.DataFrame) -> pd.DataFrame:
    """Each word's near words within a tile: their number and the commonest."""
    found_words, n_near, forms, counts = [], [], [], []
    # A pair is compared at the length of its longer word.
    for longest, rows in tile.sort_values(["n", "word"], ascending=[False, True]).groupby("longest"):
        words, meet, part = rows.word.to_numpy(object), rows.meet.to_numpy(), rows.part.to_numpy()
        whole = rows.word.str.len().to_numpy() == longest
        pairs = (meet[:, None] == meet) & (whole[:, None] | whole)
        # Two parts of a very common half meet to compare across, not within.
        pairs &= ~rows.across.to_numpy()[:, None] | (part[:, None] != part)
        np.fill_diagonal(pairs, False)
        if not pairs.any():
            continue
        start = _common_start(_code_points(list(words)), pairs)
        end = _common_start(_code_points([w[::-1] for w in words]), pairs)
        near = pairs & (start + end >= longest - 1)
        # Words that share both halves also meet by the first one; they count there.
        near &= rows.first_half.to_numpy()[:, None] | (start < longest // 2)
        found = near.any(1)
        best = near[found].argmax(1)
        found_words.extend(words[found])
        n_near.extend(near[found].sum(1))
        forms.extend(words[best])
        counts.extend(rows.n.to_numpy()[best])
    return pd.DataFrame({"word": pd.Series(found_words, dtype=object), "n_near": n_near, "form": pd.Series(forms, dtype=object), "form_n": counts})


def _tiles(vocabulary: DataFrame, tile_words: int) -> DataFrame:
    """Lay each word into the tiles where it meets every word one edit away."""
    length = F.length("word")
    halves = []
    for longest in (length, length + 1):  # as the longer word of a pair, and as the shorter one
        half = F.floor(longest / 2).cast("int")
        halves += [
            F.struct(longest.alias("longest"), F.lit(True).alias("first_half"), F.left("word", half).alias("half")),
            F.struct(longest.alias("longest"), F.lit(False).alias("first_half"), F.right("word", longest - half).alias("half")),
        ]
    laid = vocabulary.select("word", "n", F.inline(F.array(*halves))).withColumn("meet", F.xxhash64("longest", "first_half", "half")).drop("half")
    common = laid.groupBy("meet").count().where(F.col("count") > tile_words).select("meet", F.ceil(F.col("count") / tile_words).cast("int").alias("parts"))
    tiles = max(1, 4 * vocabulary.count() // tile_words)
    # A very common half is cut into parts, and each two parts meet in a tile of their own.
    part = F.coalesce(F.pmod(F.xxhash64("word"), "parts"), F.lit(0)).cast("int")
    cut = laid.join(common, "meet", "left").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    tile = F.when(F.col("parts").isNull(), F.pmod("meet", F.lit(tiles))).otherwise(F.xxhash64("meet", F.least("part", "other"), F.greatest("part", "other")))
    return cut.select("word", "n", "longest", "first_half", "meet", "part", (F.col("part") != F.col("other")).alias("across"), tile.alias("tile"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, as ``root``.

    Each round doubles the steps taken. A form is a multiple as frequent as its
    word, so chains are short and have no loops.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = steps.drop("moved")
        if steps.where("moved").isEmpty():
            return links


def spelling_variants(vocabulary: DataFrame, min_ratio: int = MIN_RATIO, tile_words: int = TILE_WORDS) -> DataFrame:
    """For each ``word`` with its count ``n``, the frequent word that it varies.

    Adds ``n_near``, the number of words one edit away; ``form``, the commonest
    of them (ties: the first in code-point order) if it is at least
    ``min_ratio`` (2 or more) times as frequent, with its count ``form_n``; and
    ``root``, where the forms of forms end, or the word itself. Words must be
    distinct and not null; counts must be positive. An empty vocabulary gives an
    empty table. Further columns are dropped.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be 2 or more, or forms could lead in circles")
    vocabulary = written(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    near = (
        _tiles(vocabulary, tile_words)
        .groupBy("tile")
        .applyInPandas(_near_words, _FOUND)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best"))
    )
    varies = F.col("best.form_n") >= min_ratio * F.col("n")
    judged = written(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(varies, F.col("best.form")).alias("form"), F.when(varies, F.col("best.form_n")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
