"""Near-duplicate groups with circulant MinHash.

Two permutations give every coordinate of a signature: the first spreads the
shingles once, the second, shifted by one place per coordinate, ranks them.
Bands of coordinates put similar documents into common buckets.

Documents with equal shingle sets are one node from the start. Then each
bucket's members are compared with its most typical one, which joins most
groups with one comparison a document. Buckets that still hold different
groups are searched in blocks, so that no link is missed and no group is ever
spread out into all its pairs. Each link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import beside, table, text_udf, written

COORDINATES = 192
#: Coordinates of the finer signatures that estimate the similarity of candidates.
FINE = 768
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-6
#: Members of a bucket that are compared in one piece, and nodes whose sets are held together.
BLOCK = 512
#: Shingles of a bucket that are held together, some 64 MB.
BLOCK_SHINGLES = 1 << 23


def rows_per_band(percent: int) -> int:
    """The longest bands with which a pair of this similarity is missed at most with chance ``MISS``."""
    s = percent / 100
    return max([r for r in range(1, 13) if (1 - s**r) ** (COORDINATES // r) <= MISS], default=1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    A text with fewer words has all of them as its one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = hashes[:n].copy()
    for i in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[i : i + n]
    return np.unique(mixed)


def signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The least rank of the shingles under the second permutation at each shift."""
    first = (shingles >> np.uint64(32)).astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), 1024):
        x = first[at : at + 1024] + shifts
        # A mixing function of 32 bits that is one to one, so it permutes all values.
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(1), out=least)
    return least


def _sketcher(size: int, rows: int) -> Callable[[str | None], tuple]:
    bands = COORDINATES // rows

    def sketch(text: str | None) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return 0, None, None
        least = signature(shingles)
        keys = np.arange(bands, dtype=np.uint64)
        for column in least[: bands * rows].reshape(bands, rows).T:
            keys ^= keys >> np.uint64(31)
            keys = keys * np.uint64(0xBF58476D1CE4E5B9) + column
        return len(shingles), hashlib.md5(shingles.tobytes()).digest(), keys.view(np.int64)

    return sketch


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` percent of their union in common."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _grouped(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[Iterator[tuple]]:
    """Runs of sorted rows that agree in their first ``keys`` columns, read as they are asked for."""
    rows = (row for b in batches for row in zip(*[b[c].tolist() for c in b.columns]))
    for _, run in groupby(rows, key=lambda r: r[:keys]):
        yield run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are at least ``percent`` similar.

    Nodes are dealt into blocks, and a set travels once to each pair of blocks
    that needs it, not once per pair.
    """
    blocks = max(1, -(-sets.count() // BLOCK))
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    pairs = pairs.select(block("a").alias("i"), block("b").alias("j"), "a", "b")
    needed = pairs.select("i", "j", F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "shingles"), "node")
    rows = needed.select("i", "j", F.lit(0).alias("kind"), F.col("node").alias("a"), F.col("node").alias("b"), "shingles")
    rows = rows.unionByName(pairs.withColumns({"kind": F.lit(1), "shingles": F.lit(None).cast("binary")}))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _grouped(batches, 2):
            held, links = {}, []
            for _, _, kind, a, b, packed in run:
                if kind == 0:
                    held[a] = np.frombuffer(packed, np.uint64)
                    continue
                if similar(held[a], held[b], percent):
                    links.append((a, b))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return rows.repartition("i", "j").sortWithinPartitions("i", "j", "kind").mapInPandas(test, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """``component``, the smallest node reachable, of every node of the links (a, b).

    Each step takes the smallest label among a node and its neighbours and then
    that label's own label, which halves long chains. It ends when nothing
    changes; only the number of changes reaches the driver.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node")
    labels = written(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        after = written(nearer.join(jump, "next").select("node", "before", F.least("next", "jumped").alias("component")), "labels")
        labels = after.drop("before")
        if after.where("before <> component").isEmpty():
            return labels


def _missing_links(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links that join the different components found within one bucket.

    Buckets are cut into blocks, and every two blocks meet in one task. Where
    signatures look similar enough, the full sets decide. A link between nodes
    that others already join there is left out, so there are fewer links than
    nodes, however large a group is.
    """
    labelled = members.join(labels, "node", "left").select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    size = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(size).alias("blocks")).where("low < high")
    blocks = F.col("blocks")
    rows_in = labelled.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("node"), blocks)).join(sets.select("node", "codes", "shingles"), "node")
    rows_in = rows_in.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "component", "n_shingles", "codes", "shingles"
    )
    # So many standard errors below, a similar pair is missed with less than the chance ``MISS``.
    s = percent / 100
    alike = FINE * (s - 5.4 * math.sqrt(s * (1 - s) / FINE))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in _grouped(batches, 3):
            _, i, j, own, node, component, size, packed, shingles = (np.array(c) if k < 7 else c for k, c in enumerate(zip(*run)))
            held = [np.frombuffer(x, np.uint64) for x in shingles]
            codes = np.frombuffer(b"".join(packed), np.uint8).reshape(len(node), FINE)
            index = np.arange(len(node))
            found = []
            for k in range(len(node)):
                # Within a block each pair once, between blocks only across.
                rest = (index > k) if i[0] == j[0] else (own > own[k])
                rest &= (component != component[k]) & (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k]))
                if not rest.any():
                    continue
                at = index[rest]
                for m in at[(codes[at] == codes[k]).sum(1) >= alike]:
                    if component[m] != component[k] and similar(held[k], held[m], percent):
                        found.append((min(node[k], node[m]), max(node[k], node[m])))
                        component[component == component[m]] = component[k]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    links = rows_in.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j").mapInPandas(compare, "a bigint, b bigint")
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document, by its integer ``key``.

    Documents are linked when their sets of ``shingle``-word shingles are at
    least ``percent`` percent similar (intersection over union); the component
    is the smallest key reachable over links. Null and empty texts have an
    empty set and stay alone. Keys must be unique; other columns are left out.
    """
    rows = rows_per_band(percent)
    sketch = text_udf("n_shingles bigint, set_id binary, bands array<bigint>", lambda: _sketcher(shingle, rows))
    sketches = written(docs.select(F.col(key).alias("node"), sketch(F.col(text)).alias("s")).select("node", "s.*"), "sketches")
    # Equal sets are one node, named by its smallest key.
    nodes = written(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("node").alias("first"), F.min_by("bands", "node").alias("bands"), F.min("n_shingles").alias("n_shingles")).select("set_id", F.col("first").alias("node"), "n_shingles", "bands"),
        "nodes",
    )
    slots = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = written(slots.join(shared, "band"), "members")

    def full(value: str | None) -> tuple:
        found = shingle_set(value, shingle)
        return found.tobytes(), signature(found, FINE).astype(np.uint8).tobytes()

    sets = text_udf("shingles binary, codes binary", lambda: full)
    candidates = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(members.select("node").distinct(), "node", "left_semi")
    sets = written(candidates.select("node", sets(F.col("text")).alias("s")).select("node", "s.*"), "sets")

    # The original of many copies sits in the fullest buckets.
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    typical = members.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("other"))).alias("top"))
    pairs = members.join(typical, "band").select(F.col("node").alias("a"), (-F.col("top").getField("other")).alias("b")).where("a <> b").distinct()
    links = written(_confirmed(pairs, sets, percent), "links")
    labels = connected(links)
    more = written(_missing_links(members, sets, labels, percent), "links")
    if not more.isEmpty():
        labels = connected(links.union(more))
    classes = nodes.select("set_id", "node").join(labels, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return sketches.join(classes, "set_id", "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("component", "node").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest ``doc_id``. Repeated and null ids are
    allowed: rows are told apart by a key of their own, stored so that it
    can't change when a part is computed again.
    """
    rows = written(beside(docs, F.monotonically_increasing_id().alias("key")), "rows")
    groups = near_duplicate_groups(rows.select("key", F.col("row.text").alias("text")), key="key", shingle=shingle, percent=percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = groups.join(rows.select("key", F.col("row.doc_id").alias("doc_id")), "key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share 85 percent of their three-word shingles."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
