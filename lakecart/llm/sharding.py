"""Proportional stratified interleaving of a corpus into training shards.

Rows are shuffled within their source by a seeded hash and ranked. Sorting all
rows by their fractional rank deals every source evenly over the whole order,
so any contiguous cut has the corpus mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.llm.common import table


def _ranked(rows: DataFrame, groups: list[str], block: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's 1-based rank within ``groups`` and the group's row count.

    ``block`` cuts the order into ranges. Only one range is ever sorted in a
    task; the rows before it are counted, so that a group may hold any share
    of all rows.
    """
    rows = rows.withColumn("_block", block)
    counts = rows.groupBy(*groups, "_block").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns(
        {"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), total: F.sum("_n").over(whole)}
    ).drop("_n")
    within = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy(*order))
    return (
        rows.withColumn("_within", within)
        .join(offsets, [*groups, "_block"])
        .withColumn(rank, F.col("_before") + F.col("_within"))
        .drop("_before", "_within", "_block")
    )


def interleaved_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` so that shard sizes differ by one row at most.

    ``key`` must identify the rows; a null source is a source of its own. An
    empty table gives an empty table, fewer rows than shards leave shards
    empty. ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    n = rows.count()
    blocks = max(1, math.isqrt(n))
    # The hash as a fraction of its range; equal hashes are ordered by key.
    shuffled = rows.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
            "_hash": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / float(1 << 53),
        }
    )
    ranked = _ranked(shuffled, ["_source"], F.floor(F.col("_hash") * blocks), ["_hash", key], "_rank", "_of")
    ranked = ranked.withColumns({"_share": (F.col("_rank") - 0.5) / F.col("_of"), "_all": F.lit(0)})
    placed = _ranked(ranked, ["_all"], F.floor(F.col("_share") * blocks), ["_share", "_hash", key], "_place", "_n")
    shard = F.expr(f"(_place - 1) * {shards} div {max(1, n)}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.expr(f"_place - 1 - (shard * {n}L + {shards - 1}) div {shards}"))
        .drop("_source", "_hash", "_rank", "_of", "_share", "_all", "_place", "_n")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the whole corpus into eight shards with the mixture of its sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(docs, "doc_id", "source", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
