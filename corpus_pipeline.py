"""From raw documents to training tokens.

Each stage gets what the one before it kept, as a table read back from the
shared folder, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm import byte_bpe, decontamination, language_id, minhash, quality_rules
from lakecart.llm.common import table, written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality_rules.keep_good_documents(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language_id.keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its five-word shingles."""
    return minhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out; drop documents that consist of them."""
    return decontamination.remove_passages(docs, table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``exact`` tells whether decoding gives the text again."""
    rows = byte_bpe.with_round_trip(docs, byte_bpe.tokenizer_ranks())
    return rows.select("doc_id", "lang", "source", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", good_quality),
    ("language ID", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
