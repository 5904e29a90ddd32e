"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a new policy, or the question of what a
single rule costs, is a bitwise filter or count over the ledger and never
reads a text again. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import SPACE, SPACE_RUN, beside, let, table

WINDOW = 8

#: Rule names in bit order, each with the condition under which a document fails.
#: Names are only ever appended, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 5 * n_words",
    "repeated_lines": "n_lines >= 10 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda s: F.array_sort(
                F.filter(
                    F.transform(
                        s,
                        lambda x, k: F.when(
                            (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i
                        ),
                    ),
                    lambda i: i.isNotNull(),
                )
            ),
        )
        # Each repeated window adds the words up to the next one's start.
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0),
                lambda a, n: a + n,
            ),
        )

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
        )

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(
            let(F.transform(words, lambda w: F.xxhash64(w)), windows),
            lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)),
        )
    )


def measurements(text: Column) -> Column:
    """The struct of numbers that the rules compare; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.cast("long").alias("n_symbols"))


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``failed_rules``.

    A null or empty text has zero in every measurement and so fails
    ``too_few_words``. Repeated rows give repeated ledger rows; other columns
    of ``docs`` are left out, whatever their names.
    """
    measured = docs.select(F.col(key), measurements(F.col(text)).alias("m")).select(
        key, "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_dup_lines", "m.w.n_repeat_words", "m.l.n_lines"
    )
    bits = [F.when(F.expr(failed), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, failed in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed_rules", mask)


def passes(policy: Policy, failed_rules: Column | None = None) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    failed = F.col("failed_rules") if failed_rules is None else failed_rules
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first counted per bitmask, at most two to the number of
    rules, so the rest does not depend on the number of documents.
    """
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules]))
    return (
        masks.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents whose text passes ``policy``, with all their columns."""
    measured = beside(docs, "text").select("row", measurements(F.col("text")).alias("m"))
    flat = measured.select("row", "m.w.*", "m.l.*", "m.n_symbols")
    failed = [F.expr(RULES[rule]) for rule in policy.rules]
    return flat.where(~functools.reduce(operator.or_, failed, F.lit(False))).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the corpus by the base and the standard policy."""
    return quality_ledger(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(STANDARD)).alias("kept"),
        "n_lines",
        "failed_rules",
    )
