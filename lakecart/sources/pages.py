"""API page captures: which pages are loadable, why the others are not, and
the JSON records each good page holds.

A page row carries ``page_id, endpoint, run_date, fetched_at, http_status,
body``.  Bodies are parsed once, on the executors, into Spark's binary
VARIANT form; everything downstream (record split, key counts, schema
inference, typed extraction) reads the variant, never the text again.

A body must be exactly one JSON value.  ``try_parse_json`` alone accepts
trailing text after the first value, so the body is parsed inside a
two-element wrapper array ``[<body>, <end marker>]``: the wrapper parses, has
two elements and ends with the marker only when the body is one complete
value followed by nothing but white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second element of the wrapper array; a body would have to end with this
# exact JSON text to be mistaken for a complete value.
_END_MARKER = "\\u0000\\u0001end-of-body"

QUARANTINE_REASONS = ["no_response", "http_status", "malformed_json", "not_records"]


def _wrapped(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARKER}"]')))


def with_payload(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (the body as VARIANT, NULL unless the body is exactly
    one JSON value), ``kind`` (``object``, ``array``, ``other``),
    ``reason`` (NULL for a good page, else why it yields no records) and
    ``records`` (array of record variants; NULL unless the page is good).

    Each body is parsed once and every later step reads the parsed value
    once.  The parse and ``records`` carry ``spark_partition_id()`` so that
    they are not deterministic for the optimizer: a later filter (on
    ``reason``, or the non-empty filter inferred for an explode of
    ``records``) is then not pushed below them, which would inline the
    parse and the scans of the payload into the filter and repeat them for
    every page.
    """
    # A repeated key is valid JSON; its last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse = F.when(
        (F.spark_partition_id() >= 0) & F.col("body").isNotNull(), _wrapped(F.col("body"))
    )
    w = F.col("_w")
    parts = F.col("_parts")
    complete = (
        w.isNotNull()
        & (F.size(parts) == 2)
        & (F.try_variant_get(w, "$[1]", "string") == F.lit("\u0000\u0001end-of-body"))
    )
    top = F.col("_top")
    kind = (
        F.when(top.startswith("OBJECT"), F.lit("object"))
        .when(top.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )
    elements = F.col("_elements")
    # The merged element type is OBJECT only when every non-null element is
    # an object (VOID when there are none); null elements are tested apart.
    all_objects = (top.startswith("ARRAY<OBJECT") | (top == "ARRAY<VOID>")) & F.forall(
        elements, lambda e: ~F.is_variant_null(e)
    )
    status_ok = F.col("http_status").between(200, 299)
    reason = (
        F.when(F.col("http_status").isNull() | F.col("body").isNull(), F.lit("no_response"))
        .when(~status_ok, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("malformed_json"))
        .when(
            (F.col("kind") == "object") | ((F.col("kind") == "array") & all_objects),
            F.lit(None).cast("string"),
        )
        .otherwise(F.lit("not_records"))
    )
    records = F.when(
        (F.spark_partition_id() >= 0) & F.col("reason").isNull(),
        F.when(F.col("kind") == "object", F.array(F.col("payload"))).otherwise(elements),
    )
    return (
        pages.withColumn("_w", parse)
        .withColumn("_parts", w.try_cast("array<variant>"))
        .withColumn("payload", F.when(complete, parts[0]))
        .withColumn("_top", F.schema_of_variant(F.col("payload")))
        .withColumn("_elements", F.when(top.startswith("ARRAY"), F.col("payload").try_cast("array<variant>")))
        .withColumn("kind", kind)
        .withColumn("reason", reason)
        .withColumn("records", records)
        .drop("_w", "_parts", "_top", "_elements")
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no records, with the first reason that applies.

    The body is kept so the page can be inspected or refetched.  A valid
    empty array is not quarantined: it is a good page with no records.
    """
    return with_payload(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "endpoint", "run_date", "fetched_at", "http_status", "reason", "body"
    )


def page_records(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "endpoint", "run_date", "fetched_at")) -> DataFrame:
    """One row per JSON record of every good page: the page columns in
    ``keep``, ``position`` (0-based index in the page) and ``record``
    (VARIANT).  A lone object, envelopes included, is one record at
    position 0; repeated pages each give their records."""
    # Pages that are not good have NULL records, which explode to no rows.
    return with_payload(pages).select(*keep, F.posexplode("records").alias("position", "record"))


def record_text_field(record: Column, key: str) -> Column:
    """A top-level value of a record as text: a JSON number as its decimal
    digits, a JSON string as is, NULL when absent or null."""
    return F.try_variant_get(record, json_path([key]), "string")


def record_key_count(record: Column) -> Column:
    """Number of top-level keys, keys holding null or ``{}`` included."""
    return F.size(record.try_cast("map<string,variant>"))


def json_path(keys: list[str]) -> str:
    """A variant path selecting nested object keys, e.g. ``$['a']['b']``."""
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)
