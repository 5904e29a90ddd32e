"""Cart records to silver line items.

A cart holds an array ``products`` of ``{productId, quantity[, color]}``.
Silver has one row per element: ``explode`` (inner, so a NULL or empty array
drops the cart) followed by one projection.  The plan is a narrow
Scan -> Generate -> Project with no shuffle, and only the seven cart columns
and two element fields are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.schema import names_in_records

# Silver's declared columns, in table order.
SILVER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "total_amount",
    "shipping_fee",
    "discount",
    "date",
    "ingest_date",
]

DEFAULT_UNIT_PRICE = 10.0


def line_amount(quantity: Column, unit_price: float = DEFAULT_UNIT_PRICE) -> Column:
    """``quantity * unit_price`` as a double; NULL quantity gives NULL."""
    return quantity.cast("double") * F.lit(float(unit_price))


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _whole_quantity(quantity: Column) -> Column:
    """The quantity as an int; one beyond its range fails the job, none is lost."""
    whole = quantity.try_cast("bigint")
    too_large = F.raise_error(F.concat(F.lit("quantity beyond the int range: "), whole.cast("string")))
    return F.when(whole.isNull() | whole.between(-(2**31), 2**31 - 1), whole.try_cast("int")).otherwise(too_large.cast("int"))


def _element_field(carts: DataFrame, field: str) -> str | None:
    """The name of a ``products.<name>`` field if the elements have it."""
    products = carts.schema["products"].dataType if "products" in carts.columns else None
    names = products.elementType.fieldNames() if isinstance(products, T.ArrayType) and isinstance(products.elementType, T.StructType) else []
    name = field.removeprefix("products.")
    return name if name != field and name in names else None


def _order_field(carts: DataFrame, field: str) -> Column:
    """A bronze column by its name in the records; NULL if bronze lacks it."""
    column = names_in_records(carts.columns).get(field)
    return F.lit(None).cast("string") if column is None else F.col(f"`{column}`")


def has_value(carts: DataFrame, field: str) -> Column:
    """Whether a record holds a value of ``field``, as ``cart_lines`` reads it."""
    name = _element_field(carts, field)
    if name is None:
        return _order_field(carts, field).isNotNull()
    return F.coalesce(F.exists("products", lambda e: e[name].isNotNull()), F.lit(False))


def cart_lines(carts: DataFrame, unit_price: float = DEFAULT_UNIT_PRICE, fields: dict[str, str] | None = None) -> DataFrame:
    """One silver line per ``products`` element of every cart row.

    ``id``/``userId`` become ``order_id``/``customer_id``; the element's
    ``productId`` and ``quantity`` become ``product_id`` and ``quantity``;
    ``date``, fees and ``ingest_date`` are copied unchanged (fees repeat on
    every line of their order).  A NULL element gives a line with NULL
    product fields.  Nothing is deduplicated.  Works for both the stored cart
    shape (string ids) and bronze as inferred from JSON (numeric ids), since
    every id is cast to text and the quantity to int.

    ``fields`` adds text columns as ``{column: field}``: ``products.<name>`` from
    the line's element, any other field from the order.
    """
    cols = set(carts.columns)
    of_element = {c: name for c, field in (fields or {}).items() if (name := _element_field(carts, field))}
    of_order = {c: field for c, field in (fields or {}).items() if c not in of_element}

    def opt(name: str, dtype: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    exploded = carts.select(
        _as_text(F.col("id")).alias("order_id"),
        _as_text(F.col("userId")).alias("customer_id"),
        F.explode("products").alias("item"),
        opt("shipping_fee", "double").cast("double").alias("shipping_fee"),
        opt("discount", "double").cast("double").alias("discount"),
        opt("date", "string").cast("string").alias("date"),
        F.col("ingest_date"),
        *[_as_text(_order_field(carts, field)).alias(c) for c, field in of_order.items()],
    )
    quantity = _whole_quantity(F.col("item.quantity"))
    return exploded.select(
        "order_id",
        "customer_id",
        _as_text(F.col("item.productId")).alias("product_id"),
        quantity.alias("quantity"),
        line_amount(quantity, unit_price).alias("total_amount"),
        "shipping_fee",
        "discount",
        "date",
        "ingest_date",
        *[_as_text(F.col("item")[of_element[c]]).alias(c) if c in of_element else F.col(c) for c in fields or {}],
    )


def n_products(products: Column) -> Column:
    """Element count of an array, NULL when the array is NULL."""
    return F.when(products.isNotNull(), F.size(products))
