"""Typed values of a record in which only what doesn't fit its type is left out.

``extract_column`` casts a value as a whole. Here each part is judged by the kind it
was sent as: text isn't taken for a number, nor a fraction for a whole number. A part
that doesn't fit reads NULL, and :func:`misfits` lists it with its original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.schema import json_path

MISFITS_DDL = "array<struct<column_name:string,value:string>>"

_NUMBERS = "BIGINT|DECIMAL|DOUBLE|FLOAT"
_WHOLE = "BIGINT|DECIMAL\\(\\d+,0\\)"  # 2.0 is a whole number as well
_KINDS = {
    T.LongType: _WHOLE,
    T.IntegerType: _WHOLE,
    T.DoubleType: _NUMBERS,
    T.StringType: f"STRING|BOOLEAN|{_NUMBERS}",
    T.BooleanType: "BOOLEAN",
    T.ArrayType: "ARRAY",
    T.StructType: "OBJECT",
    T.MapType: "OBJECT",
}


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _fits(value: Column, dtype: T.DataType) -> Column:
    """Whether a value was sent as a kind that ``dtype`` keeps without loss."""
    fits = F.schema_of_variant(value).rlike(f"^({_KINDS[type(dtype)]})")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        fits &= F.try_variant_get(value, "$", dtype.simpleString()).isNotNull()
    return _present(value) & fits


def _field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, json_path([name]), "variant")


def _elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _entries(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def fitting(value: Column, dtype: T.DataType) -> Column:
    """A VARIANT value as ``dtype``, NULL in each place where it doesn't fit."""
    if isinstance(dtype, T.ArrayType):
        typed = F.transform(_elements(value), lambda e: fitting(e, dtype.elementType))
    elif isinstance(dtype, T.MapType):
        typed = F.transform_values(_entries(value), lambda _, v: fitting(v, dtype.valueType))
    elif isinstance(dtype, T.StructType):
        typed = F.struct(*[fitting(_field(value, f.name), f.dataType).alias(f.name) for f in dtype.fields])
    else:
        typed = F.try_variant_get(value, "$", dtype.simpleString())
    return F.when(_fits(value, dtype), typed)


def misfits(value: Column, dtype: T.DataType, name: str) -> Column:
    """The parts that :func:`fitting` leaves out, as ``{column_name, value}``.

    Fields of array elements are named like ``products.quantity``. Fields that
    ``dtype`` lacks are listed as well: a date whose array mixes objects with other
    values can't tell the types of new ones.
    """
    none = F.array().cast(MISFITS_DDL)
    if isinstance(dtype, T.ArrayType):
        inner = F.flatten(F.transform(_elements(value), lambda e: misfits(e, dtype.elementType, name)))
    elif isinstance(dtype, T.MapType):
        inner = F.flatten(F.transform(F.map_values(_entries(value)), lambda v: misfits(v, dtype.valueType, name)))
    elif isinstance(dtype, T.StructType):
        unknown = F.map_filter(_entries(value), lambda key, v: ~key.isin(dtype.fieldNames()) & _present(v))
        entry = lambda e: F.struct(F.concat(F.lit(f"{name}."), e["key"]).alias("column_name"), F.try_variant_get(e["value"], "$", "string").alias("value"))
        known = [misfits(_field(value, f.name), f.dataType, f"{name}.{f.name}") for f in dtype.fields]
        inner = F.concat(F.transform(F.map_entries(unknown), entry).cast(MISFITS_DDL), *known)
    else:
        inner = none
    text = F.try_variant_get(value, "$", "string")
    itself = F.array(F.struct(F.lit(name).alias("column_name"), text.alias("value"))).cast(MISFITS_DDL)
    return F.when(~F.coalesce(_present(value), F.lit(False)), none).when(_fits(value, dtype), inner).otherwise(itself)
