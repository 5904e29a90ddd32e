"""Record schemas: inference over VARIANT records, flattening of nested
objects to dot-named columns, drift against a table, and conformance of a
batch to a table's columns.

Inference is one distributed aggregation (``schema_of_variant_agg``), by
load date when needed; only the resulting type text, one short string per
group, reaches the driver.  It is read with Spark's own type parser and
normalised to storable types:

* whole numbers give ``bigint``, any fraction ``double``;
* values of different kinds at one path (number and text, ...) give
  ``string``;
* paths that are always null and empty objects give no column; arrays
  that never hold a non-null element give ``array<string>``;
* objects inside arrays stay structs with the union of their fields,
  sorted by name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.sources.pages import json_path

_NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _to_ddl(variant_schema: str) -> str:
    """Variant schema text to Spark DDL: ``OBJECT<`` becomes ``STRUCT<``.

    Quoted names (in backticks) are left alone.
    """
    parts = re.split(r"(`(?:[^`]|``)*`)", variant_schema)
    return "".join(p if p.startswith("`") else p.replace("OBJECT<", "STRUCT<") for p in parts)


def normalize_type(dt: T.DataType) -> T.DataType | None:
    """Map an inferred variant type to the type a column stores it as.

    Returns None when nothing is known about the values (always null,
    empty object); an array whose elements are all null or absent holds
    text as far as anything is known.
    """
    if isinstance(dt, T.NullType):
        return None
    if isinstance(dt, T.VariantType):
        return T.StringType()
    if isinstance(dt, T.DecimalType):
        # Whole numbers in range are inferred as integers, so this one was
        # written with a fraction (2.0 too) or is beyond the integer range.
        return T.DoubleType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, _INTEGRAL):
        return T.LongType()
    if isinstance(dt, T.ArrayType):
        if isinstance(dt.elementType, T.NullType):
            # No element seen: fits any array column; stored as text.
            return T.ArrayType(T.NullType(), True)
        inner = normalize_type(dt.elementType)
        return None if inner is None else T.ArrayType(inner, True)
    if isinstance(dt, T.StructType):
        fields = []
        for f in dt.fields:
            t = normalize_type(f.dataType)
            if t is not None:
                fields.append(T.StructField(f.name, t, True))
        if not fields:
            return None
        return T.StructType(sorted(fields, key=lambda f: f.name))
    return dt


def storage_type(dt: T.DataType) -> T.DataType:
    """The type a new column is created with: unknown elements become text."""
    if isinstance(dt, T.NullType):
        return T.StringType()
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(storage_type(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, storage_type(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, storage_type(dt.valueType), True)
    return dt


def type_text(dt: T.DataType | None) -> str | None:
    """Lower-case Spark type text of an inferred type, as it is stored."""
    return None if dt is None else storage_type(dt).simpleString()


def parse_variant_schema(text: str | None) -> T.DataType | None:
    """Parse the text of ``schema_of_variant(_agg)`` into a storable type."""
    if text is None:
        return None
    return normalize_type(T.DataType.fromDDL(_to_ddl(text)))


class ColumnNameCollision(ValueError):
    """Two different JSON paths flatten to the same dot-joined name."""

    def __init__(self, column: str, message: str):
        super().__init__(message)
        self.column = column


def flatten_type(dt: T.DataType | None, prefix: tuple[str, ...] = ()) -> dict[tuple[str, ...], T.DataType]:
    """Flatten nested structs of a record type to ``{key path: leaf type}``.

    Arrays (even of objects) stay whole.  Paths keep the JSON keys
    separately, so a key that itself contains a dot still reads back.
    """
    out: dict[tuple[str, ...], T.DataType] = {}
    if not isinstance(dt, T.StructType):
        return out
    for f in dt.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.update(flatten_type(f.dataType, path))
        else:
            out[path] = f.dataType
    return out


def column_name(path: tuple[str, ...]) -> str:
    return ".".join(path)


# Record keys are case-sensitive, table columns are not: the second of two
# names that differ only in case is stored as ``name~2``, the third as
# ``name~3``. A name that ends so by itself gets a further number.
_NUMBERED = re.compile(r"(.+)~\d+", re.DOTALL)


def names_in_records(columns: list[str]) -> dict[str, str]:
    """``{name in the records: table column}`` of a table's data columns."""
    return {numbered[1] if (numbered := _NUMBERED.fullmatch(column)) else column: column for column in columns}


def with_new_names(stored: dict[str, str], names: list[str], reserved: tuple[str, ...] = ()) -> dict[str, str]:
    """``stored`` with a table column for each further name of ``names``.

    ``reserved`` are columns that no record fills, such as partition columns.
    """
    out = dict(stored)
    taken = {c.lower() for c in (*stored.values(), *reserved)}
    for name in names:
        if name not in out:
            column, number = name, 1
            while column.lower() in taken or (column == name and _NUMBERED.fullmatch(name)):
                number += 1
                column = f"{name}~{number}"
            taken.add(column.lower())
            out[name] = column
    return out


@dataclass
class FlatSchema:
    """Ordered flattened columns: name -> (key path, type)."""

    columns: dict[str, tuple[tuple[str, ...], T.DataType]]

    @classmethod
    def of(cls, dt: T.DataType | None) -> "FlatSchema":
        """Flatten a record type; see :meth:`of_leaves`."""
        return cls.of_leaves(flatten_type(dt))

    @classmethod
    def of_leaves(cls, leaves: dict[tuple[str, ...], T.DataType]) -> "FlatSchema":
        """Name the columns of ``{key path: type}``; two paths giving the same
        column name raise :class:`ColumnNameCollision`."""
        cols: dict[str, tuple[tuple[str, ...], T.DataType]] = {}
        for path, t in leaves.items():
            name = column_name(path)
            if name in cols:
                raise ColumnNameCollision(name, f"JSON paths {cols[name][0]} and {path} both give column '{name}'")
            cols[name] = (path, t)
        return cls(cols)

    def types(self) -> dict[str, T.DataType]:
        return {n: t for n, (_, t) in self.columns.items()}


def infer_record_type(records: DataFrame, record_col: str = "record") -> T.DataType | None:
    """The merged type of every record, from one distributed aggregation."""
    row = records.agg(F.schema_of_variant_agg(F.col(record_col)).alias("s")).first()
    return parse_variant_schema(row["s"] if row else None)


def record_type_texts_by(records: DataFrame, key: str, record_col: str = "record") -> dict:
    """Merged record type text per value of ``key`` (e.g. per run date),
    from one grouped aggregation; one short string per key reaches the
    driver."""
    rows = records.groupBy(key).agg(F.schema_of_variant_agg(F.col(record_col)).alias("s")).collect()
    return {r[key]: r["s"] for r in rows}


def inferred_columns(dt: T.DataType | None) -> list[tuple[str, str]]:
    """``(column_name, data_type)`` of a flattened record type."""
    return [(name, type_text(t)) for name, (_, t) in FlatSchema.of(dt).columns.items()]


# ------------------------------------------------------------ type storage

def can_store(table: T.DataType, value: T.DataType | None) -> bool:
    """Whether values of type ``value`` fit a ``table`` column without loss.

    Whole numbers fit double columns, any scalar fits a text column, new
    fields inside structs (array elements) are additions, not changes.
    Text into a number, a fraction into an integer column, or a changed
    shape (scalar vs array/struct) does not fit.
    """
    if value is None or isinstance(value, T.NullType) or table == value:
        return True
    if isinstance(table, T.StringType):
        return not isinstance(value, (T.ArrayType, T.StructType, T.MapType))
    if isinstance(table, (T.DoubleType, T.FloatType)):
        return isinstance(value, _NUMERIC)
    if isinstance(table, _INTEGRAL):
        return isinstance(value, _INTEGRAL)
    if isinstance(table, T.ArrayType) and isinstance(value, T.ArrayType):
        return can_store(table.elementType, value.elementType)
    if isinstance(table, T.StructType) and isinstance(value, T.StructType):
        have = {f.name: f.dataType for f in table.fields}
        return all(can_store(have[f.name], f.dataType) for f in value.fields if f.name in have)
    if isinstance(table, T.MapType) and isinstance(value, T.MapType):
        return can_store(table.valueType, value.valueType)
    return False


def widen(table: T.DataType, value: T.DataType | None) -> T.DataType:
    """``table`` with the struct fields ``value`` adds (inside arrays too).

    Only nested structs are widened; they keep their fields sorted by name.
    """
    if value is None:
        return table
    if isinstance(table, T.ArrayType) and isinstance(value, T.ArrayType):
        return T.ArrayType(widen(table.elementType, value.elementType), True)
    if isinstance(table, T.MapType) and isinstance(value, T.MapType):
        return T.MapType(table.keyType, widen(table.valueType, value.valueType), True)
    if isinstance(table, T.StructType) and isinstance(value, T.StructType):
        have = {f.name: f for f in table.fields}
        fields = [T.StructField(f.name, widen(f.dataType, _field_type(value, f.name)), True) for f in table.fields]
        fields += [T.StructField(f.name, f.dataType, True) for f in value.fields if f.name not in have]
        if not fields or len(fields) == len(table.fields):
            return T.StructType(fields)
        # Nested structs are inferred with fields sorted by name; a widened
        # one stays sorted (Parquet matches nested fields by name).
        return T.StructType(sorted(fields, key=lambda f: f.name))
    return table


def _field_type(st: T.StructType, name: str) -> T.DataType | None:
    for f in st.fields:
        if f.name == name:
            return f.dataType
    return None


# -------------------------------------------------------- typed extraction

def extract_column(record: Column, path: tuple[str, ...], dtype: T.DataType) -> Column:
    """Value at ``path`` of a record variant, as ``dtype``; NULL when absent.

    Numbers become decimal text in text columns; objects are matched to
    struct fields by name, missing fields reading NULL.
    """
    return F.try_variant_get(record, json_path(list(path)), dtype.simpleString())


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]], allow_missing: bool = True) -> DataFrame:
    """Select ``df`` in the order and types of ``columns``, matching by name.

    A column of ``df`` the target lacks raises (it would be silently
    dropped otherwise); a target column ``df`` lacks reads NULL when
    ``allow_missing``.
    """
    target = {name for name, _ in columns}
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    out = []
    for name, dtype in columns:
        if name in df.columns:
            out.append(F.col(f"`{name}`").cast(dtype).alias(name))
        elif allow_missing:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            raise ValueError(f"column missing from the batch: {name}")
    return df.select(*out)
