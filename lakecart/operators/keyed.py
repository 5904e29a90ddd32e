"""Objects used as maps: recognised by their keys and typed as map columns.

An object such as ``{"4711": 2, "4712": 1}`` (quantities by product id) has
other keys in every record. Flattened, it would give the table a column per
key. :func:`find_objects` walks down the records one nesting level at a time
and counts keys on the executors. What reaches the driver is one row per
object path and the keys of objects with fixed fields, never a map's keys.

Objects inside arrays stay structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.schema import column_name, parse_variant_schema
from lakecart.sources.pages import json_path

Path = tuple[str, ...]


def _as_map(record: Column, path: Path) -> Column:
    if not path:
        return record.try_cast("map<string,variant>")
    return F.try_variant_get(record, json_path(list(path)), "map<string,variant>")


def find_objects(
    records: DataFrame, known_maps: set[str] = frozenset(), min_keys: int = 20, max_fill: float = 0.5
) -> tuple[list[Path], list[Path]]:
    """The key paths of ``record`` (VARIANT) that become columns: single values and maps.

    An object is a map when it has at least ``min_keys`` different keys over
    all records and an average key stands in at most ``max_fill`` of the
    objects that aren't empty. Columns named in ``known_maps`` are maps
    whatever this batch holds, so a table keeps its map columns on quiet days.
    The record itself is never a map.
    """
    values: list[Path] = []
    maps: list[Path] = []
    level: list[Path] = [()]
    while level:
        objects = F.array(*[F.struct(F.lit(i).alias("at"), _as_map(F.col("record"), p).alias("fields")) for i, p in enumerate(level)])
        fields = records.select(F.inline(objects)).select("at", F.posexplode("fields").alias("position", "key", "value"))
        is_null = F.coalesce(F.is_variant_null("value"), F.lit(True))
        is_object = F.col("value").try_cast("map<string,variant>").isNotNull()
        keys = (
            fields.groupBy("at", "key")
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col("position") == 0).alias("first"),
                (F.bool_or(~is_null & is_object) & F.bool_and(is_null | is_object)).alias("nested"),
            )
            .persist()
        )
        try:
            # Every object that isn't empty has exactly one first key.
            totals = keys.groupBy("at").agg(F.count("*").alias("keys"), F.sum("n").alias("n"), F.sum("first").alias("objects")).collect()
            mapped = {
                r["at"]
                for r in totals
                if level[r["at"]]
                and (column_name(level[r["at"]]) in known_maps or (r["keys"] >= min_keys and r["n"] <= max_fill * r["keys"] * r["objects"]))
            }
            maps += [level[i] for i in sorted(mapped)]
            fixed = keys.where(~F.col("at").isin(list(mapped))) if mapped else keys
            found = sorted((level[r["at"]] + (r["key"],), r["nested"]) for r in fixed.select("at", "key", "nested").collect())
        finally:
            keys.unpersist()
        values += [path for path, nested in found if not nested]
        level = [path for path, nested in found if nested]
    return sorted(values), sorted(maps)


def leaf_types_by(records: DataFrame, key: str, known_maps: set[str] = frozenset(), **limits) -> dict[object, dict[Path, T.DataType]]:
    """Per value of ``key`` (such as the run date), the type of each column its records hold.

    The paths are those of :func:`find_objects` over all of ``records``; a
    map's type is that of all its values together. Columns without a value
    that isn't null are left out.
    """
    values, maps = find_objects(records, known_maps, **limits)
    record = F.col("record")
    types = [F.schema_of_variant_agg(F.try_variant_get(record, json_path(list(p)), "variant")) for p in values]
    types += [F.schema_of_variant_agg(F.to_variant_object(F.map_values(_as_map(record, p)))) for p in maps]
    rows = records.groupBy(key).agg(F.array(*types).alias("types") if types else F.array().cast("array<string>").alias("types")).collect()
    out = {}
    for row in rows:
        leaves = {}
        for i, (path, text) in enumerate(zip(values + maps, row["types"])):
            dtype = parse_variant_schema(text)
            if i >= len(values) and dtype is not None:
                element = dtype.elementType
                dtype = None if isinstance(element, T.NullType) else T.MapType(T.StringType(), element, True)
            if dtype is not None:
                leaves[path] = dtype
        out[row[key]] = leaves
    return out


def map_entries(table: DataFrame, column: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per entry of a map column, beside the table's other columns.

    Rows whose map is null or empty give none.
    """
    rest = [F.col(f"`{c}`") for c in table.columns if c != column]
    return table.select(*rest, F.explode(F.col(f"`{column}`")).alias(key, value))
