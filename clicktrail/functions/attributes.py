"""Parsing and reading the JSON ``attributes`` text of click events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTES_MAP_TYPE = "map<string,string>"


def parse_attributes(col: str | Column = "attributes") -> Column:
    """JSON object text -> map<string,string>.

    NULL, empty, malformed, truncated and non-object text give NULL, and so do
    text after the object and names or values in single quotes; string
    values are kept verbatim, numbers and nested values become their JSON
    text and JSON null becomes a NULL value. Duplicate keys stay in the map
    as Spark parses them; lookups with ``attribute`` return the first one.
    """
    # Spark's parser stops after the first value. As the first of exactly two array elements, the text must end there.
    pair = F.concat(F.lit("["), col, F.lit(",{}]"))
    parsed = F.from_json(pair, f"array<{ATTRIBUTES_MAP_TYPE}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 2, parsed[0])


def first_key_wins(m: Column) -> Column:
    """Drop repeated keys from a parsed map, keeping each key's first value."""
    entries = F.map_entries(m)
    keys = F.transform(entries, lambda e: e["key"])
    kept = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.when(m.isNull(), F.lit(None)).otherwise(F.map_from_entries(kept))


def attribute(m: Column, key: str) -> Column:
    """Value of ``key``; NULL when the map is NULL, the key absent or the value null."""
    return m.getItem(key)


def attribute_or(m: Column, key: str, default: str) -> Column:
    """Value of ``key``, or ``default`` when the map is NULL or lacks the key.

    A key that is present with a JSON null value stays NULL: only a missing
    key is replaced, which is why this is not ``coalesce``.
    """
    return F.when(F.map_contains_key(m, key), m.getItem(key)).otherwise(F.lit(default))
