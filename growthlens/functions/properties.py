"""Parsing of event property bags: flat JSON objects, which older clients write with single quotes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    replace,
    reverse,
    rlike,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The column where ingestion stores each event's `parsed_properties`.
PARSED_PROPERTIES = "parsed_properties"

_PARSER_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Sentinel key, randomized so that it cannot collide with an input key.
_END_MARK = f"end_{uuid.uuid4().hex}"

# Fast path: a "plain" bag contains only integers and strings without escapes or JSON punctuation.
_PLAIN_CHARACTERS = r"""[^'"\\:,{}\x00-\x1f]*+"""
_PLAIN_TEXT = f"'{_PLAIN_CHARACTERS}'|\"{_PLAIN_CHARACTERS}\""
_PLAIN_MEMBER = f"(?:{_PLAIN_TEXT}): ?+(?:{_PLAIN_TEXT}|0|-?[1-9][0-9]{{0,17}}+)"
_PLAIN_BAG = rf"\A\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}\z"
_MAX_PLAIN_BYTES = 2_000

# Applied in order, these replacements normalize a plain bag to strict JSON with only string values.
_RESPELLING = {
    ": ": ":",
    ", ": ",",
    "'": "",
    '"': "",
    ":": '":"',
    ",": '","',
    "{": '{"',
    "}": '"}',
}


def property_values(keys: Sequence[str], bag: Column | str = "properties") -> Column:
    """Parse `keys` into a struct of strings in a single pass, or return null if the JSON is malformed."""
    return _parse(
        bag, StructType([StructField(key, StringType()) for key in (*keys, _END_MARK)])
    )


def property_value(key: str, bag: Column | str = "properties") -> Column:
    """Return a top-level property as a string, or null if it is missing or the JSON is malformed."""
    return property_values([key], bag)[key]


def property_texts(bag: Column | str = "properties") -> Column:
    """Return all properties as a map of strings, or null if the JSON is malformed."""
    return _parse(bag, MapType(StringType(), StringType()))


def typed_properties(bag: Column | str = "properties") -> Column:
    """Return all properties as a map of variants that preserve JSON types, or null if the JSON is malformed."""
    return _parse(bag, MapType(StringType(), VariantType()))


def parsed_properties(bag: Column | str = "properties") -> Column:
    """Return `property_texts` as a variant object for storage, or null if the JSON is malformed.

    Duplicate keys resolve to the last value, as in `property_value`. A plain bag without duplicate
    keys is parsed directly into a variant; all others fall back to slower parsing through a map.
    """

    def deduplicate_keys(property_map: Column) -> Column:
        keys = reverse(map_keys(property_map))
        values = reverse(map_values(property_map))
        distinct_keys = array_distinct(keys)
        last_values = transform(
            distinct_keys,
            lambda key: element_at(values, array_position(keys, key).cast("int")),
        )
        return when(
            size(distinct_keys) < size(property_map),
            map_from_arrays(distinct_keys, last_values),
        ).otherwise(property_map)

    return coalesce(
        _parse_plain(bag), to_variant_object(let(property_texts(bag), deduplicate_keys))
    )


def event_property(events: DataFrame, key: str) -> Column:
    """Return the `property_value` for `key`, reading only that key if `events` has pre-parsed properties."""
    if not _can_use_parsed_properties(events, [key]):
        return property_value(key)
    return try_variant_get(PARSED_PROPERTIES, f'$["{key}"]', "string")


def property_source(
    events: DataFrame, keys: Sequence[str]
) -> tuple[Column, Callable[[str], Column]]:
    """Return the minimal projection of `events` containing `keys`, and a function to extract their `property_values`.

    Extraction is deferred so that rows can be filtered and deduplicated first, avoiding unnecessary JSON parsing.
    """
    if not _can_use_parsed_properties(events, keys):
        return col("properties"), lambda bag: property_values(keys, bag)
    return struct(*[event_property(events, key).alias(key) for key in keys]), col


def all_properties(events: DataFrame) -> Column:
    """Return each event's properties as a map of strings with unique keys, or null if the JSON is malformed."""
    parsed = (
        col(PARSED_PROPERTIES)
        if _can_use_parsed_properties(events, [])
        else parsed_properties()
    )
    return parsed.cast("map<string, string>")


def _can_use_parsed_properties(events: DataFrame, keys: Sequence[str]) -> bool:
    """Check that the pre-parsed column exists and that every key can be expressed as a variant path."""
    return PARSED_PROPERTIES in events.columns and all(
        re.fullmatch('[^"?]+', key) for key in keys
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize `columns` to a strict JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it several times."""
    return transform(array(value), body)[0]


def _parse_plain(bag: Column | str) -> Column:
    """Return the `parsed_properties` of a plain bag, or null if it is not plain or Spark rejects a duplicate key."""
    strict_json = bag
    for old, new in _RESPELLING.items():
        strict_json = replace(strict_json, lit(old), lit(new))
    is_plain = (octet_length(bag) <= _MAX_PLAIN_BYTES) & rlike(bag, lit(_PLAIN_BAG))
    return when(is_plain, try_parse_json(strict_json))


def _parse(bag: Column | str, schema: DataType) -> Column:
    # `from_json` ignores trailing content after the first closing brace. To reject such input, wrap
    # it in a two-element array and require the second element to be the sentinel.
    wrapped_json = concat(lit("["), bag, lit(f',{{"{_END_MARK}":"end"}}]'))
    elements = from_json(wrapped_json, ArrayType(schema), _PARSER_OPTIONS)
    return let(
        elements,
        lambda parsed: when(get(parsed, 1)[_END_MARK].isNotNull(), get(parsed, 0)),
    )
