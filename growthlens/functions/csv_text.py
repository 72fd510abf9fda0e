"""Column expressions for strict parsing of a CSV line.

Spark's CSV parser is permissive: it accepts unclosed quotes, skips blank lines and trims numbers.
Use these stricter expressions when a load must account for every malformed line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from growthlens.functions.dates import TIME_PATTERN, DATE_PATTERN

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'

# The only accepted format for each type, in the order that type inference tries them.
VALUE_PATTERNS = {
    "boolean": "True|False",
    "bigint": "[+-]?[0-9]++",
    "double": r"[+-]?[0-9]++\.[0-9]++",
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN} {TIME_PATTERN}",
}


def split_fields(line: Column) -> Column:
    """Split `line` into fields with quotes preserved, stopping before the first field with invalid quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1)


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Check whether the `fields` returned by `split_fields` cover the entire `line`."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strict_cast(text: Column, type_name: str) -> Column:
    """Cast `text` to `type_name`, returning null if it does not match `VALUE_PATTERNS` or the cast fails."""
    if type_name == "string":
        return text
    if type_name not in VALUE_PATTERNS:
        raise ValueError(f"CSV columns cannot have the type {type_name}.")
    return when(
        text.rlike(rf"\A(?:{VALUE_PATTERNS[type_name]})\z"), text.try_cast(type_name)
    )
