"""Helpers for normalizing missing strings to null and escaping column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, when


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def null_if_blank(text: Column) -> Column:
    """Return `text` untrimmed, or null if it contains only whitespace or the placeholder `nan`."""
    return when(~text.rlike(r"(?U)\A\s*+(?:nan)?\s*+\z"), text)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that file headers may contain."""
    return col("`" + name.replace("`", "``") + "`")
