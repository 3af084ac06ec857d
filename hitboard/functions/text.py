"""Helpers for string columns and column names."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    substr,
    substring_index,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_part(text: Column, delimiter: str, position: int) -> Column:
    """Return the field at the 1-based ``position``. The string must have at least that many fields."""
    return substring_index(substring_index(text, delimiter, position), delimiter, -1)


def drop_last_chars(text: Column, count: Column | int) -> Column:
    """Remove the last ``count`` characters from a string."""
    return substr(text, lit(1), length(text) - count)


def extract_regex_groups(
    text: Column, pattern: str, group_names: Sequence[str]
) -> Column:
    """Extract named capture groups into an array, using a single match at the start of the string.

    All elements are empty if there is no match. Only the last group may contain spaces.
    """
    joined_groups = regexp_replace(
        text,
        f"^(?:{pattern})?(?s:.*)",
        " ".join(f"${{{name}}}" for name in group_names),
    )
    return split(joined_groups, " ", len(group_names))


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap a ``select`` expression to block predicate pushdown without changing its value.

    Catalyst inlines a projected expression into every filter on it, but not through a generator.
    """
    return explode(array(expensive_expr))


def quoted(name: str) -> str:
    """Quote a column or view name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
