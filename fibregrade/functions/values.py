"""Column expressions for handling blank and null values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Trim spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def coalesce_non_blank(preferred: Column, fallback: Column) -> Column:
    """Return `preferred` trimmed, or `fallback` unchanged if `preferred` is null or blank."""
    return F.coalesce(blank_to_null(preferred), fallback)


def cast_with_default(value: Column, data_type: str, default: object) -> Column:
    """Cast `value`, using `default` where it is null or cannot be converted."""
    return F.coalesce(value.try_cast(data_type), F.lit(default).cast(data_type))


def compact_parts(*parts: Column) -> Column:
    """Build an array of the non-null parts."""
    return F.array_compact(F.array(*parts))


def join_parts(parts: Column, separator: str) -> Column:
    """Join an array of strings. With no parts, the result is an empty string, never null."""
    return F.concat_ws(separator, parts)
