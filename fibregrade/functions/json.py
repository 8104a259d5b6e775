"""Strict JSON parsing. Malformed input returns null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z"


def parse_json_safe(text: Column) -> Column:
    """Parse text to a variant; return null unless it is exactly one well-formed JSON value.

    `try_parse_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    # Bind the parsed value through a one-element array so that it is evaluated only once.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def json_value(document: Column, name: str) -> Column:
    """Extract a top-level field as a variant; null only if the key is absent."""
    return F.try_variant_get(document, f"$.{name}", "variant")


def json_field(document: Column, name: str) -> Column:
    """Extract a top-level field as a string. Numbers are cast, and JSON null becomes SQL null."""
    return F.try_variant_get(document, f"$.{name}", "string")


def json_text(document: Column, name: str) -> Column:
    """Extract a top-level field if it is a JSON string; otherwise return null."""
    value = json_value(document, name)
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(document: Column, name: str) -> Column:
    """Extract a top-level field if it is a JSON integer; otherwise return null."""
    value = json_value(document, name)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_truncated(document: Column, name: str) -> Column:
    """Extract a number or plain decimal string as an integer, truncated toward zero."""
    value = json_value(document, name)
    integer_part = F.regexp_extract(value.try_cast("string"), _PLAIN_DECIMAL, 1)
    return F.when(
        F.schema_of_variant(value) == "DOUBLE",
        value.try_cast("double").try_cast("bigint"),
    ).otherwise(integer_part.try_cast("bigint"))


def json_array(document: Column, name: str) -> Column:
    """Extract the elements of a field that holds an array or a JSON-encoded array string."""
    decoded = F.coalesce(
        parse_json_safe(json_text(document, name)), json_value(document, name)
    )
    return F.try_variant_get(decoded, "$", "array<variant>")


def is_json_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
