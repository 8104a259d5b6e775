"""URL parsing that is as lenient as a browser's.

`parse_url` rejects real-world URLs, e.g. with an unfilled campaign placeholder or invalid escape.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"(?s)\A(?:[A-Za-z][A-Za-z0-9+.-]*+://([^/]*+))?(.*)"
_UNESCAPED_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _substring_after(text: Column, sep: str) -> Column:
    return F.when(text.contains(sep), F.substr(text, F.instr(text, sep) + 1)).otherwise(
        ""
    )


def _strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment, which are what make some URLs very long."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def url_host(url: Column) -> Column:
    """Return the host, or an empty string if the URL has no scheme."""
    return F.regexp_extract(_strip_query_and_fragment(url), _HOST_AND_PATH, 1)


def url_path(url: Column) -> Column:
    """Return the undecoded path between the host and the query string or fragment."""
    return F.regexp_extract(_strip_query_and_fragment(url), _HOST_AND_PATH, 2)


def url_query(url: Column) -> Column:
    """Return the query string (after the first '?', before the fragment), or an empty string."""
    return _substring_after(F.substring_index(url, "#", 1), "?")


def url_fragment(url: Column) -> Column:
    """Return the fragment (after the first '#'), or an empty string."""
    return _substring_after(url, "#")


def path_segments(path: Column) -> Column:
    """Split a path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def last_segment(path: Column) -> Column:
    """Return the last non-empty path segment, or an empty string."""
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def _raw_parameter(query: Column, name: str) -> Column:
    """Extract a parameter's undecoded value. A substring check skips the regex for most URLs."""
    value = F.regexp_extract(
        query, rf"(?:\A|&){re.escape(name)}(?:=([^&]*+))?(?:&|\z)", 1
    )
    return F.when(query.contains(name), value).otherwise("")


def query_parameter(query: Column, *names: str) -> Column:
    """Return the first non-empty value among `names`, form-decoded, or an empty string.

    Only the first occurrence of each name is used. A '%' outside a valid escape is preserved.
    """
    non_empty = F.array_remove(
        F.array(*[_raw_parameter(query, name) for name in names]), ""
    )
    value = F.coalesce(F.get(non_empty, 0), F.lit(""))
    return F.url_decode(F.regexp_replace(value, _UNESCAPED_PERCENT, "%25"))
