"""Provider id normalisation for lookups, and format validation for ids in URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter followed by 4 to 9 letters or digits. `$` would also accept a trailing newline.
_VALID_ID = r"\A[a-z][a-z0-9]{4,9}\z"

# Characters that browsers trim: Unicode whitespace plus the byte order mark, except NEL (U+0085).
_SPACE = r"[\p{Z}\x09-\x0D\x{FEFF}]"
# The lookbehind keeps matching time linear on long runs of internal whitespace.
_SURROUNDING_WHITESPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def normalize_id(csp_id: Column) -> Column:
    """Lowercase a warehouse id to get its published key. Whitespace is not trimmed."""
    return F.lower(csp_id)


def normalize_typed_id(csp_id: Column) -> Column:
    """Trim spaces and lowercase a manually entered id, such as one from an opt-in form."""
    return normalize_id(F.trim(csp_id))


def normalize_requested_id(csp_id: Column) -> Column:
    """Strip all surrounding whitespace and lowercase an id from a URL or host app."""
    return normalize_id(F.regexp_replace(csp_id, _SURROUNDING_WHITESPACE, ""))


def valid_id(csp_id: Column) -> Column:
    """Check whether a normalised id matches the format that the pages accept."""
    return csp_id.rlike(_VALID_ID)
