"""Formatting of numbers, dates and links for provider-facing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibregrade.functions.scores import graded_metric, round_metric
from fibregrade.rules import DEFAULT_RULES, Rules

# Hindi month names, starting with January.
MONTH_NAMES = (
    "जनवरी",
    "फ़रवरी",
    "मार्च",
    "अप्रैल",
    "मई",
    "जून",
    "जुलाई",
    "अगस्त",
    "सितंबर",
    "अक्टूबर",
    "नवंबर",
    "दिसंबर",
)

# Display strings: the cycle date range, the currency sign and the missing-score placeholder.
CYCLE_LABEL = "%s से %s तक"
CURRENCY_SIGN = "₹"
NO_SCORE = "—"

# Replacements that convert form encoding to URI component encoding.
_URI_COMPONENT_REPLACEMENTS = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def format_amount(number: Column) -> Column:
    """Format an integer with Indian digit grouping, e.g. 12,34,567."""
    return F.regexp_replace(number.cast("string"), r"(?<=\d)(?=(\d\d)*\d{3}$)", ",")


def format_percent(score: Column) -> Column:
    """Format a score as a whole number, or as a dash if it is null."""
    rounded = round_metric(score, 0).cast("decimal(38,0)")
    return F.coalesce(rounded.cast("string"), F.lit(NO_SCORE))


def format_share(part: Column, whole: Column) -> Column:
    """Format a percentage to one decimal place, rounding half up and dropping a trailing '.0'.

    Uses exact decimal arithmetic, since floating-point error could round a tie the wrong way.
    """
    dividend = part.cast("decimal(19,0)") * 2000 + whole
    divisor = whole.cast("decimal(19,0)") * 2
    rounded = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * 10)
    return F.regexp_replace(rounded.cast("decimal(38,1)").cast("string"), r"\.0$", "")


def format_day(day: Column, month_names: Sequence[str] = MONTH_NAMES) -> Column:
    """Format a date as the day of the month followed by the month name."""
    month_name = F.element_at(F.lit(list(month_names)), F.month(day))
    return F.concat(F.dayofmonth(day).cast("string"), F.lit(" "), month_name)


def cycle_label(
    start: Column, end: Column, month_names: Sequence[str] = MONTH_NAMES
) -> Column:
    """Format a billing cycle heading from its start and end dates."""
    return F.format_string(
        CYCLE_LABEL, format_day(start, month_names), format_day(end, month_names)
    )


def encode_component(text: Column) -> Column:
    """Percent-encode text as UTF-8 for use as a URI component."""
    encoded = F.url_encode(text)
    for form_encoded, uri_encoded in _URI_COMPONENT_REPLACEMENTS.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(uri_encoded))
    return encoded


def report_link(csp_id: Column, track: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Build a provider's settlement report URL, using the base URL for `track`."""
    base_url = graded_metric(
        track, F.lit(rules.optical_report_url), F.lit(rules.sla_report_url)
    )
    return F.concat(base_url, F.lit("?cspId="), encode_component(csp_id))
