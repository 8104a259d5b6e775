"""Row filters. Each compares a raw column with a literal, allowing Parquet predicate pushdown."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.rules import DEFAULT_RULES, Rules


def current_rows(df: DataFrame) -> DataFrame:
    """Keep the active rows of a versioned table. A null flag is treated as inactive."""
    return df.filter(F.col("is_active"))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def drop_blank_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty provider id."""
    return df.filter(F.col("csp_id") != "")


def filter_since_month_start(df: DataFrame, date_col: str, as_of: date) -> DataFrame:
    """Keep rows dated on or after the first day of the `as_of` month."""
    return df.filter(F.col(date_col) >= as_of.replace(day=1))


def filter_trailing_days(
    df: DataFrame, date_col: str, days: int, as_of: date
) -> DataFrame:
    """Keep rows dated on or after `as_of` minus `days`. There is no upper bound."""
    return df.filter(F.col(date_col) >= as_of - timedelta(days=days))


def filter_date_range(
    df: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows whose date or local timestamp falls within the inclusive date range."""
    return df.filter(
        (F.col(date_col) >= start_date)
        & (F.col(date_col) < end_date + timedelta(days=1))
    )


def filter_service_complaints(
    complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep service complaints, the only class that counts towards a grade."""
    return complaints.filter(F.col("primary_class") == rules.service_class)


def filter_open_complaints(complaints: DataFrame) -> DataFrame:
    """Keep unresolved complaints, regardless of age."""
    return complaints.filter(F.col("resolved_at").isNull())
