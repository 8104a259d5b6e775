"""Ranked lists of open tickets for providers on the service track to resolve."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import age_days
from fibregrade.operators.areas import line_areas
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import (
    current_rows,
    filter_open_complaints,
    filter_service_complaints,
)
from fibregrade.operators.groups import SortKeys, top_k_with_total
from fibregrade.operators.metrics import get_track_cohort
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.scratch import materialize


def oldest_first() -> SortKeys:
    """Return oldest-first sort keys. Age is in whole days, so ties are broken by id, not by time."""
    return [F.desc_nulls_last("age_days"), "complaint_id"]


def get_cohort_complaints(
    baseline: DataFrame,
    complaints: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return open service tickets, with ages, for providers on track B in the monthly `baseline`."""
    tickets = filter_open_complaints(
        filter_service_complaints(current_rows(complaints), rules)
    ).select(
        "csp_id",
        "complaint_id",
        "connection_id",
        age_days(F.col("opened_at"), as_of).alias("age_days"),
    )
    cohort = get_track_cohort(baseline, "B", rules)
    return skew_safe_join(tickets, cohort, "csp_id", how="left_semi")


def attach_connection(tickets: DataFrame, connections: DataFrame) -> DataFrame:
    """Left join each ticket to every current row of its connection, adding `area` (empty if none)."""
    areas = line_areas(connections).select("connection_id", "area")
    return skew_safe_join(tickets, areas, "connection_id", how="left").fillna(
        {"area": ""}
    )


def _get_list_candidates(
    tickets: DataFrame, connections: DataFrame, rules: Rules
) -> DataFrame:
    """Return only the rows of `attach_connection` that could rank in a top-k list.

    This limits join fan-out for connections with many rows and tickets. A ticket's first row holds
    its full `appearances` count and the rest hold 0. Only ticketed connections' addresses are parsed.
    """
    ticket_connections = connections.join(
        tickets.select("connection_id").distinct(), "connection_id", "semi"
    )
    areas = line_areas(ticket_connections).select(
        "connection_id", "area", F.lit(1).alias("appearances")
    )
    top_areas = top_k_with_total(
        areas,
        ["connection_id"],
        ["area"],
        rules.list_length,
        "appearances",
        rank="line_rank",
    )
    first_row_total = F.when(F.col("line_rank") == 1, F.col("appearances")).otherwise(0)
    top_areas = top_areas.select(
        "connection_id", "area", first_row_total.alias("appearances")
    )
    candidates = skew_safe_join(tickets, top_areas, "connection_id", how="left")
    return candidates.fillna({"area": "", "appearances": 1})


def overdue_tickets(
    baseline: DataFrame,
    complaints: DataFrame,
    connections: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each track B provider's oldest open service tickets and its total backlog, `open_n`."""
    tickets = materialize(get_cohort_complaints(baseline, complaints, as_of, rules))
    candidates = _get_list_candidates(tickets, connections, rules)
    top_tickets = top_k_with_total(
        candidates.withColumnRenamed("appearances", "open_n"),
        ["csp_id"],
        [*oldest_first(), "area"],
        rules.list_length,
        "open_n",
    )
    return top_tickets.select(
        "csp_id", "list_rank", "open_n", "complaint_id", "age_days", "area"
    )
