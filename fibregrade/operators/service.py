"""Service complaint metrics: backlog, resolution times, repeat complaints and their causes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import dates
from fibregrade.functions.scores import safe_percent
from fibregrade.operators import signal
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.filters import (
    current_rows,
    drop_null_rows,
    filter_service_complaints,
)
from fibregrade.operators.groups import top_k_per_group
from fibregrade.operators.versions import (
    get_latest_service_complaints,
    get_connection_devices,
)
from fibregrade.rules import DEFAULT_RULES, Rules

REPEAT_WITHIN_HOURS = 168
EVIDENCE_WITHIN_HOURS = 72

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def ticket_backlog(
    complaints: DataFrame,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each provider's opened, resolved and end-of-day open tickets for every day in a range.

    Tickets with the same open and close dates contribute identically, so they are pre-aggregated
    before being exploded into one row per day.
    """
    tickets = drop_null_rows(
        filter_service_complaints(current_rows(complaints), rules), "csp_id"
    )
    tickets = tickets.filter(
        F.coalesce("resolved_at", "opened_at") >= F.col("opened_at")
    )

    day = F.col("backlog_date")
    opened_on = F.col("opened_on")
    closed_on = F.col("closed_on")
    day_after_end = F.lit(end_date + timedelta(days=1))
    active_dates = F.sequence(
        F.greatest(opened_on, F.lit(start_date)), F.least(closed_on, F.lit(end_date))
    )
    ticket_days = (
        tickets.groupBy(
            "csp_id",
            F.col("opened_at").cast("date").alias("opened_on"),
            F.coalesce(F.col("resolved_at").cast("date"), day_after_end).alias(
                "closed_on"
            ),
        )
        .count()
        .filter((opened_on <= end_date) & (closed_on >= start_date))
        .withColumn("backlog_date", F.explode(active_dates))
    )
    date_spine = (
        tickets.select("csp_id")
        .distinct()
        .withColumn(
            "backlog_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
    )

    def count_tickets_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        union_by_name(ticket_days, date_spine)
        .groupBy("csp_id", "backlog_date")
        .agg(
            count_tickets_if(opened_on == day).alias("opened_n"),
            count_tickets_if(closed_on == day).alias("resolved_n"),
            count_tickets_if(closed_on > day).alias("open_n"),
            F.max(F.when(closed_on > day, F.datediff(day, opened_on))).alias(
                "oldest_age"
            ),
        )
    )


def estimate_resolution_quantiles(
    complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and 80th percentile of resolution time per provider and cycle."""
    opened_at = F.col("opened_at")
    resolved_at = F.col("resolved_at")
    resolution_seconds = dates.seconds_between(opened_at, resolved_at)
    quantiles = F.percentile_approx(resolution_seconds, [0.5, 0.8], QUANTILE_ACCURACY)
    return (
        drop_null_rows(
            filter_service_complaints(current_rows(complaints), rules), "csp_id"
        )
        .filter(resolved_at >= opened_at)
        .groupBy("csp_id", dates.cycle_end(opened_at.cast("date")).alias("cycle_end"))
        .agg(
            F.count("*").alias("resolved_n"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p80_seconds"),
            F.max(resolution_seconds).alias("max_seconds"),
        )
    )


def repeat_complaints(
    complaints: DataFrame,
    within_hours: int = REPEAT_WITHIN_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each provider's on-time closures followed by a repeat complaint on the same connection.

    Time is bucketed into slots of `within_hours`, so the repeat window spans the end of the
    closure's slot and the start of the next. If it contains any complaint, it contains the latest
    of the first slot or the earliest of the second. Two of each are kept, in case one is the closed
    ticket itself, so a closure has at most four candidates regardless of complaint volume.
    """
    columns = [
        "csp_id",
        "connection_id",
        "opened_at",
        "resolved_at",
        "resolved_within_tat",
    ]
    tickets = get_latest_service_complaints(complaints, columns, rules)
    tickets = drop_null_rows(tickets, "connection_id", "opened_at")
    slot_seconds = within_hours * dates.SECONDS_PER_HOUR

    opened_at = F.col("opened_at")
    slots_ahead = F.col("slots_ahead")
    bucketed_tickets = tickets.withColumn(
        "slots_ahead", F.explode(F.lit([0, 1]))
    ).withColumn("slot", dates.time_slot(opened_at, slot_seconds) - slots_ahead)
    boundary_order = [F.when(slots_ahead == 1, opened_at).asc(), opened_at.desc()]
    candidates = (
        top_k_per_group(
            bucketed_tickets,
            ["connection_id", "slot", "slots_ahead"],
            boundary_order,
            2,
        )
        .groupBy("connection_id", "slot")
        .agg(F.collect_list(F.struct("complaint_id", "opened_at")).alias("candidates"))
    )

    resolved_at = F.col("resolved_at")
    closures = (
        drop_null_rows(tickets, "csp_id", "resolved_at")
        .filter("resolved_within_tat")
        .withColumn("slot", dates.time_slot(resolved_at, slot_seconds))
    )
    has_repeat = F.exists(
        "candidates",
        lambda candidate: (candidate["complaint_id"] != F.col("complaint_id"))
        & (candidate["opened_at"] > resolved_at)
        & (candidate["opened_at"] <= resolved_at + dates.hours(within_hours)),
    )
    return (
        skew_safe_join(closures, candidates, "connection_id", "slot", how="left")
        .select(
            "csp_id", F.when(has_repeat, F.col("connection_id")).alias("repeat_line")
        )
        .groupBy("csp_id")
        .agg(
            F.count("*").alias("closures"),
            F.count("repeat_line").alias("came_back"),
            safe_percent(F.count("repeat_line"), F.count("*")).alias("back_pct"),
            F.count_distinct("repeat_line").alias("connection_n"),
        )
    )


def complaint_signal(
    complaints: DataFrame,
    connections: DataFrame,
    pings: DataFrame,
    within_hours: int = EVIDENCE_WITHIN_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the connection's latest signal level as of the time each service complaint was opened.

    This as-of join is implemented as an equi-join on device and date: a complaint matches one row
    of hourly levels for each of the few dates in its lookback window.
    """
    tickets = get_latest_service_complaints(
        complaints, ["connection_id", "opened_at"], rules
    )
    opened_at = F.col("opened_at")
    lookback_start = opened_at - dates.hours(within_hours)
    lookups = skew_safe_join(
        tickets, get_connection_devices(connections), "connection_id", how="left"
    )
    lookups = lookups.withColumn(
        "date_ist",
        F.explode_outer(
            F.sequence(lookback_start.cast("date"), opened_at.cast("date"))
        ),
    )

    day, hour = F.col("date_ist"), F.col("hour")
    max_hour = F.when(day == opened_at.cast("date"), F.hour(opened_at)).otherwise(
        dates.HOURS_PER_DAY
    )
    reading_hours = F.transform(
        "levels", lambda dbm, i: F.when(dbm.isNotNull() & (i <= max_hour), i)
    )
    reading_at = dates.hour_start(dates.hour_number(day, hour))
    return (
        skew_safe_join(
            lookups,
            signal.aggregate_hourly_signal(pings),
            "device_id",
            "date_ist",
            how="left",
        )
        .withColumn("hour", F.array_max(reading_hours))
        .withColumn("reading_at", F.when(reading_at >= lookback_start, reading_at))
        .groupBy("complaint_id", "device_id")
        .agg(
            F.max("reading_at").alias("reading_at"),
            F.max_by(F.get("levels", hour), "reading_at").alias("reading_dbm"),
        )
        .withColumn("was_weak", signal.is_weak(F.col("reading_dbm"), rules))
    )
