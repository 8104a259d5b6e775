"""Point-in-time history of provider inputs, as they were known on each day.

Replaying day by day would scan the sources once per day. Instead, each version gets a validity
interval, counts are aggregated per provider and interval, and each day is range-joined to them.
After aggregation, a provider's row count is bounded by the date range, not by its data volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.functions.dates import month_start, shift_days
from fibregrade.functions.scores import assign_track, score_band
from fibregrade.operators import metrics
from fibregrade.operators.filters import drop_null_rows, filter_service_complaints
from fibregrade.operators.scorecards import score_for_track
from fibregrade.operators.versions import get_latest_versions
from fibregrade.rules import DEFAULT_RULES, Rules

_VALIDITY_COLUMNS = ("csp_id", "known_from", "known_to")


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first date, {start_date}, is after the last, {end_date}")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _add_known_from(versions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    synced_on = F.col("synced_at").cast("date")
    synced = versions.filter(F.col("synced_at") < end_date + timedelta(days=1))
    return synced.withColumn("known_from", F.greatest(synced_on, F.lit(start_date)))


def _known_to_expr(key: str, end_date: date) -> Column:
    superseded_on = F.lead("known_from").over(
        Window.partitionBy(key).orderBy("known_from")
    )
    return F.coalesce(shift_days(superseded_on, -1), F.lit(end_date))


def _build_validity_intervals(
    versions: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Return each key's end-of-day versions with their inclusive validity intervals."""
    daily_versions = get_latest_versions(
        _add_known_from(versions, start_date, end_date), key, "known_from"
    )
    return daily_versions.withColumn("known_to", _known_to_expr(key, end_date))


def _build_daily_status(
    snapshots: DataFrame, start_date: date, end_date: date, rules: Rules
) -> DataFrame:
    """Return each provider's latest snapshot and baseline-derived track as known on each day.

    Both use a running max over versions, since a later version of a date supersedes an earlier one.
    """
    months = sorted({day.replace(day=1) for day in dates_between(start_date, end_date)})
    baselines = {f"baseline_{month:%Y_%m}": month for month in months}
    rate = F.struct(
        metrics.earliest_snapshot_key().alias("precedence"), "optical_ok_rate"
    )
    snapshot_cols = ("active_connection_count", "lookback_start", "lookback_end")
    candidates = {
        "latest": F.struct("snapshot_date", "synced_at", *snapshot_cols),
        **{
            name: F.when(F.col("snapshot_date") >= m, rate)
            for name, m in baselines.items()
        },
    }
    running_window = Window.partitionBy("csp_id").orderBy("known_from")
    as_of_month = month_start(F.col("as_of"))
    baseline = F.coalesce(
        *[F.when(as_of_month == m, F.col(name)) for name, m in baselines.items()]
    )
    return (
        _add_known_from(drop_null_rows(snapshots, "csp_id"), start_date, end_date)
        .groupBy("csp_id", "known_from")
        .agg(*[F.max(candidate).alias(name) for name, candidate in candidates.items()])
        .withColumns(
            {
                "known_to": _known_to_expr("csp_id", end_date),
                **{name: F.max(name).over(running_window) for name in candidates},
            }
        )
        .withColumn("as_of", F.explode(F.sequence("known_from", "known_to")))
        .select(
            "as_of",
            "csp_id",
            F.col("latest.active_connection_count").alias("conns"),
            "latest.lookback_start",
            "latest.lookback_end",
            assign_track(baseline["optical_ok_rate"], rules).alias("track"),
        )
    )


def _add_counts(
    daily_status: DataFrame, intervals: DataFrame, in_window: Column, *count_cols: str
) -> DataFrame:
    in_interval = F.col("as_of").between(F.col("known_from"), F.col("known_to"))
    join_condition = (F.col("owner") == F.col("csp_id")) & in_interval & in_window
    return (
        daily_status.join(
            intervals.withColumnRenamed("csp_id", "owner"), join_condition, "left"
        )
        .groupBy(*daily_status.columns)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def build_inputs_history(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `provider_inputs` for each `as_of` date from versions synced by the end of that date."""
    rollups = _build_validity_intervals(
        telemetry.drop("is_active"), "rollup_id", start_date, end_date
    )
    rollups = rollups.filter(F.col("signal_date") >= rules.window_start(start_date))
    optical_counts = metrics.aggregate_optical_counts(
        rollups, *_VALIDITY_COLUMNS, "signal_date"
    )
    in_window = F.col("signal_date") >= shift_days(
        F.col("as_of"), -rules.optical_window_days
    )

    versions = complaints.drop("is_active", "connection_id", "resolved_at")
    tickets = filter_service_complaints(
        _build_validity_intervals(versions, "complaint_id", start_date, end_date), rules
    )
    sla_counts = metrics.aggregate_sla_counts(
        tickets, *_VALIDITY_COLUMNS, F.col("opened_at").cast("date").alias("opened_on")
    )
    opened_on = F.col("opened_on")
    in_lookback = (opened_on >= F.col("lookback_start")) & (
        opened_on < F.col("lookback_end")
    )

    daily_status = _build_daily_status(snapshots, start_date, end_date, rules)
    daily_status = _add_counts(
        daily_status, optical_counts, in_window, "ok_pings", "all_pings"
    )
    daily_status = _add_counts(
        daily_status, sla_counts, in_lookback, "sla_ok", "sla_tot"
    )
    return daily_status.select(
        "as_of", "csp_id", "conns", *metrics.COUNT_COLUMNS, "track"
    )


def standing_changes(
    history: DataFrame, start_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the days after `start_date` on which a provider appeared or changed track or band."""
    window = Window.partitionBy("csp_id").orderBy("as_of")
    is_consecutive = F.lag("as_of").over(window) == shift_days(F.col("as_of"), -1)
    prev_day_cols = {
        f"old_{c}": F.when(is_consecutive, F.lag(c).over(window))
        for c in ("track", "band")
    }
    change_kind = (
        F.when(F.col("old_track").isNull(), "appeared")
        .when(F.col("old_track") != F.col("track"), "track_changed")
        .when(F.col("old_band") != F.col("band"), "band_changed")
    )
    return (
        history.withColumn("band", score_band(score_for_track(F.col("track")), rules))
        .withColumns(prev_day_cols)
        .withColumn("change_kind", change_kind)
        .filter((F.col("as_of") > start_date) & F.col("change_kind").isNotNull())
        .select(
            "as_of", "csp_id", "change_kind", "old_track", "track", "old_band", "band"
        )
    )
