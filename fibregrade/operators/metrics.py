"""Compute each provider's track and the input counts for its optical and service scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.scores import assign_track, round_metric, safe_percent
from fibregrade.operators.filters import (
    current_rows,
    filter_service_complaints,
    filter_since_month_start,
    filter_trailing_days,
)
from fibregrade.rules import DEFAULT_RULES, Rules

COUNT_COLUMNS = ("ok_pings", "all_pings", "sla_ok", "sla_tot")


def optical_pct() -> Column:
    """Return the percentage of in-range pings as a ratio of sums, not a mean of daily rates."""
    return safe_percent(F.col("ok_pings"), F.col("all_pings"))


def sla_pct() -> Column:
    """Return the percentage of complaints closed on time."""
    return safe_percent(F.col("sla_ok"), F.col("sla_tot"))


def earliest_snapshot_key() -> Column:
    """Build a sort key that is greatest for the earliest snapshot, breaking ties by latest sync."""
    return F.struct((-F.unix_date("snapshot_date")).alias("earliness"), "synced_at")


def _latest_snapshot_agg() -> Column:
    snapshot_struct = F.struct(
        "snapshot_date",
        "lookback_start",
        "lookback_end",
        F.col("active_connection_count").alias("conns"),
        "optical_ok_rate",
        "tat_pass_rate",
    )
    return F.max_by(snapshot_struct, F.struct("snapshot_date", "synced_at")).alias(
        "latest"
    )


def get_latest_snapshot(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each provider's latest active snapshot, regardless of age, plus any `extra_aggs`."""
    latest = (
        current_rows(snapshots)
        .groupBy("csp_id")
        .agg(_latest_snapshot_agg(), *extra_aggs)
    )
    return latest.select("csp_id", "latest.*", *latest.columns[2:])


def get_month_baseline(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return `op0`, the optical rate on each provider's first snapshot of the month, even if null."""
    month_snapshots = filter_since_month_start(
        current_rows(snapshots), "snapshot_date", as_of
    )
    return month_snapshots.groupBy("csp_id").agg(
        F.max_by("optical_ok_rate", earliest_snapshot_key()).alias("op0")
    )


def baseline_rate_agg(as_of: date, among: Column) -> Column:
    """Build an aggregate for the optical rate on the month's first snapshot that satisfies `among`."""
    is_eligible = among & (F.col("snapshot_date") >= as_of.replace(day=1))
    return F.max_by("optical_ok_rate", F.when(is_eligible, earliest_snapshot_key()))


def build_provider_status(
    snapshots: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Compute each provider's latest snapshot, month baseline, track and `extra_aggs` in one scan.

    Snapshots with a null id are grouped into one row, which has no provider and so no baseline.
    """
    baseline = baseline_rate_agg(as_of, among=F.col("csp_id").isNotNull()).alias("op0")
    provider_status = get_latest_snapshot(snapshots, baseline, *extra_aggs)
    return provider_status.withColumn("track", assign_track(F.col("op0"), rules))


def get_track_cohort(
    baseline: DataFrame, track: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids of providers assigned to `track` by their month baseline."""
    return baseline.filter(assign_track(F.col("op0"), rules) == track).select("csp_id")


def aggregate_optical_counts(telemetry: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum in-range and total pings independently per key. A sum is null if all its inputs are null."""
    return telemetry.groupBy(*keys).agg(
        F.sum("optical_numerator").alias("ok_pings"),
        F.sum("optical_denominator").alias("all_pings"),
    )


def aggregate_sla_counts(complaints: DataFrame, *keys: Column | str) -> DataFrame:
    """Count on-time and total complaints per key. Open complaints count as not on time."""
    return complaints.groupBy(*keys).agg(
        F.count_if("resolved_within_tat").alias("sla_ok"), F.count("*").alias("sla_tot")
    )


def aggregate_daily_sla(
    complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count current service complaints per provider and `opened_on` date."""
    opened_on = F.col("opened_at").cast("date").alias("opened_on")
    return aggregate_sla_counts(
        filter_service_complaints(current_rows(complaints), rules), "csp_id", opened_on
    )


def in_lookback() -> Column:
    """Check whether `opened_on` falls within the provider's lookback window (end exclusive)."""
    opened_on = F.col("opened_on")
    return (opened_on >= F.col("lookback_start")) & (opened_on < F.col("lookback_end"))


def add_lookback_sla_counts(
    providers: DataFrame, complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add SLA counts over each provider's half-open lookback window; null if it has no complaints.

    The bounds fall on midnight, so complaints are pre-aggregated by day. The range join then matches
    one row per date, even when complaints are heavily skewed towards one provider.
    """
    daily_sla = aggregate_daily_sla(complaints, rules).withColumnRenamed(
        "csp_id", "complainee"
    )
    return (
        providers.join(
            daily_sla, (F.col("complainee") == F.col("csp_id")) & in_lookback(), "left"
        )
        .groupBy(*providers.columns)
        .agg(F.sum("sla_ok").alias("sla_ok"), F.sum("sla_tot").alias("sla_tot"))
    )


def attach_metrics(
    providers: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add optical and SLA counts, given one row per provider. Counts are null if no fact rows match."""
    recent = filter_trailing_days(
        current_rows(telemetry), "signal_date", rules.optical_window_days, as_of
    )
    with_sla = add_lookback_sla_counts(providers, complaints, rules)
    return with_sla.join(aggregate_optical_counts(recent, "csp_id"), "csp_id", "left")


def provider_inputs(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per raw provider id with its track and the counts it is graded on.

    Counts come from the fact tables rather than the snapshots' stored rates, so that a provider
    can be shown the exact numerator and denominator used for its grade.
    """
    provider_status = build_provider_status(snapshots, as_of, rules)
    return build_inputs_from_status(
        provider_status, telemetry, complaints, as_of, rules
    )


def build_inputs_from_status(
    provider_status: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `provider_inputs` from a `build_provider_status` result shared with other reports."""
    providers = provider_status.select(
        "csp_id",
        "conns",
        "lookback_start",
        "lookback_end",
        round_metric(F.col("op0"), 2).alias("op_month_start"),
        "track",
    )
    with_metrics = attach_metrics(providers, telemetry, complaints, as_of, rules)
    return with_metrics.select(
        "csp_id", "conns", *COUNT_COLUMNS, "op_month_start", "track"
    )
