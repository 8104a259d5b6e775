"""Predict at mid-cycle the probability that a provider meets the target at the end of the cycle."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.scores import assign_track, positive_percent
from fibregrade.models.logistic import LogisticModel, clamp
from fibregrade.operators import metrics
from fibregrade.operators.filters import (
    current_rows,
    filter_date_range,
    filter_service_complaints,
)
from fibregrade.operators.groups import deduplicate_provider_ids
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder

FEATURES = (
    "has_history",
    "on_optical",
    "optical_margin",
    "sla_margin",
    "no_complaints",
)

COMPLAINT_HISTORY_DAYS = 90

# Margins are clamped to these limits, as a greater distance from the target adds no information.
_OPTICAL_MARGIN_POINTS = 15.0
_SLA_MARGIN_DEVIATIONS = 3.0


def provider_features(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build `FEATURES` per published id from the `as_of_date` snapshot and earlier days' facts.

    The margins measure recent performance above the target on the metric the provider is likely to
    be graded on. The SLA margin is in standard deviations, because small samples are noisy.
    """
    previous_day = as_of_date - timedelta(days=1)
    providers = metrics.get_latest_snapshot(
        snapshots.filter(F.col("snapshot_date") <= as_of_date)
    )
    optical_start = as_of_date - timedelta(days=rules.optical_grading_days)
    rollups = filter_date_range(
        current_rows(telemetry), "signal_date", optical_start, previous_day
    )
    sla_start = as_of_date - timedelta(days=COMPLAINT_HISTORY_DAYS)
    recent_complaints = filter_date_range(
        current_rows(complaints), "opened_at", sla_start, previous_day
    )

    is_optical_track = assign_track(F.col("optical_ok_rate"), rules) == "A"
    optical_pct = F.zeroifnull(positive_percent(F.col("ok_pings"), F.col("all_pings")))
    target_rate = rules.target_pct / 100
    observed_count = F.zeroifnull("sla_tot")
    expected_count = (
        (observed_count + 1) * rules.sla_grading_days / COMPLAINT_HISTORY_DAYS
    )
    stddev = F.sqrt(
        target_rate
        * (1 - target_rate)
        * (1 / expected_count + 1 / (observed_count + 1))
    )
    sla_margin = F.try_divide(
        (F.zeroifnull("sla_ok") - target_rate * observed_count) / (observed_count + 1),
        stddev,
    )

    def value_or_zero(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0.0)

    features = {
        "has_history": F.lit(1.0),
        "on_optical": is_optical_track.cast("double"),
        "optical_margin": value_or_zero(
            is_optical_track,
            clamp(optical_pct - rules.target_pct, _OPTICAL_MARGIN_POINTS),
        ),
        "sla_margin": value_or_zero(
            ~is_optical_track, clamp(sla_margin, _SLA_MARGIN_DEVIATIONS)
        ),
        "no_complaints": value_or_zero(~is_optical_track, F.exp(-expected_count)),
    }
    return deduplicate_provider_ids(
        providers.join(
            metrics.aggregate_optical_counts(rollups, "csp_id"), "csp_id", "left"
        )
        .join(
            metrics.aggregate_sla_counts(
                filter_service_complaints(recent_complaints, rules), "csp_id"
            ),
            "csp_id",
            "left",
        )
        .select("csp_id", *[features[name].alias(name) for name in FEATURES])
    )


def _join_features(providers: DataFrame, features: DataFrame) -> DataFrame:
    return providers.join(features, "csp_id", "left").fillna(0.0, FEATURES)


def train(grades: DataFrame, features: DataFrame, model_folder: OutputFolder) -> None:
    """Train on a completed cycle's grades and mid-cycle features, and publish the model."""
    model = LogisticModel.fit(_join_features(grades, features), "passed", FEATURES)
    with model_folder.publish() as draft:
        model.save(draft)


def score(
    providers: DataFrame, features: DataFrame, model_folder: OutputFolder
) -> DataFrame:
    """Add `p_pass` to each provider's row, including providers with no history."""
    probability = LogisticModel.load(model_folder.current()).probability()
    return _join_features(providers, features).select(
        *providers.columns, probability.alias("p_pass")
    )
