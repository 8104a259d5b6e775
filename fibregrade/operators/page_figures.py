"""Metrics for the current scorecard page and the settled-cycle payout page."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.scores import assign_track, graded_metric, round_metric
from fibregrade.operators import metrics, settlement
from fibregrade.operators.filters import current_rows, drop_null_rows
from fibregrade.operators.groups import deduplicate_provider_ids
from fibregrade.rules import DEFAULT_RULES, Cycle, Rules
from fibregrade.sources.scratch import materialize


def _conditional_sums(condition: Column, **count_cols: str) -> list[Column]:
    return [
        F.sum(F.when(condition, F.col(column))).alias(name)
        for name, column in count_cols.items()
    ]


def compute_inputs_and_grades(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of: date,
    cycle: Cycle,
    rules: Rules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Compute `metrics.provider_inputs` and `settlement.compute_cycle_grades` in one scan per source.

    They cover different date ranges, so both use conditional sums, materialized as one row per provider.
    """
    by_cycle_end = F.col("snapshot_date") <= cycle.end
    cycle_end_track = assign_track(
        metrics.baseline_rate_agg(cycle.end, among=by_cycle_end), rules
    )
    graded_track = F.when(F.bool_or(by_cycle_end), cycle_end_track).alias(
        "graded_track"
    )
    providers = metrics.build_provider_status(snapshots, as_of, rules, graded_track)

    day = F.col("signal_date")
    in_optical_window = day >= as_of - timedelta(days=rules.optical_window_days)
    in_grading_window = day.between(
        cycle.first_of_last(rules.optical_grading_days), cycle.end
    )
    rollups = current_rows(telemetry).filter(in_optical_window | in_grading_window)
    optical_counts = rollups.groupBy("csp_id").agg(
        *_conditional_sums(
            in_optical_window,
            ok_pings="optical_numerator",
            all_pings="optical_denominator",
        ),
        *_conditional_sums(
            in_grading_window,
            optical_good_n="optical_numerator",
            optical_total_n="optical_denominator",
        ),
    )

    in_grading_window = F.col("opened_on").between(
        cycle.first_of_last(rules.sla_grading_days), cycle.end
    )
    provider_metrics = materialize(
        providers.join(metrics.aggregate_daily_sla(complaints, rules), "csp_id", "left")
        .groupBy("csp_id", "conns", "op0", "track", "graded_track")
        .agg(
            *_conditional_sums(
                metrics.in_lookback(), sla_ok="sla_ok", sla_tot="sla_tot"
            ),
            *_conditional_sums(
                in_grading_window, sla_good_n="sla_ok", sla_total_n="sla_tot"
            ),
        )
        .join(optical_counts, "csp_id", "left")
    )

    def select_graded_count(count_col: str) -> Column:
        metric_counts = F.col(f"optical_{count_col}"), F.col(f"sla_{count_col}")
        return F.zeroifnull(graded_metric(F.col("graded_track"), *metric_counts)).alias(
            count_col
        )

    baseline_rate = round_metric(F.col("op0"), 2).alias("op_month_start")
    inputs = provider_metrics.select(
        "csp_id", "conns", *metrics.COUNT_COLUMNS, baseline_rate, "track"
    )
    graded_counts = drop_null_rows(provider_metrics, "graded_track").select(
        "csp_id",
        F.col("graded_track").alias("track"),
        select_graded_count("good_n"),
        select_graded_count("total_n"),
    )
    return inputs, settlement.with_grade(deduplicate_provider_ids(graded_counts), rules)
