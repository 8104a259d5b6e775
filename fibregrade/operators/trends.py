"""Provider score trends and track history.

Facts are aggregated by provider and date before applying window functions, so each window
partition has at most a few rows per calendar date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.functions.dates import month_start
from fibregrade.functions.ids import normalize_typed_id
from fibregrade.functions.scores import (
    assign_track,
    graded_track,
    positive_percent,
    score_band,
)
from fibregrade.operators import metrics
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.filters import current_rows, drop_blank_ids, drop_null_rows
from fibregrade.operators.settlement import get_earliest_opt_ins
from fibregrade.operators.versions import get_latest_versions
from fibregrade.rules import DEFAULT_RULES, Rules


def optical_trend(telemetry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the rolling optical score for each provider and date with telemetry.

    The window is range-based, so missing dates do not extend it.
    """
    valid_telemetry = drop_null_rows(current_rows(telemetry), "csp_id", "signal_date")
    window = (
        Window.partitionBy("csp_id")
        .orderBy(F.unix_date("signal_date"))
        .rangeBetween(-rules.optical_window_days, 0)
    )
    pct = metrics.optical_pct()
    return (
        metrics.aggregate_optical_counts(valid_telemetry, "csp_id", "signal_date")
        .withColumns(
            {
                "ok_pings": F.sum("ok_pings").over(window),
                "all_pings": F.sum("all_pings").over(window),
                "window_dates": F.count("*").over(window),
            }
        )
        .withColumns({"pct": pct, "band": score_band(pct, rules)})
    )


def sla_trend(
    snapshots: DataFrame, complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the on-time resolution rate over each daily snapshot's lookback window.

    Lookbacks overlap almost entirely, so a range join would duplicate each complaint sixty times.
    Instead, subtract the cumulative count at the start of the lookback from the count at its end.
    """
    valid_snapshots = drop_null_rows(
        current_rows(snapshots), "csp_id", "snapshot_date"
    ).select("csp_id", "snapshot_date", "synced_at", "lookback_start", "lookback_end")
    start = F.col("lookback_start")
    end = F.col("lookback_end")

    def build_bound(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.when(start < end, sign).alias("sign"))

    bounds = get_latest_versions(valid_snapshots, "csp_id", "snapshot_date").select(
        "csp_id",
        "snapshot_date",
        F.inline(F.array(build_bound(start, -1), build_bound(end, 1))),
    )
    daily = metrics.aggregate_daily_sla(
        drop_null_rows(complaints, "csp_id", "opened_at"), rules
    )

    is_bound = F.col("snapshot_date").isNotNull()
    cumulative_window = (
        Window.partitionBy("csp_id")
        .orderBy("day", F.asc_nulls_last("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count_cols = ("sla_ok", "sla_tot")
    return (
        union_by_name(bounds, daily.withColumnRenamed("opened_on", "day"))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in count_cols})
        .filter(is_bound)
        .groupBy("csp_id", "snapshot_date")
        .agg(
            *[
                F.zeroifnull(F.sum(F.col("sign") * F.col(name))).alias(name)
                for name in count_cols
            ]
        )
        .withColumn("pct", metrics.sla_pct())
    )


def track_history(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each provider's monthly track, metric switches and consecutive months on the track."""
    month = F.col("month_start")
    track = F.col("track")
    prev_track = F.col("previous_track")
    window = Window.partitionBy("csp_id").orderBy(month)
    is_consecutive = F.lag(month).over(window) == F.add_months(month, -1)
    track_start = F.max(F.when(~track.eqNullSafe(prev_track), month)).over(window)
    has_switched = prev_track.isNotNull() & (
        graded_track(track) != graded_track(prev_track)
    )
    return (
        drop_null_rows(current_rows(snapshots), "csp_id", "snapshot_date")
        .groupBy("csp_id", month_start(F.col("snapshot_date")).alias("month_start"))
        .agg(
            F.max_by("optical_ok_rate", metrics.earliest_snapshot_key()).alias(
                "baseline"
            )
        )
        .withColumn("track", assign_track(F.col("baseline"), rules))
        .withColumn("previous_track", F.when(is_consecutive, F.lag(track).over(window)))
        .withColumns(
            {
                "metric_switched": has_switched,
                "months_on_track": F.months_between(month, track_start).cast("int") + 1,
            }
        )
    )


def compare_pre_post_opt_in(
    facts: DataFrame, enrollments: DataFrame, days: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Compute each enrolled provider's score over the `days` days before and after opt-in.

    The post period starts on the opt-in date. `facts` must contain `csp_id`, `day`, `good_n`,
    `total_n` and the `strata` columns. Control scores pool never-enrolled providers in the same
    stratum over the same dates. Within a stratum they depend only on the opt-in date, so they are
    computed once per date rather than once per provider.
    """
    offset = F.datediff("day", "opt_in_date")
    periods = {
        "before_pct": offset.between(-days, -1),
        "after_pct": offset.between(0, days - 1),
    }

    def pooled_pct(period: Column) -> Column:
        good, total = (
            F.sum(F.when(period, F.col(name))) for name in ("good_n", "total_n")
        )
        return positive_percent(F.zeroifnull(good), total)

    sum_exprs = F.sum("good_n").alias("good_n"), F.sum("total_n").alias("total_n")
    daily = drop_blank_ids(facts).groupBy("csp_id", *strata, "day").agg(*sum_exprs)
    opt_ins = get_earliest_opt_ins(enrollments)
    treatment = (
        drop_null_rows(opt_ins, "opt_in_date")
        .join(daily, "csp_id", "left")
        .groupBy("csp_id", *strata, "opt_in_date")
        .agg(*[pooled_pct(period).alias(name) for name, period in periods.items()])
    )
    candidate_dates = F.sequence(F.date_sub("day", days - 1), F.date_add("day", days))
    control = (
        daily.join(opt_ins, "csp_id", "left_anti")
        .groupBy(*strata, "day")
        .agg(*sum_exprs)
        .withColumn("opt_in_date", F.explode(candidate_dates))
        .groupBy(*strata, "opt_in_date")
        .agg(
            *[
                pooled_pct(period).alias(f"control_{name}")
                for name, period in periods.items()
            ]
        )
    )
    return skew_safe_join(treatment, control, *strata, "opt_in_date", how="left")


def build_optical_facts(telemetry: DataFrame) -> DataFrame:
    """Map current telemetry to the input schema of `compare_pre_post_opt_in`.

    Provider IDs are normalized to match enrollment IDs.
    """
    return current_rows(telemetry).select(
        normalize_typed_id(F.col("csp_id")).alias("csp_id"),
        F.col("signal_date").alias("day"),
        F.col("optical_numerator").alias("good_n"),
        F.col("optical_denominator").alias("total_n"),
    )


def opt_in_change(
    telemetry: DataFrame, enrollments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare optical scores before and after opt-in, with never-enrolled providers as controls."""
    return compare_pre_post_opt_in(
        build_optical_facts(telemetry), enrollments, rules.optical_window_days
    )
