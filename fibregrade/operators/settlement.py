"""Grade a billing cycle and calculate bonus payouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.functions import display
from fibregrade.functions.ids import normalize_typed_id
from fibregrade.functions.scores import (
    graded_metric,
    graded_track,
    positive_percent,
    score_band,
)
from fibregrade.operators import metrics
from fibregrade.operators.combine import with_empty_groups
from fibregrade.operators.filters import (
    current_rows,
    filter_date_range,
    drop_blank_ids,
    filter_service_complaints,
)
from fibregrade.operators.groups import deduplicate_provider_ids
from fibregrade.operators.scorecards import score_for_track
from fibregrade.operators.versions import get_versions_as_of
from fibregrade.rules import DEFAULT_RULES, TRACKS, Cycle, Rules
from fibregrade.sources.schemas import METRIC_SOURCES, VERSION_KEYS

PAYOUT_COLUMNS = (
    "csp_id",
    "track",
    "pct",
    "opt_in_date",
    "paid_days",
    "amount",
    "prorated",
)

_METRICS = ("optical", "sla")
_GRADED = ("good_n", "total_n")


def _aggregate_grading_counts(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    cycle: Cycle,
    periods: Mapping[str, tuple[int, int]],
    rules: Rules,
) -> DataFrame:
    """Return each provider's track and a struct of `good_n` and `total_n` per named period.

    Each period is an (optical, SLA) pair of day counts, measured back from the end of the cycle.
    All periods are aggregated in a single scan of each source.
    """
    snapshots_to_date = snapshots.filter(F.col("snapshot_date") <= cycle.end)
    tracks = metrics.build_provider_status(snapshots_to_date, cycle.end, rules).select(
        "csp_id", "track"
    )

    def sum_by_period(
        df: DataFrame, time_col: str, good: Column, total: Column, metric_index: int
    ) -> DataFrame:
        start_dates = {
            name: cycle.first_of_last(days[metric_index])
            for name, days in periods.items()
        }

        def sum_since(start: date) -> Column:
            sums = [
                F.sum(F.when(F.col(time_col).cast("date") >= start, n))
                for n in (good, total)
            ]
            return F.struct(*map(Column.alias, sums, _GRADED))

        period_rows = filter_date_range(
            current_rows(df), time_col, min(start_dates.values()), cycle.end
        )
        sums = F.struct(
            *[sum_since(start).alias(name) for name, start in start_dates.items()]
        )
        return period_rows.groupBy("csp_id").agg(sums.alias(_METRICS[metric_index]))

    def get_graded_counts(period: str) -> Column:
        counts = graded_metric(
            F.col("track"), *[F.col(metric)[period] for metric in _METRICS]
        )
        return F.struct(
            *[F.zeroifnull(counts[name]).alias(name) for name in _GRADED]
        ).alias(period)

    ping_counts = F.col("optical_numerator"), F.col("optical_denominator")
    closure_counts = F.col("resolved_within_tat").cast("int"), F.lit(1)
    tickets = filter_service_complaints(complaints, rules)
    return deduplicate_provider_ids(
        tracks.join(
            sum_by_period(telemetry, "signal_date", *ping_counts, metric_index=0),
            "csp_id",
            "left",
        )
        .join(
            sum_by_period(tickets, "opened_at", *closure_counts, metric_index=1),
            "csp_id",
            "left",
        )
        .select("csp_id", "track", *map(get_graded_counts, periods))
    )


def compute_cycle_grades(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    cycle: Cycle,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Grade every provider known as of the cycle end on its track's metric over the grading window."""
    periods = {"last_days": (rules.optical_grading_days, rules.sla_grading_days)}
    counts = _aggregate_grading_counts(
        snapshots, telemetry, complaints, cycle, periods, rules
    )
    return with_grade(counts.select("csp_id", "track", "last_days.*"), rules)


def with_grade(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `pct` (`good_n` as a percentage of `total_n`) and `passed` (whether it meets the target)."""
    pct = positive_percent(F.col("good_n"), F.col("total_n"))
    passed = F.coalesce(pct >= rules.target_pct, F.lit(False))
    return counts.withColumns({"pct": pct, "passed": passed})


def get_earliest_opt_ins(enrollments: DataFrame) -> DataFrame:
    """Return the earliest `opt_in_date` for each enrolled id, or null if none was recorded."""
    normalized = enrollments.withColumn("csp_id", normalize_typed_id(F.col("csp_id")))
    return (
        drop_blank_ids(normalized)
        .groupBy("csp_id")
        .agg(F.min("opt_in_date").alias("opt_in_date"))
    )


def _with_potential_payouts(
    grades: DataFrame, enrollments: DataFrame, cycle: Cycle, rules: Rules
) -> DataFrame:
    opt_in_date = F.col("opt_in_date")
    is_enrolled = F.coalesce(opt_in_date <= cycle.end, F.lit(False))
    days_enrolled = (
        F.datediff(F.lit(cycle.end), F.greatest(opt_in_date, F.lit(cycle.start))) + 1
    )
    paid_days = F.when(is_enrolled, days_enrolled).otherwise(0)
    potential_payout = F.round(paid_days / cycle.days * rules.bonus).cast("bigint")
    return grades.join(get_earliest_opt_ins(enrollments), "csp_id", "left").withColumns(
        {
            "enrolled": is_enrolled,
            "paid_days": paid_days,
            "stake": potential_payout,
            "prorated": potential_payout < rules.bonus,
        }
    )


def settle(
    grades: DataFrame,
    enrollments: DataFrame,
    cycle: Cycle,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each graded provider's potential payout, actual payout and any non-payment reason.

    `stake` is the potential payout: the bonus prorated by days enrolled. `amount` equals `stake`
    if the provider is paid. Otherwise it is 0 and `reason` explains why.
    """
    is_paid = F.col("enrolled") & F.col("passed")
    reason = (
        F.when(F.col("opt_in_date").isNull(), "not_enrolled")
        .when(~F.col("enrolled"), "joined_late")
        .when(F.col("pct").isNull(), "no_score")
        .when(~is_paid, "below_target")
    )
    outcome = {
        "paid": is_paid,
        "amount": F.when(is_paid, F.col("stake")).otherwise(0),
        "reason": reason,
    }
    return _with_potential_payouts(grades, enrollments, cycle, rules).withColumns(
        outcome
    )


def get_cycle_payouts(settlements: DataFrame) -> DataFrame:
    """Return payouts for providers that passed and had opted in by the end of the cycle."""
    return settlements.filter("paid").select(*PAYOUT_COLUMNS)


def get_unpaid_providers(settlements: DataFrame) -> DataFrame:
    """Return unpaid providers with the first non-payment reason that applies."""
    return settlements.filter(~F.col("paid")).select("csp_id", "track", "pct", "reason")


def build_payout_notices(
    settlements: DataFrame, cycle: Cycle, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each paid provider's notice. The payout page links to the optical site for all tracks."""
    is_prorated = F.col("prorated")
    amount_text = F.concat(
        F.lit(display.CURRENCY_SIGN), display.format_amount(F.col("amount"))
    )
    return settlements.filter("paid").select(
        "csp_id",
        graded_track(F.col("track")).alias("category"),
        amount_text.alias("amount_text"),
        display.format_share(F.col("good_n"), F.col("total_n")).alias("pct_text"),
        F.when(is_prorated, display.format_day(F.col("opt_in_date"))).alias(
            "joined_text"
        ),
        F.when(is_prorated, F.format_string(f"%d/{cycle.days}", "paid_days")).alias(
            "days_text"
        ),
        display.report_link(F.col("csp_id"), F.lit("A"), rules).alias("report_link"),
    )


def build_settlement_report_cards(
    settlements: DataFrame, cycle: Cycle, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each provider's settlement outcome with its supporting metrics.

    `short_by` is the number of additional in-range pings or on-time closures needed to pass.
    `forgone` is the part of the full bonus that was not paid.
    """
    track = F.col("track")
    pct = F.col("pct")
    is_paid = F.col("paid")
    band = score_band(pct, rules)
    outcome = (
        F.when(is_paid & F.col("prorated"), "paid_prorated")
        .when(is_paid, "paid_in_full")
        .when((F.col("reason") == "below_target") & (band == "amber"), "near_miss")
        .otherwise(F.col("reason"))
    )
    graded_from = graded_metric(
        track,
        F.lit(cycle.first_of_last(rules.optical_grading_days)),
        F.lit(cycle.first_of_last(rules.sla_grading_days)),
    )
    required_n = F.ceil(F.col("total_n") * rules.target_pct / 100)
    return settlements.select(
        "csp_id",
        display.cycle_label(F.lit(cycle.start), F.lit(cycle.end)).alias("cycle_label"),
        outcome.alias("outcome"),
        "track",
        graded_metric(track, F.lit("optical"), F.lit("sla")).alias("metric"),
        graded_from.alias("graded_from"),
        F.lit(cycle.end).alias("graded_to"),
        "good_n",
        "total_n",
        "pct",
        band.alias("band"),
        "passed",
        F.when(
            pct.isNotNull(), F.greatest(required_n - F.col("good_n"), F.lit(0))
        ).alias("short_by"),
        "opt_in_date",
        "paid_days",
        "amount",
        (rules.bonus - F.col("amount")).alias("forgone"),
        display.report_link(F.col("csp_id"), track, rules).alias("report_link"),
    )


def build_payout_ledger(payouts: DataFrame) -> DataFrame:
    """Add running totals and streaks of consecutive paid cycles to several cycles' payouts."""
    provider_window = Window.partitionBy("csp_id").orderBy("cycle_end")
    month_index = F.year("cycle_end") * 12 + F.month("cycle_end")
    is_consecutive = (
        F.lag(month_index).over(provider_window).eqNullSafe(month_index - 1)
    )
    return payouts.withColumn(
        "streak_from", F.when(~is_consecutive, month_index)
    ).select(
        "cycle_end",
        "csp_id",
        "track",
        "paid_days",
        "amount",
        F.sum("amount").over(provider_window).alias("paid_to_date"),
        (month_index - F.max("streak_from").over(provider_window) + 1).alias("streak"),
    )


def gate_sensitivity(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    enrollments: DataFrame,
    cycle: Cycle,
    targets: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute payout count and cost per track and target, graded on the last days or whole cycle."""
    periods = {
        "last_days": (rules.optical_grading_days, rules.sla_grading_days),
        "whole_cycle": (cycle.days, cycle.days),
    }
    counts = _aggregate_grading_counts(
        snapshots, telemetry, complaints, cycle, periods, rules
    )
    enrolled = _with_potential_payouts(counts, enrollments, cycle, rules).filter(
        "enrolled"
    )
    period_structs = [
        F.struct(F.lit(name).alias("grading"), f"{name}.*") for name in periods
    ]

    total_n = F.col("total_n")
    meets_target = (total_n > 0) & (100 * F.col("good_n") >= F.col("target") * total_n)
    return (
        with_empty_groups(enrolled, "track", TRACKS)
        .select("track", "stake", F.inline(F.array(*period_structs)))
        .withColumn("target", F.explode(F.lit(list(targets))))
        .groupBy("grading", "target", "track")
        .agg(
            F.count_if(meets_target).alias("winners"),
            F.sum(F.when(meets_target, F.col("stake")).otherwise(0)).alias(
                "total_amount"
            ),
        )
    )


def _get_sources_as_of_cycle_end(
    sources: Sequence[DataFrame], cycle: Cycle
) -> list[DataFrame]:
    """Return the `METRIC_SOURCES` as of the end of the cycle's last day."""
    named_sources = zip(METRIC_SOURCES, sources)
    return [
        get_versions_as_of(df, VERSION_KEYS[table], cycle.end)
        for table, df in named_sources
    ]


def grade_restatements(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    enrollments: DataFrame,
    cycle: Cycle,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return providers whose grade has changed since the cycle ended, with the payout adjustment."""
    current_sources = snapshots, telemetry, complaints

    def compute_outcome(sources: Sequence[DataFrame], suffix: str) -> DataFrame:
        grades = compute_cycle_grades(*sources, cycle, rules)
        return settle(grades, enrollments, cycle, rules).select(
            "csp_id",
            F.col("track").alias(f"track_{suffix}"),
            F.col("good_n").alias(f"good_{suffix}"),
            F.col("total_n").alias(f"total_{suffix}"),
            F.col("amount").alias(f"amount_{suffix}"),
        )

    old_cols, new_cols = (
        [f"track_{suffix}", f"good_{suffix}", f"total_{suffix}"]
        for suffix in ("then", "now")
    )
    amount_cols = ["amount_then", "amount_now"]
    return (
        compute_outcome(_get_sources_as_of_cycle_end(current_sources, cycle), "then")
        .join(compute_outcome(current_sources, "now"), "csp_id", "full")
        .filter(F.struct(*old_cols) != F.struct(*new_cols))
        .fillna(0, amount_cols)
        .select("csp_id", *old_cols, *new_cols, *amount_cols)
        .withColumn("adjustment", F.col("amount_now") - F.col("amount_then"))
    )


def scorecard_surprises(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    enrollments: DataFrame,
    cycle: Cycle,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return enrolled providers whose end-of-cycle scorecard disagrees with their grade.

    The scorecard shows a long rolling average, while the payout depends on the last few days. A
    provider can therefore end the cycle in the green band and be unpaid, or in the red and be paid.
    """
    sources = snapshots, telemetry, complaints
    inputs = metrics.provider_inputs(
        *_get_sources_as_of_cycle_end(sources, cycle), cycle.end, rules
    )
    shown_scores = deduplicate_provider_ids(
        inputs.select("csp_id", score_for_track(F.col("track")).alias("shown_pct"))
    )
    band = score_band(F.col("shown_pct"), rules)
    passed = F.col("passed")
    return (
        settle(compute_cycle_grades(*sources, cycle, rules), enrollments, cycle, rules)
        .join(shown_scores, "csp_id")
        .filter(F.col("enrolled") & ((band == "green") != passed))
        .select(
            "csp_id",
            "track",
            "shown_pct",
            band.alias("shown_band"),
            F.col("pct").alias("graded_pct"),
            F.when(passed, "paid_without_green")
            .otherwise("green_but_unpaid")
            .alias("surprise"),
            "stake",
        )
    )
