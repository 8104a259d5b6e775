"""Column expressions for track assignment, scores and score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibregrade.rules import DEFAULT_RULES, Rules


def round_metric(value: Column, digits: int) -> Column:
    """Round the value's decimal representation, with ties away from zero: 0.15 gives 0.2."""
    return F.round(value, digits)


def round_binary(value: Column, digits: int) -> Column:
    """Round the double's exact binary value, with ties to even: 0.15 gives 0.1, 0.25 gives 0.2.

    Published baselines use this rounding. `bround` differs: it rounds the decimal representation.
    """
    return F.translate(F.format_number(value, digits), ",", "").cast("double")


def assign_track(baseline: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Assign a track by baseline in-range rate: A below the threshold, B at or above, U if null."""
    threshold = rules.track_split_pct
    return (
        F.when(baseline < threshold, "A")
        .when(baseline >= threshold, "B")
        .otherwise("U")
    )


def graded_track(track: Column) -> Column:
    """Return the track used for grading. Unclassified providers are graded as track B."""
    return F.when(track == "A", "A").otherwise("B")


def graded_metric(track: Column, optical: Column, sla: Column) -> Column:
    """Select the optical value for track A and the SLA value for any other track."""
    return F.when(track == "A", optical).otherwise(sla)


def safe_percent(part: Column, total: Column) -> Column:
    """Compute `part / total * 100`, dividing first; null if either is null or `total` is 0."""
    return F.try_divide(part, total) * 100


def positive_percent(part: Column, total: Column) -> Column:
    """Compute `part / total * 100`; null unless `total` is positive."""
    return F.when(total > 0, safe_percent(part, total))


def score_band(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map an unrounded score to its colour band, or to "idle" if it is null."""
    return (
        F.when(score >= rules.target_pct, "green")
        .when(score >= rules.track_split_pct, "amber")
        .when(score.isNotNull(), "red")
        .otherwise("idle")
    )


def gap_to_target(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the points short of the target, rounded up and at least 1; null for a null score."""
    return F.when(
        score.isNotNull(), F.greatest(F.ceil(rules.target_pct - score), F.lit(1))
    )


def grading_window(
    track: Column, days_left: Column, rules: Rules = DEFAULT_RULES
) -> tuple[Column, Column]:
    """Return the end-of-cycle bonus window in days, and whether to show it as started."""
    length = graded_metric(
        track, F.lit(rules.optical_grading_days), F.lit(rules.sla_grading_days)
    )
    return length, days_left <= length


def late_count(sla_ok: Column, sla_tot: Column) -> Column:
    """Count complaints not closed on time, including those still open."""
    return F.zeroifnull(sla_tot) - F.zeroifnull(sla_ok)


def progress(score: Column) -> Column:
    """Return the progress bar percentage: the score capped at 100, or 0 if it is null."""
    return F.least(F.zeroifnull(score), F.lit(100.0))
