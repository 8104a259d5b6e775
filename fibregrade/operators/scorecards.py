"""Scorecards and reports for providers and programme managers, built from snapshot records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import dates, display, scores
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.metrics import COUNT_COLUMNS, optical_pct, sla_pct
from fibregrade.operators.ordered import compute_median_from_ranks, compute_value_ranks
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.scratch import materialize

SITE_TRACKS = ("A", "B")
SUBTOTAL_LABEL = "ALL"
ACTION_COLUMNS = ("action_code", "total_n", "device_id", "dbm", "age_days", "area")


def score_for_track(track: Column) -> Column:
    """Return a record's score on the metric used to grade `track`."""
    return scores.graded_metric(track, optical_pct(), sla_pct())


def _shown_track(force_track: str | None) -> Column:
    if force_track is None:
        return scores.graded_track(F.col("track"))
    if force_track not in SITE_TRACKS:
        raise ValueError(
            f"force_track must be one of {SITE_TRACKS}, not {force_track!r}"
        )
    return F.lit(force_track)


def scorecard(
    records: DataFrame,
    viewed_on: date,
    force_track: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return both scores, the graded score with its band and gap, and the position in the cycle.

    Each provider sees its own track's metric unless `force_track` overrides it, as campaign sites do.
    """
    shown_track = F.col("shown_track")
    score = F.col("score")
    view_date = F.lit(viewed_on)
    window_days, in_window = scores.grading_window(
        shown_track, dates.days_left(view_date), rules
    )
    return (
        records.withColumn("shown_track", _shown_track(force_track))
        .withColumn("score", score_for_track(shown_track))
        .select(
            "csp_id",
            "shown_track",
            (F.col("track") == "U").alias("unclassified"),
            optical_pct().alias("optical_pct"),
            sla_pct().alias("sla_pct"),
            "score",
            scores.score_band(score, rules).alias("band"),
            scores.gap_to_target(score, rules).alias("gap"),
            scores.progress(score).alias("progress"),
            scores.late_count(F.col("sla_ok"), F.col("sla_tot")).alias("late_n"),
            dates.cycle_end(view_date).alias("cycle_end"),
            dates.days_left(view_date).alias("days_left"),
            window_days.alias("window_days"),
            in_window.alias("in_window"),
        )
    )


def build_campaign_scorecards(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build display values per campaign site. The metric uses `site_track`, the link `track`."""
    site_track = F.col("site_track")

    def format_count(optical_col: str, sla_col: str) -> Column:
        optical_text = display.format_amount(F.col(optical_col))
        return scores.graded_metric(
            site_track, optical_text, F.col(sla_col).cast("string")
        )

    return records.withColumn("site_track", F.explode(F.lit(list(SITE_TRACKS)))).select(
        "csp_id",
        "site_track",
        scores.score_band(score_for_track(site_track), rules).alias("band"),
        display.format_percent(score_for_track(site_track)).alias("pct_text"),
        format_count("ok_pings", "sla_ok").alias("good_text"),
        format_count("all_pings", "sla_tot").alias("total_text"),
        display.report_link(F.col("csp_id"), F.col("track"), rules).alias(
            "report_link"
        ),
    )


def explode_actions(records: DataFrame) -> DataFrame:
    """Explode each record into one row per action item of its `shown_track`.

    Adds `item_no` and the `ACTION_COLUMNS`. A record with no items yields one row with `item_no` 0.
    """
    shown_track = F.col("shown_track")
    is_optical = shown_track == "A"
    devices = F.when(is_optical, F.col("worst"))
    tickets = F.when(~is_optical, F.col("tickets"))
    item_count = F.coalesce(F.array_size(devices), F.array_size(tickets), F.lit(0))
    action_code = F.when(
        item_count > 0, F.when(is_optical, "fix_devices").otherwise("resolve_tickets")
    ).otherwise(F.when(is_optical, "keep_optical").otherwise("keep_sla"))
    reported_total = scores.graded_metric(shown_track, F.col("weak_n"), F.col("open_n"))

    device, ticket = (
        F.get(items, F.col("item_no") - 1) for items in (devices, tickets)
    )
    item_numbers = F.sequence(F.least(item_count, F.lit(1)), item_count)
    return records.withColumn("item_no", F.explode(item_numbers)).withColumns(
        {
            "action_code": action_code,
            "total_n": F.coalesce(
                F.when(item_count > 0, F.nullifzero(reported_total)), item_count
            ),
            "device_id": device["device_id"],
            "dbm": device["dbm"],
            "age_days": ticket["age_days"],
            "area": F.coalesce(device["area"], ticket["area"]),
        }
    )


def build_next_actions(
    records: DataFrame,
    viewed_on: date,
    force_track: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per action item of the shown track, or one `keep_*` row if there are none."""
    shown_track = _shown_track(force_track)
    _, in_window = scores.grading_window(
        shown_track, dates.days_left(F.lit(viewed_on)), rules
    )
    notice = (
        F.when(in_window, "window_open").otherwise("rolling_average").alias("notice")
    )
    actions = explode_actions(records.withColumn("shown_track", shown_track))
    return actions.select("csp_id", "item_no", "shown_track", *ACTION_COLUMNS, notice)


def band_rollup(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate by track and band with subtotals. Scores come from summed counts, not averages."""
    workload_cols = ("conns", "weak_n", "open_n")
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*workload_cols, *COUNT_COLUMNS)
    ]
    return (
        records.withColumn(
            "band", scores.score_band(score_for_track(F.col("track")), rules)
        )
        .cube("track", "band")
        .agg(F.count("*").alias("providers"), *sums)
        .fillna(SUBTOTAL_LABEL, ["track", "band"])
        .withColumns({"optical_pct": optical_pct(), "sla_pct": sla_pct()})
        .drop(*COUNT_COLUMNS)
    )


def provider_ranking(records: DataFrame) -> DataFrame:
    """Rank each scored provider among those graded on the same metric.

    With only two peer groups to partition by, distinct scores are ranked in buckets and joined back.
    """
    track = F.col("track")
    scored = records.select(
        "csp_id",
        scores.graded_track(track).alias("shown_track"),
        score_for_track(track).alias("score"),
    )
    scored = drop_null_rows(materialize(scored), "score")
    ranks = compute_value_ranks(scored, ["shown_track"], "score")
    track_medians = F.broadcast(
        compute_median_from_ranks(ranks, ["shown_track"], "score")
    )
    ranked = skew_safe_join(scored, ranks, "shown_track", "score").join(
        track_medians, "shown_track"
    )
    return ranked.select(
        *scored.columns,
        (F.col("group_n") - F.col("below") - F.col("equal") + 1).alias("standing"),
        F.col("group_n").alias("peers"),
        scores.safe_percent(F.col("below"), F.col("group_n")).alias("beats_pct"),
        F.col("median").alias("peer_median"),
    )
