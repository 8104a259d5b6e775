"""Campaign view and reach analytics from page opens joined to snapshot and settlement data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import dates, scores
from fibregrade.functions.display import cycle_label
from fibregrade.operators.combine import skew_safe_join, with_empty_groups
from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.metrics import optical_pct, sla_pct
from fibregrade.operators.viewers import enrich_page_opens, is_scorecard
from fibregrade.rules import DEFAULT_RULES, TRACKS, Cycle, Rules

# Reach sketches keep 2^14 hashes: exact up to 16,384 providers, then about 0.8% standard error.
REACH_SKETCH_BITS = 14


def lookup_providers(page_opens: DataFrame, records: DataFrame) -> DataFrame:
    """Look up each scorecard request's provider, with status `found`, `not_ready` or `no_id`."""
    requests = (
        enrich_page_opens(page_opens).filter(is_scorecard()).select("open_id", "csp_id")
    )
    providers = records.select("csp_id", "track", "conns")
    status = (
        F.when(F.col("track").isNotNull(), "found")
        .when(F.col("csp_id").isNotNull(), "not_ready")
        .otherwise("no_id")
    )
    return skew_safe_join(requests, providers, "csp_id", how="left").select(
        "open_id", "csp_id", status.alias("status"), "track", "conns"
    )


def event_names(
    records: DataFrame, payouts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the optical-site and service-site event names for each provider and page."""

    def build_view_event(track: str, score: Column) -> Column:
        return F.concat(F.lit(f"View_{track}_"), scores.score_band(score, rules))

    payout_event = F.concat(F.lit("Celebrate_"), scores.graded_track(F.col("track")))
    scorecard_events = records.select(
        "csp_id",
        F.lit("scorecard"),
        build_view_event("A", optical_pct()),
        build_view_event("B", sla_pct()),
    )
    payout_events = payouts.select(
        "csp_id", F.lit("payout"), payout_event, payout_event
    )
    return scorecard_events.union(payout_events).toDF(
        "csp_id", "page", "on_optical", "on_service"
    )


def view_events(page_opens: DataFrame, names: DataFrame, *extra_cols: str) -> DataFrame:
    """Label page opens using `event_names`, keeping `extra_cols`. Unknown viewers are dropped."""
    event_name = scores.graded_metric(
        F.col("shown_track"), F.col("on_optical"), F.col("on_service")
    )
    identified_opens = drop_null_rows(
        enrich_page_opens(page_opens, *extra_cols), "csp_id"
    )
    return skew_safe_join(identified_opens, names, "csp_id", "page").select(
        "open_id", "ts", "csp_id", event_name.alias("event_name"), *extra_cols
    )


def campaign_mismatch(page_opens: DataFrame, records: DataFrame) -> DataFrame:
    """Find providers that opened the site of a track they are not graded on, excluding previews."""
    opens_per_site = (
        enrich_page_opens(page_opens)
        .filter(is_scorecard() & (F.col("decided_by") != "parameter"))
        .groupBy("csp_id", "shown_track")
        .agg(
            F.count("*").alias("opens"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    expected_tracks = records.select(
        "csp_id", scores.graded_track(F.col("track")).alias("due_track")
    )

    def when_mismatched(column: str) -> Column:
        return F.when(F.col("shown_track") != F.col("due_track"), F.col(column))

    return (
        opens_per_site.join(expected_tracks, "csp_id")
        .groupBy("csp_id", "due_track")
        .agg(
            F.sum("opens").alias("opens"),
            F.sum(when_mismatched("opens")).alias("wrong_opens"),
            F.min(when_mismatched("first")).alias("first_wrong"),
            F.max(when_mismatched("last")).alias("last_wrong"),
        )
        .filter(F.col("wrong_opens") > 0)
    )


def campaign_funnel(
    settlements: DataFrame, page_opens: DataFrame, cycle: Cycle
) -> DataFrame:
    """Count providers per track at each stage: graded, enrolled, viewed, paid and payout viewed."""
    day = F.col("ts").cast("date")
    view_date = F.when(is_scorecard() & (day <= cycle.end), day)
    activity = (
        enrich_page_opens(page_opens.filter(F.col("ts") >= cycle.start))
        .groupBy("csp_id")
        .agg(
            F.max(view_date).alias("last_look"),
            F.bool_or(~is_scorecard() & (day > cycle.end)).alias("saw_payout"),
        )
    )
    viewed = F.coalesce(F.col("last_look") >= F.col("opt_in_date"), F.lit(False))
    paid = F.col("paid")
    return (
        with_empty_groups(settlements.join(activity, "csp_id", "left"), "track", TRACKS)
        .groupBy("track")
        .agg(
            F.count("csp_id").alias("graded"),
            F.count_if("enrolled").alias("enrolled"),
            F.count_if(viewed).alias("viewed"),
            F.count_if(viewed & paid).alias("paid"),
            F.count_if(viewed & paid & F.col("saw_payout")).alias("celebrated"),
            F.count_if(~viewed & paid).alias("paid_unseen"),
        )
    )


def campaign_reach(page_opens: DataFrame) -> DataFrame:
    """Estimate the distinct providers reached per cycle by each campaign, by either and by both."""
    opens = drop_null_rows(
        enrich_page_opens(page_opens).filter(is_scorecard()), "ts", "csp_id"
    )

    def build_sketch(track: str) -> Column:
        viewer_id = F.when(F.col("shown_track") == track, F.col("csp_id"))
        return F.theta_sketch_agg(viewer_id, REACH_SKETCH_BITS)

    sketches = opens.groupBy(
        dates.cycle_end(F.col("ts").cast("date")).alias("cycle_end")
    ).agg(
        F.count("*").alias("opens"),
        build_sketch("A").alias("a"),
        build_sketch("B").alias("b"),
    )
    return sketches.select(
        "cycle_end",
        "opens",
        F.theta_sketch_estimate("a").alias("reach_a"),
        F.theta_sketch_estimate("b").alias("reach_b"),
        F.theta_sketch_estimate(F.theta_union("a", "b", REACH_SKETCH_BITS)).alias(
            "reach_any"
        ),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("reach_both"),
    )


def cycle_calendar(page_opens: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the billing cycle header fields for each business date that received a page open."""
    received_date = dates.business_time(F.col("received_utc"), rules).cast("date")
    day = F.col("business_date")
    start, end = dates.billing_cycle(day)

    def is_in_window(track: str) -> Column:
        return scores.grading_window(F.lit(track), dates.days_left(day), rules)[1]

    return (
        page_opens.groupBy(received_date.alias("business_date"))
        .agg(F.count_distinct("open_id").alias("opens"))
        .withColumns(
            {
                "cycle_start": start,
                "cycle_end": end,
                "days_left": dates.days_left(day),
                "in_window_a": is_in_window("A"),
                "in_window_b": is_in_window("B"),
                "cycle_label": cycle_label(start, end),
            }
        )
    )
