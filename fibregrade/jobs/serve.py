"""Build the response for each scorecard page view from the published documents and live replies.

Serving never reads the refresh sources, so its cost is independent of ping volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import scores
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.live import prefer_live
from fibregrade.operators.records import entries_to_records
from fibregrade.operators.scorecards import (
    ACTION_COLUMNS,
    SITE_TRACKS,
    score_for_track,
    explode_actions,
)
from fibregrade.operators.viewers import is_scorecard, session_viewers
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.snapshots import read_snapshot

_RESPONSE_COLUMNS = (
    "item_no",
    "csp_id",
    "shown_track",
    "origin",
    "score",
    "band",
    "gap",
    *ACTION_COLUMNS,
)


def _build_responses(records_df: DataFrame, rules: Rules) -> DataFrame:
    """Precompute each provider's response for both sites, for reuse across its page views."""
    score = score_for_track(F.col("shown_track"))
    score_cols = {
        "score": score,
        "band": scores.score_band(score, rules),
        "gap": scores.gap_to_target(score, rules),
    }
    per_track_df = records_df.withColumn(
        "shown_track", F.explode(F.lit(list(SITE_TRACKS)))
    )
    return explode_actions(per_track_df.withColumns(score_cols)).select(
        *_RESPONSE_COLUMNS
    )


def serve(
    locations: Sequence[str],
    page_views_df: DataFrame,
    live_replies_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per scorecard view and action item, using the first readable snapshot location.

    `origin` is `live` or `stored` for a view with a matching record. Otherwise it is `no_id` or
    `not_ready`, and all metrics are null. If no location is readable, live replies are still served.
    """
    _, entries_df = read_snapshot(page_views_df.sparkSession, locations)
    responses_df = _build_responses(
        prefer_live(live_replies_df, entries_to_records(entries_df), lists=True), rules
    )
    scorecard_views_df = session_viewers(page_views_df, "page", "shown_track").filter(
        is_scorecard()
    )
    fallback_origin = F.when(F.col("csp_id").isNull(), "no_id").otherwise("not_ready")
    return (
        skew_safe_join(
            scorecard_views_df, responses_df, "csp_id", "shown_track", how="left"
        )
        .withColumns(
            {
                "item_no": F.zeroifnull("item_no"),
                "origin": F.coalesce("origin", fallback_origin),
            }
        )
        .select("open_id", *_RESPONSE_COLUMNS)
    )
