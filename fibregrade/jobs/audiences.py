"""Publish campaign recipients, and the additions and removals to send once monthly tracks lock."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.ids import normalize_id, valid_id
from fibregrade.functions.scores import graded_metric
from fibregrade.operators.filters import filter_date_range
from fibregrade.operators.settlement import get_earliest_opt_ins
from fibregrade.operators.trends import track_history
from fibregrade.operators.viewers import ID_PARAMETERS
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.scratch import cached

RECIPIENTS = "recipients"
CHANGES = "changes"
UNREACHABLE = "unreachable"


def _get_campaign_memberships(
    snapshots: DataFrame, as_of: date, rules: Rules
) -> DataFrame:
    """Return each lowercased id's campaign last month (`before`) and this month (`now`).

    The campaign is null for a month with no snapshot.
    """
    this_month = as_of.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    month_end = (this_month + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    tracks = track_history(
        filter_date_range(snapshots, "snapshot_date", last_month, month_end), rules
    )
    campaign_names = F.lit(rules.optical_campaign), F.lit(rules.sla_campaign)
    campaign = graded_metric(F.col("track"), *campaign_names)
    # If an id has several case variants in a month, use the one that sorts last.
    campaign_aggs = [
        F.max_by(
            campaign, F.when(F.col("month_start") == month, F.col("spelling"))
        ).alias(name)
        for name, month in [("before", last_month), ("now", this_month)]
    ]
    raw_id_tracks = tracks.withColumnRenamed("csp_id", "spelling")
    return raw_id_tracks.groupBy(normalize_id(F.col("spelling")).alias("csp_id")).agg(
        *campaign_aggs
    )


def _get_membership_changes(
    members: DataFrame, enrollments: DataFrame, as_of: date, rules: Rules
) -> DataFrame:
    campaign = F.col("campaign")
    was_member = campaign.eqNullSafe(F.col("before"))
    is_member = campaign.eqNullSafe(F.col("now"))
    link = F.concat(
        F.lit(rules.site_url), campaign, F.lit(f"/?{ID_PARAMETERS[0]}="), "csp_id"
    )
    return (
        members.join(get_earliest_opt_ins(enrollments), "csp_id", "left")
        .withColumn("campaign", F.explode(F.array_distinct(F.array("before", "now"))))
        .filter(campaign.isNotNull())
        .select(
            campaign,
            "csp_id",
            F.when(~is_member, "remove")
            .when(was_member, "keep")
            .otherwise("add")
            .alias("change_kind"),
            F.when(is_member, link).alias("link"),
            F.coalesce(F.col("opt_in_date") <= as_of, F.lit(False)).alias("enrolled"),
        )
    )


def publish_audiences(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite the recipient lists and month-over-month changes for the month of `as_of`.

    Every provider is a recipient, enrolled or not, unless its id fails the pages' format check.
    """
    has_valid_id = valid_id(F.col("csp_id"))
    members = _get_campaign_memberships(tables["snapshots"], as_of, rules)
    with output.publish() as draft, cached(members):
        changes = _get_membership_changes(
            members.filter(has_valid_id), tables["enrollments"], as_of, rules
        )
        draft.replace(CHANGES, changes, partitionBy="campaign")
        recipients = draft.read(CHANGES).filter(F.col("change_kind") != "remove")
        draft.replace(
            RECIPIENTS, recipients.drop("change_kind"), partitionBy="campaign"
        )
        draft.replace(UNREACHABLE, members.filter(~has_valid_id))
