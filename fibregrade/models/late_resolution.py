"""Predict, when a service complaint is opened, the probability that it is not resolved on time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import HOURS_PER_DAY
from fibregrade.models.logistic import LogisticModel
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.versions import get_latest_service_complaints
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.scratch import cached

HISTORY_TABLE = "provider_history"

# Pseudo-count that smooths each provider's history towards the global late rate.
PRIOR_COMPLAINTS = 10

_HOURS_PER_BLOCK = 2


def labelled_complaints(
    complaints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated service complaints that have an `opened_at`, labelled with `was_late`.

    Complaints that are still open count as late.
    """
    columns = ["csp_id", "opened_at", "resolved_within_tat"]
    latest_complaints = drop_null_rows(
        get_latest_service_complaints(complaints, columns, rules), "opened_at"
    )
    was_late = ~F.coalesce("resolved_within_tat", F.lit(False))
    return latest_complaints.select(
        "complaint_id", "csp_id", "opened_at", was_late.alias("was_late")
    )


def _features(held_out_late: Column, held_out_on_time: Column) -> dict[str, Column]:
    """Build features for the provider's late log-odds relative to average, time of day and weekday.

    The provider encoding is leave-one-out: each training complaint is excluded from its provider's
    history to avoid target leakage.
    """
    odds = (F.col("late") - held_out_late) / (F.col("on_time") - held_out_on_time)
    hour = F.hour("opened_at")
    weekday = F.weekday("opened_at")
    hour_buckets = range(0, HOURS_PER_DAY, _HOURS_PER_BLOCK)
    return {
        "provider_log_odds": F.zeroifnull(F.log(odds / F.col("usual_odds"))),
        **{
            f"hour_{start}": hour.between(start, start + _HOURS_PER_BLOCK - 1)
            for start in hour_buckets
        },
        **{f"weekday_{day}": weekday == day for day in range(7)},
    }


def train(examples: DataFrame, model_folder: OutputFolder) -> None:
    """Train on `labelled_complaints`, and publish the model with the provider history table."""
    late = F.col("was_late").cast("int")
    on_time = (~F.col("was_late")).cast("int")
    with cached(examples), model_folder.publish() as draft:
        total_count, late_count = examples.agg(
            F.count("*"), F.count_if("was_late")
        ).first()
        late_rate = (late_count + 1) / (total_count + 2)
        history = examples.groupBy("csp_id").agg(
            (F.sum(late) + PRIOR_COMPLAINTS * late_rate).alias("late"),
            (F.sum(on_time) + PRIOR_COMPLAINTS * (1 - late_rate)).alias("on_time"),
            F.lit(late_rate / (1 - late_rate)).alias("usual_odds"),
        )
        draft.replace(HISTORY_TABLE, history)

        features = _features(late, on_time)
        training_df = skew_safe_join(
            examples, draft.read(HISTORY_TABLE), "csp_id", how="left"
        )
        LogisticModel.fit(
            training_df.withColumns(features), "was_late", list(features)
        ).save(draft)


def score(complaints: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Add `p_late` to rows with `csp_id` and `opened_at`. An unseen provider counts as average."""
    release = model_folder.current()
    return (
        skew_safe_join(complaints, release.read(HISTORY_TABLE), "csp_id", how="left")
        .withColumns(_features(F.lit(0), F.lit(0)))
        .select(
            *complaints.columns,
            LogisticModel.load(release).probability().alias("p_late"),
        )
    )
