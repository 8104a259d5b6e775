"""Estimate the effect of the bonus per provider stratum using difference-in-differences.

A provider's uplift is its pre/post opt-in score change minus the change for never-enrolled
providers in the same stratum over the same dates. This controls for network-wide trends and
regression to the mean. It assumes both groups would follow parallel trends without the bonus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.ids import normalize_typed_id
from fibregrade.functions.scores import assign_track
from fibregrade.operators import metrics, trends
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.filters import (
    current_rows,
    drop_blank_ids,
    drop_null_rows,
    filter_service_complaints,
)
from fibregrade.operators.settlement import get_earliest_opt_ins
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.scratch import materialize

COMPARISON_DAYS = 30
LARGE_PROVIDER_MIN_CONNECTIONS = 10

# The z-score for a 95% confidence interval, and the minimum sample size for it to be reliable.
_CONFIDENCE_Z_SCORE = 1.96
_MIN_PROVIDERS = 10

_STRATA = ("first_track", "size", "metric")


def get_provider_strata(
    snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Get each provider's track and size from its first snapshot (least affected by the bonus)."""
    earliest = F.max(
        F.struct(
            metrics.earliest_snapshot_key(),
            "optical_ok_rate",
            "active_connection_count",
        )
    )
    is_large = earliest["active_connection_count"] >= LARGE_PROVIDER_MIN_CONNECTIONS
    return drop_blank_ids(
        drop_null_rows(current_rows(snapshots), "snapshot_date")
        .groupBy(normalize_typed_id(F.col("csp_id")).alias("csp_id"))
        .agg(
            assign_track(earliest["optical_ok_rate"], rules).alias("first_track"),
            F.when(is_large, "large").otherwise("small").alias("size"),
        )
    )


def _daily_facts(
    telemetry: DataFrame, complaints: DataFrame, rules: Rules
) -> DataFrame:
    sla = filter_service_complaints(current_rows(complaints), rules).select(
        normalize_typed_id(F.col("csp_id")).alias("csp_id"),
        F.col("opened_at").cast("date").alias("day"),
        F.col("resolved_within_tat").cast("bigint").alias("good_n"),
        F.lit(1).alias("total_n"),
        F.lit("sla").alias("metric"),
    )
    return (
        union_by_name(
            trends.build_optical_facts(telemetry).withColumn(
                "metric", F.lit("optical")
            ),
            sla,
        )
        .groupBy("csp_id", "metric", "day")
        .agg(F.sum("good_n").alias("good_n"), F.sum("total_n").alias("total_n"))
    )


def bonus_uplift(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    enrollments: DataFrame,
    days: int = COMPARISON_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate mean uplift in points per stratum and metric, flagging significant positive effects.

    The standard error accounts for variance in both the control and enrolled groups.
    """
    strata = get_provider_strata(snapshots, rules)
    facts = materialize(
        _daily_facts(telemetry, complaints, rules).join(strata, "csp_id")
    )
    control_counts = (
        facts.join(get_earliest_opt_ins(enrollments), "csp_id", "left_anti")
        .groupBy(*_STRATA)
        .agg(F.count_distinct("csp_id").alias("controls"))
    )

    enrolled_change = F.col("after_pct") - F.col("before_pct")
    control_change = F.col("control_after_pct") - F.col("control_before_pct")
    provider_uplift = enrolled_change - control_change
    uplift_stats = (
        trends.compare_pre_post_opt_in(facts, enrollments, days, _STRATA)
        .filter(provider_uplift.isNotNull())
        .groupBy(*_STRATA)
        .agg(
            F.count("*").alias("providers"),
            F.avg(enrolled_change).alias("enrolled_change"),
            F.avg(control_change).alias("control_change"),
            F.avg(provider_uplift).alias("uplift"),
            F.stddev_samp(provider_uplift).alias("deviation"),
        )
    )

    provider_count = F.col("providers")
    uplift = F.col("uplift")
    std_error = F.col("deviation") * F.sqrt(1 / provider_count + 1 / F.col("controls"))
    ci_low = uplift - _CONFIDENCE_Z_SCORE * std_error
    ci_high = uplift + _CONFIDENCE_Z_SCORE * std_error
    return uplift_stats.join(control_counts, list(_STRATA)).select(
        *_STRATA,
        "providers",
        "controls",
        "enrolled_change",
        "control_change",
        "uplift",
        ci_low.alias("uplift_low"),
        ci_high.alias("uplift_high"),
        ((provider_count >= _MIN_PROVIDERS) & (ci_low > 0)).alias("worth_inviting"),
    )
