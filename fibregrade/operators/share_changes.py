"""Decompose the cycle-over-cycle change in a provider's share of in-range pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.scores import safe_percent
from fibregrade.operators import signal
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.device_lists import partner_links
from fibregrade.operators.filters import filter_date_range
from fibregrade.rules import DEFAULT_RULES, Cycle, Rules


def explain_share_change(
    accounts: DataFrame, pings: DataFrame, cycle: Cycle, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return five shares per provider that break down the change since the previous cycle by cause.

    The step from `before_pct` to `stayed_before_pct` is due to device churn. The step to
    `same_mix_pct` is real improvement or degradation, with retained devices at their old weights.
    The step to `stayed_after_pct` is due to changes in ping volume, and the last to new devices.
    """
    is_current_cycle = F.col("date_ist") >= cycle.start
    is_in_range = ~signal.is_weak(F.col("optical_avg"), rules)
    count_conditions = {
        "before_n": ~is_current_cycle,
        "before_good": ~is_current_cycle & is_in_range,
        "after_n": is_current_cycle,
        "after_good": is_current_cycle & is_in_range,
    }
    partner_device_counts = (
        filter_date_range(
            signal.filter_complete_readings(pings),
            "date_ist",
            cycle.previous.start,
            cycle.end,
        )
        .groupBy("partner_id", "device_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    device_counts = (
        skew_safe_join(partner_device_counts, partner_links(accounts), "partner_id")
        .groupBy("csp_id", "device_id")
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
    )

    before_n, before_good, after_n, after_good = map(F.col, count_conditions)
    is_retained = (before_n > 0) & (after_n > 0)
    all_devices = F.lit(True)

    def compute_share(good: Column, total: Column, condition: Column) -> Column:
        return safe_percent(
            F.sum(F.when(condition, good)), F.sum(F.when(condition, total))
        )

    return device_counts.groupBy("csp_id").agg(
        F.count_if(is_retained).alias("stayed_n"),
        F.count_if(after_n == 0).alias("left_n"),
        F.count_if(before_n == 0).alias("joined_n"),
        compute_share(before_good, before_n, all_devices).alias("before_pct"),
        compute_share(before_good, before_n, is_retained).alias("stayed_before_pct"),
        compute_share(
            F.try_divide(before_n * after_good, after_n), before_n, is_retained
        ).alias("same_mix_pct"),
        compute_share(after_good, after_n, is_retained).alias("stayed_after_pct"),
        compute_share(after_good, after_n, all_devices).alias("after_pct"),
    )
