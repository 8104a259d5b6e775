"""Device repair lists for providers on the optical track."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fibregrade.functions.scores import round_metric, safe_percent
from fibregrade.operators import signal
from fibregrade.operators.areas import attach_device_address
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import (
    current_rows,
    drop_null_rows,
    filter_trailing_days,
)
from fibregrade.operators.groups import top_k_per_group, top_k_with_total
from fibregrade.operators.metrics import get_month_baseline, get_track_cohort
from fibregrade.operators.ordered import OrderedGroups
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.scratch import materialize

WEAKEST_FIRST = ("mean_dbm", "device_id")

# Broadcast threshold for a cohort's partner links. The size estimate includes a per-row overhead.
BROADCAST_LINK_BYTES = 128 << 20
_LINK_OVERHEAD = 48


def partner_links(accounts: DataFrame) -> DataFrame:
    """Return the distinct current mappings from provider id to the ping feed's partner id."""
    links = drop_null_rows(current_rows(accounts), "csp_id", "partner_id")
    return links.select("csp_id", "partner_id").distinct()


def map_partner(cohort: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the partner links for the providers in `cohort`."""
    return partner_links(accounts.join(cohort, "csp_id", "left_semi"))


def aggregate_cohort_pings(
    baseline: DataFrame,
    accounts: DataFrame,
    ping_measures: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the window's signal per track A provider and device, across partner ids.

    Pings are stored in arrival order, so map-side aggregation saves little. If the cohort is small
    enough to broadcast, pings from all other partners are filtered out before the first shuffle.
    """
    observation = Observation()
    link_bytes = F.zeroifnull(F.sum(F.octet_length("csp_id") + _LINK_OVERHEAD)).alias(
        "bytes"
    )
    links = map_partner(get_track_cohort(baseline, "A", rules), accounts)
    links = materialize(links.observe(observation, link_bytes))
    if observation.get["bytes"] <= BROADCAST_LINK_BYTES:
        links = F.broadcast(links)
        ping_measures = ping_measures.join(links, "partner_id", "left_semi")
    cohort_signal = skew_safe_join(
        signal.aggregate_window_signal(ping_measures, as_of, rules), links, "partner_id"
    )
    # Few rows remain to aggregate. Partitioning by device saves a shuffle in the customer join.
    return signal.aggregate_signal(
        cohort_signal.repartition("device_id"), "csp_id", "device_id"
    )


def filter_eligible_devices(
    devices: DataFrame,
    active_customers: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep devices that are still reporting and belong to an active customer."""
    return signal.filter_active_customer_devices(
        signal.live_devices(devices, as_of, rules), active_customers
    )


def listed_weak_devices(devices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep devices whose rounded level, `dbm`, is out of range. A mean of -25.3 displays as -25."""
    rounded = devices.withColumn(
        "dbm", round_metric(F.col("mean_dbm"), 0).try_cast("int")
    )
    return rounded.filter(signal.is_weak(F.col("dbm"), rules))


def weakest_devices(devices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List each provider's weakest devices. `weak_n` counts all with a weak unrounded mean."""
    weak = devices.filter(signal.is_weak(F.col("mean_dbm"), rules)).select(
        "csp_id", *WEAKEST_FIRST, F.lit(1).alias("weak_n")
    )
    top_k = top_k_with_total(
        weak, ["csp_id"], WEAKEST_FIRST, rules.list_length, "weak_n"
    )
    return listed_weak_devices(top_k, rules).drop("mean_dbm")


def weak_devices(
    baseline: DataFrame,
    accounts: DataFrame,
    ping_measures: DataFrame,
    active_customers: DataFrame,
    device_addresses: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List each track A provider's weakest live devices of active customers, with their areas.

    `baseline` comes from `get_month_baseline` or `build_provider_status`. `ping_measures` is
    `signal.build_ping_measures` applied to the raw feed, or a daily rollup of those measures.
    """
    devices = aggregate_cohort_pings(baseline, accounts, ping_measures, as_of, rules)
    repair_list = weakest_devices(
        filter_eligible_devices(devices, active_customers, as_of, rules), rules
    )
    return attach_device_address(repair_list, device_addresses).select(
        "csp_id", "list_rank", "weak_n", "device_id", "dbm", "area"
    )


def stale_weak_devices(
    devices: DataFrame,
    active_customers: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return ineligible weak devices, flagging those that would otherwise be listed.

    `devices` is the output of `aggregate_cohort_pings`.
    """
    weak = devices.filter(signal.is_weak(F.col("mean_dbm"), rules))
    weak = materialize(weak.select("csp_id", "device_id", "mean_dbm", "last_date"))
    unfiltered_list = listed_weak_devices(
        top_k_per_group(weak, ["csp_id"], WEAKEST_FIRST, rules.list_length), rules
    ).select("csp_id", "device_id", "list_rank")

    is_churned = ~F.col("is_customer")
    is_silent = ~signal.is_live(as_of, rules)
    reason = F.concat_ws(
        "_and_", F.when(is_churned, "churned"), F.when(is_silent, "silent")
    )
    return (
        signal.flag_customers(weak, active_customers)
        .filter(is_churned | is_silent)
        .join(unfiltered_list, ["csp_id", "device_id"], "left")
        .select(
            *weak.columns,
            reason.alias("reason"),
            F.col("list_rank").isNotNull().alias("would_list"),
        )
    )


def repair_plan(devices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the fewest devices each provider must repair to reach the target in-range rate.

    Greedy selection by bad reading count is optimal because repairs are independent.
    """
    bad_readings = F.col("bad_readings")
    counts = devices.select(
        "csp_id",
        "device_id",
        "readings",
        (F.col("readings") - F.col("in_range")).alias("bad_readings"),
    )
    ordered = OrderedGroups.of(counts, ["csp_id"], [bad_readings.desc(), "device_id"])
    totals = ordered.rows.groupBy("csp_id").agg(
        F.sum("readings").alias("all_n"),
        F.sum(F.col("readings") - bad_readings).alias("good_n"),
    )
    steps = ordered.with_preceding(
        sums={"earlier_steps": F.lit(1), "repaired": bad_readings}
    ).rows
    in_range_before = F.col("good_n") + F.col("repaired")
    total_readings = F.col("all_n")
    return (
        skew_safe_join(steps, totals, "csp_id")
        .filter(100 * in_range_before < rules.target_pct * total_readings)
        .select(
            "csp_id",
            (F.col("earlier_steps") + 1).cast("int").alias("step_no"),
            "device_id",
            "bad_readings",
            safe_percent(in_range_before + bad_readings, total_readings).alias(
                "pct_after"
            ),
        )
    )


def weak_list_follow_up(
    snapshots: DataFrame,
    accounts: DataFrame,
    pings: DataFrame,
    active_customers: DataFrame,
    list_date: date,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the lists from pings loaded by `list_date` and report device status on `as_of`."""
    point_in_time_pings = pings.filter(
        F.col("loaded_at") < list_date + timedelta(days=1)
    )
    ping_measures = signal.build_ping_measures(point_in_time_pings, rules)
    baseline = get_month_baseline(snapshots, list_date)
    devices = aggregate_cohort_pings(
        baseline, accounts, ping_measures, list_date, rules
    )
    repair_list = weakest_devices(
        filter_eligible_devices(devices, active_customers, list_date, rules), rules
    )

    recent_signal = (
        filter_trailing_days(
            signal.filter_complete_readings(pings),
            "date_ist",
            rules.weak_liveness_days,
            as_of,
        )
        .groupBy("device_id")
        .agg(F.avg("optical_avg").alias("recent_dbm"))
    )
    still_weak = signal.is_weak(F.col("recent_dbm"), rules)
    outcome = (
        F.when(still_weak, "still_weak").when(~still_weak, "fixed").otherwise("silent")
    )
    return skew_safe_join(repair_list, recent_signal, "device_id", how="left").select(
        "csp_id",
        "list_rank",
        "device_id",
        "dbm",
        "recent_dbm",
        outcome.alias("outcome"),
    )
