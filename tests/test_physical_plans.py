"""Tests for physical plan properties that affect scalability: scans, joins and shuffles."""

from __future__ import annotations

import re
from functools import partial

import pytest

from fibregrade.operators import device_lists
from fibregrade.plans import (
    audits,
    fleet,
    history,
    reports,
    scorecards,
    service,
    settlement,
    views,
)
from fibregrade.sources.scratch import IterationCheckpointer
from tests.support import day, physical_plan, collect_sorted, settings

LAZY_PLANS = [
    audits.feed_freshness,
    audits.ping_telemetry_reconciliation,
    fleet.area_faults,
    fleet.device_silences,
    fleet.weak_spells,
    history.opt_in_change,
    history.sla_trend,
    history.standing_changes,
    service.complaint_signal,
    service.repeat_complaints,
    service.ticket_backlog,
    settlement.gate_sensitivity,
    settlement.grade_restatements,
    views.campaign_funnel,
    views.lookup_providers,
]


@pytest.fixture
def plan_of(spark, sources):
    """Yield a function that returns the physical plan as if tables were too large to broadcast."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_table_conf):
        yield lambda plan: physical_plan(plan(spark, sources["sample"]))


@pytest.fixture
def all_stages_of(plan_of, monkeypatch):
    """Like `plan_of`, but also include the plans of intermediate checkpointed DataFrames."""
    checkpoint_plans = []
    original_store = IterationCheckpointer.store

    def store_spy(checkpointer, df):
        checkpoint_plans.append(physical_plan(df))
        return original_store(checkpointer, df)

    def explain_all_stages(plan) -> str:
        checkpoint_plans.clear()
        return "".join([plan_of(plan), *checkpoint_plans])

    monkeypatch.setattr(IterationCheckpointer, "store", store_spy)
    return explain_all_stages


def get_scan_details(plan: str, table: str) -> str:
    (scan,) = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return scan[scan.index("PushedFilters") :]


@pytest.mark.parametrize("plan", LAZY_PLANS)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(plan_of, plan):
    assert not re.findall(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan_of(plan)
    )


def test_provider_inputs_scans_each_source_once_with_filter_pushdown(plan_of):
    plan = plan_of(reports.provider_inputs)
    assert "EqualTo(is_active,true)" in get_scan_details(plan, "snapshots")
    assert "GreaterThanOrEqual(signal_date,2024-01-15)" in get_scan_details(
        plan, "telemetry"
    )
    assert "EqualTo(primary_class,SERVICE_ISSUE)" in get_scan_details(
        plan, "complaints"
    )
    assert "resolved_at" not in get_scan_details(plan, "complaints")


def test_grading_pushes_down_date_filters(plan_of):
    plan = plan_of(settlement.cycle_grade)
    assert "GreaterThanOrEqual(signal_date,2024-01-11)" in get_scan_details(
        plan, "telemetry"
    )
    assert "GreaterThanOrEqual(opened_at,2024-01-01T00:00)" in get_scan_details(
        plan, "complaints"
    )


def test_gate_sensitivity_computes_both_grades_in_one_scan(plan_of):
    plan = plan_of(settlement.gate_sensitivity)
    assert "GreaterThanOrEqual(signal_date,2023-12-16)" in get_scan_details(
        plan, "telemetry"
    )
    assert get_scan_details(plan, "snapshots") and get_scan_details(plan, "complaints")


def test_refresh_prunes_and_aggregates_pings_before_shuffle(plan_of):
    plan = plan_of(scorecards.next_actions)
    scan = get_scan_details(plan, "device_pings")
    assert (
        "GreaterThanOrEqual(date_ist,2024-01-15)" in scan
        and "IsNotNull(optical_avg)" in scan
    )
    assert "loaded_at" not in scan and "hour_ist" not in scan

    first_stage = plan[: plan.index("/device_pings.parquet")].rpartition("Exchange")[2]
    assert re.match(r" hashpartitioning\(partner_id\S+ device_id", first_stage)
    assert re.search(
        r"(?s)partial_sum.*BroadcastHashJoin \[partner_id.*LeftSemi", first_stage
    )
    assert not re.findall("Python|Cartesian|NestedLoop|SinglePartition", plan)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(?:coalesce\()?(\w+)", plan)
    assert broadcast_keys == ["partner_id", "partner_id"]


def test_weak_devices_match_when_cohort_exceeds_broadcast_limit(
    spark, sources, plan_of, monkeypatch
):
    expected = collect_sorted(reports.weak_devices(spark, sources["sample"]))
    monkeypatch.setattr(device_lists, "BROADCAST_LINK_BYTES", 1)
    assert "Broadcast" not in plan_of(reports.weak_devices)
    assert collect_sorted(reports.weak_devices(spark, sources["sample"])) == expected


def test_refresh_scans_snapshots_once_and_limits_shuffles(all_stages_of):
    for plan, max_shuffles in [
        (reports.weak_devices, 9),
        (scorecards.next_actions, 26),
    ]:
        all_stages = all_stages_of(plan)
        assert all_stages.count("/snapshots.parquet") == 1
        assert all_stages.count("Exchange hashpartitioning") <= max_shuffles


def test_event_names_scans_each_source_once_for_both_pages(all_stages_of):
    plan = all_stages_of(partial(views.event_names, as_of=day("2024-01-30")))
    assert "GreaterThanOrEqual(signal_date,2024-01-11)" in get_scan_details(
        plan, "telemetry"
    )
    assert get_scan_details(plan, "snapshots") and get_scan_details(plan, "complaints")


def test_each_address_is_parsed_once(plan_of):
    for plan in (reports.weak_devices, reports.overdue_tickets, fleet.area_faults):
        assert plan_of(plan).count("parseJson") == 1
