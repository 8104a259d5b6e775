"""Tests for the three reports and derived records, using synthetic rows and hand-computed results."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from fibregrade.functions.records import SPARSE_JSON_OPTIONS, sparse_record
from fibregrade.jobs.refresh import build_snapshot
from fibregrade.operators import records, scorecards, ticket_lists
from fibregrade.plans import reports
from fibregrade.sources.warehouse import Warehouse
from tests.support import TODAY, at, day, collect_sorted, write_sources

HOME_ADDRESS = (
    '{"address":"House 1, Alpha Nagar, Lane 2","city":"Town","pincode":100001}'
)


def snapshot(csp_id, rate, date_str="2024-01-01", **columns):
    return {
        "csp_id": csp_id,
        "snapshot_date": day(date_str),
        "optical_ok_rate": rate,
        **columns,
    }


def rollup(date_str, ok_count, total_count, csp_id="p00001"):
    counts = {"optical_numerator": ok_count, "optical_denominator": total_count}
    return {"csp_id": csp_id, "signal_date": day(date_str), **counts}


def ping(device_id, level, date_str="2024-01-30"):
    return {
        "partner_id": 1,
        "device_id": device_id,
        "date_ist": day(date_str),
        "optical_avg": level,
    }


def ticket(opened_at, **columns):
    return {"csp_id": "p00001", "opened_at": opened_at and at(opened_at), **columns}


def track_a_sources(pings, **tables):
    return {
        "snapshots": [snapshot("p00001", 50.0)],
        "accounts": [{"csp_id": "p00001", "partner_id": 1}],
        "device_pings": pings,
        "active_customers": [{"device_id": row["device_id"]} for row in pings],
        **tables,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(spark, write_sources(tmp_path, **tables))


@pytest.fixture
def build(run):
    return partial(
        run, lambda spark, path: build_snapshot(Warehouse(spark, path), TODAY)
    )


def test_track_uses_first_snapshot_of_month_even_if_rate_is_null(run):
    snapshots = [
        snapshot("almost", 74.996),
        snapshot("almost", 99.0, "2024-01-02"),
        snapshot("nullfirst", None),
        snapshot("nullfirst", 90.0, "2024-01-02"),
        snapshot("december", 50.0, "2023-12-31"),
        snapshot("resynced", 10.0),
        snapshot("resynced", 75.0, synced_at=at("2024-01-05")),
        snapshot("withdrawn", 50.0, is_active=None),
        snapshot(None, 50.0),
    ]
    result = run(reports.provider_inputs, snapshots=snapshots)
    assert collect_sorted(
        result, "csp_id", "op_month_start", "track", "all_pings", "sla_tot"
    ) == [
        ("almost", 75.0, "A", None, None),
        ("december", None, "U", None, None),
        ("nullfirst", None, "U", None, None),
        ("resynced", 75.0, "B", None, None),
        (None, None, "U", None, None),
    ]


def test_counts_use_open_ended_window_and_half_open_lookback(run):
    lookback = {"lookback_start": day("2024-01-10"), "lookback_end": day("2024-01-20")}
    result = run(
        reports.provider_inputs,
        snapshots=[snapshot("p00001", 50.0, **lookback)],
        telemetry=[
            rollup("2024-01-14", 50, 50),
            rollup("2024-01-15", 1, 1),
            rollup("2024-01-31", 0, 9),
        ],
        complaints=[
            ticket("2024-01-09 23:59:59", resolved_within_tat=True),
            ticket("2024-01-10", resolved_within_tat=True),
            ticket("2024-01-15", resolved_within_tat=False),
            ticket("2024-01-19 23:59:59"),
            ticket("2024-01-20", resolved_within_tat=True),
            ticket("2024-01-15", primary_class="BILLING"),
        ],
    )
    assert collect_sorted(result, "ok_pings", "all_pings", "sla_ok", "sla_tot") == [
        (1, 10, 1, 3)
    ]


def test_business_date_determines_month_and_window(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        snapshots=[snapshot("p00001", 50.0), snapshot("p00001", 90.0, "2024-02-01")],
        telemetry=[rollup("2024-01-16", 1, 1), rollup("2024-01-17", 2, 2)],
    )
    result = reports.provider_inputs(spark, source_dir, as_of=day("2024-02-01"))
    assert collect_sorted(result, "track", "all_pings") == [("B", 2)]


def test_weak_device_count_uses_raw_levels_and_list_uses_rounded_levels(run):
    pings = [ping("da", -27.0), ping("db", -25.5), ping("dc", -25.3), ping("dd", -25.0)]
    assert collect_sorted(run(reports.weak_devices, **track_a_sources(pings))) == [
        ("p00001", 1, 3, "da", -27, ""),
        ("p00001", 2, 3, "db", -26, ""),
    ]


def test_weak_devices_excludes_inactive_and_churned_devices(run):
    pings = [
        ping("live", -30.0, "2024-01-27"),
        ping("dead", -40.0, "2024-01-26"),
        ping("dead", None),
        ping("churned", -40.0),
    ]
    customers = [{"device_id": device} for device in ("live", "live", "dead")]
    result = run(
        reports.weak_devices, **track_a_sources(pings, active_customers=customers)
    )
    assert collect_sorted(result, "device_id", "weak_n", "dbm") == [("live", 1, -30)]


def test_latest_address_skips_null_but_not_malformed_values(run):
    addresses = [
        {"device_id": device, "address": address, "added_time": at(added_time)}
        for device, address, added_time in [
            ("da", HOME_ADDRESS, "2023-01-01"),
            ("da", None, "2023-02-01"),
            ("db", HOME_ADDRESS, "2023-01-01"),
            ("db", "{bad", "2023-02-01"),
        ]
    ]
    tables = track_a_sources(
        [ping("da", -30.0), ping("db", -30.0)], device_addresses=addresses
    )
    result = run(reports.weak_devices, **tables)
    assert collect_sorted(result, "device_id", "area") == [
        ("da", "Alpha Nagar · 100001"),
        ("db", ""),
    ]


def test_same_day_tickets_are_ordered_by_id_not_time(run):
    complaints = [
        ticket("2024-01-25 01:00", complaint_id=9),
        ticket("2024-01-25 23:00", complaint_id=2, connection_id=1),
        ticket("2024-01-23", complaint_id=4, connection_id=2),
        ticket(None, complaint_id=1),
    ]
    connections = [
        {"connection_id": 1, "service_address": HOME_ADDRESS},
        {"connection_id": 2, "service_address": HOME_ADDRESS, "is_active": False},
    ]
    tables = {"snapshots": [snapshot("p00001", 90.0)], "complaints": complaints}
    assert collect_sorted(
        run(reports.overdue_tickets, **tables, connections=connections)
    ) == [
        ("p00001", 1, 4, 4, 7, ""),
        ("p00001", 2, 4, 2, 5, "Alpha Nagar · Town"),
        ("p00001", 3, 4, 9, 5, ""),
    ]


def test_overdue_tickets_counts_many_to_many_matches_without_join_explosion(run):
    result = run(
        reports.overdue_tickets,
        snapshots=[snapshot("p00001", 90.0)],
        complaints=[ticket("2024-01-25", connection_id=1)] * 40_000,
        connections=[{"connection_id": 1, "service_address": HOME_ADDRESS}] * 40_000,
    )
    assert collect_sorted(result, "complaint_id", "open_n") == [(0, 1_600_000_000)] * 3


def test_record_keeps_zeros_but_omits_counts_with_zero_denominator(build):
    result = build(
        snapshots=[snapshot("p00001", 0.0)], telemetry=[rollup("2024-01-20", 3, 0)]
    )
    assert collect_sorted(
        result.select(F.to_json(sparse_record(), SPARSE_JSON_OPTIONS))
    ) == [('{"tr":"A","cn":0,"op0":0.0}',)]


def test_ids_differing_by_case_produce_one_record_but_two_track_counts(build):
    tables = track_a_sources(
        [ping("da", -30.0)],
        snapshots=[
            snapshot("P00001", 50.0),
            snapshot("p00001", 90.0),
            snapshot("", 50.0),
        ],
        accounts=[{"csp_id": "P00001", "partner_id": 1}],
    )
    result = build(**tables).cache()
    assert collect_sorted(
        records.flatten_lists(result), "csp_id", "track", "worst"
    ) == [("p00001", "B", "da:-30:")]
    assert collect_sorted(records.summarize_refresh(result)) == [(1, 1, 1, 0, 1, 0)]

    default_df, forced_df = (
        scorecards.build_next_actions(result, TODAY, track) for track in (None, "A")
    )
    assert collect_sorted(default_df, "action_code", "item_no", "total_n") == [
        ("keep_sla", 0, 0)
    ]
    assert collect_sorted(forced_df, "action_code", "item_no", "device_id") == [
        ("fix_devices", 1, "da")
    ]


def test_force_track_overrides_scorecard_metric(build):
    result = build(
        snapshots=[snapshot("p00001", None)], telemetry=[rollup("2024-01-20", 9, 10)]
    )
    columns = ("shown_track", "unclassified", "band", "window_days")
    assert collect_sorted(scorecards.scorecard(result, TODAY), *columns) == [
        ("B", True, "idle", 15)
    ]
    assert collect_sorted(scorecards.scorecard(result, TODAY, "A"), *columns) == [
        ("A", True, "green", 5)
    ]
    with pytest.raises(ValueError, match="force_track"):
        scorecards.scorecard(result, TODAY, "U")


def test_generated_at_uses_business_timezone_during_session_dst_gap(build):
    meta_df = records.snapshot_meta(build(), at("2024-03-09 21:00:59+00:00"))
    assert collect_sorted(meta_df, "generated_at", "csps") == [
        ("2024-03-10 02:30 IST", 0)
    ]


def test_ticket_joins_to_every_current_connection_row(table):
    connections = [
        {"connection_id": 1, "service_address": f'{{"city":"{city}"}}'}
        for city in "ABCDE"
    ]
    tickets_df = table("complaints", {"connection_id": 1}, {"connection_id": None})
    joined_df = ticket_lists.attach_connection(
        tickets_df, table("connections", *connections)
    )
    assert collect_sorted(joined_df, "complaint_id", "area") == [
        *((0, city) for city in "ABCDE"),
        (1, ""),
    ]
