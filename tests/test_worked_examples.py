"""Test plans against hand-calculated results on small synthetic edge-case datasets."""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from fibregrade.plans.catalog import discover_plans
from tests.support import assert_same_rows, at, day, collect_sorted, write_sources

P1 = "p00001"
P2 = "p00002"
P3 = "p00003"
P4 = "p00004"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    condition: str = "true"


def snapshot(csp_id, rate, snapshot_date="2024-01-01", **columns):
    lookback = {"lookback_start": day("2024-01-01"), "lookback_end": day("2024-01-31")}
    fields = {"snapshot_date": day(snapshot_date), "optical_ok_rate": rate, **lookback}
    return {"csp_id": csp_id, **fields, **columns}


def rollup(csp_id, signal_date, ok_count, total_count=100, **columns):
    counts = {"optical_numerator": ok_count, "optical_denominator": total_count}
    return {"csp_id": csp_id, "signal_date": day(signal_date), **counts, **columns}


def complaint(opened, resolved=None, on_time=None, csp_id=P1, **columns):
    timestamps = {
        "opened_at": opened and at(opened),
        "resolved_at": resolved and at(resolved),
    }
    return {"csp_id": csp_id, **timestamps, "resolved_within_tat": on_time, **columns}


def ping(device_id, measured_at, level, partner_id=1):
    time_fields = {"date_ist": at(measured_at).date(), "hour_ist": at(measured_at).hour}
    return {
        "partner_id": partner_id,
        "device_id": device_id,
        **time_fields,
        "optical_avg": level,
    }


def address(device_id, locality, added="2024-01-01", house=1):
    address_json = json.dumps({"address": f"House {house}, {locality}"})
    return {
        "device_id": device_id,
        "address": address_json,
        "added_time": added and at(added),
    }


def opened(url, time=None, **columns):
    return {"url": url, "ts": time and at(time), **columns}


def opt_in(csp_id, opt_in_date="2023-12-01"):
    return {"csp_id": csp_id, "opt_in_date": opt_in_date and day(opt_in_date)}


def customers(*device_ids):
    return [{"device_id": device_id} for device_id in device_ids]


def reply(csp_id, body, fetched_at="2024-01-30"):
    body_text = body if isinstance(body, str) else json.dumps(body)
    return {"csp_id": csp_id, "body": body_text, "fetched_at": at(fetched_at)}


EAST, WEST = "abcdef", "ghijklm"
ACCOUNT = [{"csp_id": P1, "partner_id": 1}]
TRACK_A_SNAPSHOTS = [snapshot(csp_id, 50.0) for csp_id in (P1, P2, P3, P4)]

EXAMPLES = {
    "resolve_viewers": Example(
        {
            "page_opens": [
                opened(
                    "/p00003?id=p00002&cspId=&cspid=P00001#p00004", injected_id="p00005"
                ),
                opened("/?cspId=bad#p00001"),
                opened("/p00003#x=1&cspId=p00002"),
                opened("https://p00009/site/P00003/", injected_id="p00005"),
                opened("/p00003/celebrate.html", injected_id="\ufeff p00005\t"),
                opened(None, injected_id="p00005\u0085"),
                opened("/?id=+p%300001&id=p00002"),
                opened("/?ID=p00001"),
            ]
        },
        "open_id page id_source csp_id",
        [
            (0, "scorecard", "query", P1),
            (1, "scorecard", "query", None),
            (2, "scorecard", "fragment", P2),
            (3, "scorecard", "path", P3),
            (4, "payout", "injected", "p00005"),
            (5, "scorecard", "injected", None),
            (6, "scorecard", "query", P1),
            (7, "scorecard", "none", None),
        ],
    ),
    "resolve_campaign": Example(
        {
            "page_opens": [
                opened("/service-sla/?track=A&track=B"),
                opened("https://Service_SLA.test/?track=a"),
                opened("/?next=service-sla#servicesla"),
                opened("https://sla.test/service"),
                opened(None),
            ]
        },
        "open_id shown_track decided_by",
        [
            (0, "A", "parameter"),
            (1, "B", "site"),
            (2, "A", "default"),
            (3, "B", "site"),
            (4, "A", "default"),
        ],
    ),
    "session_viewers": Example(
        {
            "page_opens": [
                opened("/", None, session_id=1),
                opened("/?id=p00001", "2024-01-01", session_id=1),
                opened("/celebrate.html?id=bad", "2024-01-01", session_id=1),
                opened("/?id=bad", "2024-01-02", session_id=1),
                opened("/", "2024-01-03", session_id=1),
                opened("/celebrate.html?id=p00002", "2024-01-04", session_id=1),
                opened("/?id=p00003", "2024-01-01"),
                opened("/", "2024-01-02"),
            ]
        },
        "open_id csp_id recalled",
        [
            (0, P2, True),
            (1, P1, False),
            (2, P1, True),
            (3, None, False),
            (4, None, False),
            (5, P2, False),
            (6, P3, False),
            (7, None, False),
        ],
    ),
    "path_redirects": Example(
        {
            "page_opens": [
                *map(
                    opened, ["https://a.test//Site/P00001/?x#y", "/p00001%20", "/abcd"]
                )
            ]
        },
        "open_id csp_id redirect_to",
        [(0, P1, "/Site/?cspId=p00001")],
    ),
    "lookup_providers": Example(
        {
            "snapshots": [snapshot("P00001", 75.0)],
            "page_opens": [
                *map(opened, ["/p00001", "/p00002", "/", "/celebrate.html?id=p00001"])
            ],
        },
        "open_id status track conns",
        [(0, "found", "B", 0), (1, "not_ready", None, None), (2, "no_id", None, None)],
    ),
    "prefer_live": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS[:3],
            "live_replies": [
                reply("P00001", {"all": None, "cn": "7"}),
                reply(P2, {"all": 5}),
                reply(P2, '{"all": 6'),
                reply(P3, {"ok": 1}),
                reply(P4, {"stot": 0, "tr": "B", "cn": 2}, "2024-01-30 10:00"),
                reply(P4, {"stot": 9}, "2024-01-30 09:59"),
            ],
        },
        "csp_id origin track conns sla_tot",
        [
            (P1, "live", None, None, None),
            (P2, "stored", "A", 0, None),
            (P3, "stored", "A", 0, None),
            (P4, "live", "B", 2, 0),
        ],
    ),
    "normalize_action_items": Example(
        {
            "live_replies": [
                reply(
                    P1,
                    {
                        "wn": 0,
                        "wk": [{"d": "da", "v": "-26.9"}, {"v": "low", "a": "X"}],
                    },
                ),
                reply(P1, {"tn": 7.9, "tk": '[{"a": null}]', "wk": "[{"}),
            ]
        },
        "kind item_no total_n device_id dbm age_days area",
        [
            ("device", 1, 2, "da", -26, None, ""),
            ("device", 2, 2, None, None, None, "X"),
            ("ticket", 1, 7, None, None, 0, ""),
        ],
    ),
    "campaign_funnel": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS,
            "telemetry": [rollup(csp_id, "2024-01-15", 80) for csp_id in (P1, P2, P3)],
            "enrollments": [
                opt_in(P1),
                opt_in(P2, "2024-01-15"),
                opt_in(P3, "2024-01-16"),
            ],
            "page_opens": [
                opened("/p00001", "2024-01-15 23:59"),
                opened("/celebrate.html#p00001", "2024-01-16"),
                opened("/p00002", "2024-01-14 23:59"),
            ],
        },
        "track graded enrolled viewed paid celebrated paid_unseen",
        [("A", 4, 2, 1, 1, 1, 1), ("B", 0, 0, 0, 0, 0, 0), ("U", 0, 0, 0, 0, 0, 0)],
    ),
    "campaign_mismatch": Example(
        {
            "snapshots": [snapshot(P1, None), snapshot(P2, 50.0)],
            "page_opens": [
                opened("/p00001", "2024-01-02"),
                *map(
                    opened,
                    ["/p00001", "/service-sla/p00001", "/p00001?track=A", "/p00002"],
                ),
            ],
        },
        "csp_id due_track opens wrong_opens first_wrong",
        [(P1, "B", 3, 2, at("2024-01-02"))],
    ),
    "campaign_audiences": Example(
        {
            "snapshots": [
                *(snapshot(csp_id, 74.9, "2023-12-31") for csp_id in (P1, P2, P3)),
                *(
                    snapshot(P1, 75.0),
                    snapshot("P00001", 1.0),
                    snapshot(P2, 1.0, "2024-01-31"),
                ),
                *(snapshot(P3, 1.0, "2024-02-01"), snapshot(" p00004", 1.0)),
            ],
            "enrollments": [opt_in(" P00001", "2024-01-30"), opt_in(P2, "2024-01-31")],
        },
        "campaign csp_id change_kind link enrolled",
        [
            ("optical-power", P1, "remove", None, True),
            (
                "service-sla",
                P1,
                "add",
                "https://app.example/service-sla/?cspId=p00001",
                True,
            ),
            (
                "optical-power",
                P2,
                "keep",
                "https://app.example/optical-power/?cspId=p00002",
                False,
            ),
            ("optical-power", P3, "remove", None, False),
        ],
    ),
    "provider_ranking": Example(
        {
            "snapshots": [*TRACK_A_SNAPSHOTS, snapshot("p00005", 50.0)],
            "telemetry": [
                rollup(csp_id, "2024-01-30", ok_count)
                for csp_id, ok_count in [(P1, 75), (P2, 75), (P3, 50), (P4, 25)]
            ],
        },
        "csp_id standing peers beats_pct peer_median",
        [
            (P1, 1, 4, 50, 62.5),
            (P2, 1, 4, 50, 62.5),
            (P3, 3, 4, 25, 62.5),
            (P4, 4, 4, 0, 62.5),
        ],
    ),
    "band_rollup": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS[:2],
            "telemetry": [
                rollup(P1, "2024-01-30", 80),
                rollup(P2, "2024-01-30", 0, 300),
            ],
        },
        "band providers optical_pct sla_pct",
        [("ALL", 2, 20.0, None), ("green", 1, 80.0, None), ("red", 1, 0.0, None)] * 2,
    ),
    "gate_sensitivity": Example(
        {
            "snapshots": [snapshot(P1, 50.0), snapshot(P2, 90.0)],
            "telemetry": [rollup(P1, "2024-01-11", 71), rollup(P1, "2024-01-10", 69)],
            "complaints": [
                complaint("2023-12-16", csp_id=P2),
                *[complaint("2024-01-01", on_time=n < 7, csp_id=P2) for n in range(10)],
            ],
            "enrollments": [opt_in(P1, "2023-12-18"), opt_in(P2)],
        },
        "grading target track winners total_amount",
        [
            ("last_days", 70, "A", 1, 9355),
            ("last_days", 71, "A", 1, 9355),
            ("whole_cycle", 70, "A", 1, 9355),
            ("last_days", 70, "B", 1, 10_000),
        ],
        "winners > 0",
    ),
    "grade_restatements": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS[:2],
            "telemetry": [
                rollup(P1, "2024-01-15", 80, synced_at=at("2024-01-15 23:59")),
                rollup(P1, "2024-01-15", 0, 1, synced_at=at("2024-01-16")),
                rollup(P2, "2024-01-15", 80),
            ],
            "enrollments": [opt_in(P1), opt_in(P2)],
        },
        "csp_id total_then total_now amount_then amount_now adjustment",
        [(P1, 100, 101, 10_000, 0, -10_000)],
    ),
    "scorecard_surprises": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS[:3],
            "telemetry": [
                rollup(csp_id, signal_date, ok_count)
                for csp_id, *ok_counts in [(P1, 81, 79), (P2, 70, 80), (P3, 80, 80)]
                for signal_date, ok_count in zip(
                    ["2024-01-10", "2024-01-11"], ok_counts
                )
            ],
            "enrollments": [opt_in(P1), opt_in(P2, "2024-01-15"), opt_in(P3)],
        },
        "csp_id shown_band surprise stake",
        [
            (P1, "green", "green_but_unpaid", 10_000),
            (P2, "amber", "paid_without_green", 323),
        ],
    ),
    "standing_changes": Example(
        {
            "snapshots": [
                snapshot(P1, 50.0, "2023-12-20", synced_at=at("2023-12-20 23:59")),
                snapshot(P1, 75.0),
            ],
            "telemetry": [rollup(P1, "2023-12-20", 75, synced_at=at("2023-12-22"))],
        },
        "as_of change_kind old_track track old_band band",
        [
            (day("2023-12-20"), "appeared", None, "A", None, "idle"),
            (day("2023-12-22"), "band_changed", "A", "A", "idle", "amber"),
            (day("2024-01-01"), "track_changed", "A", "B", "amber", "idle"),
        ],
    ),
    "address_history": Example(
        {
            "device_addresses": [
                address("da", "East"),
                address("da", "East", "2024-01-02", house=2),
                address("da", "North", "2024-01-03"),
                address("da", "West", "2024-01-03"),
                address("da", "East", "2024-01-04"),
                address("da", "South", None),
                address(None, "South"),
            ]
        },
        "valid_from valid_to area versions",
        [
            (at("2024-01-01"), at("2024-01-03"), "East", 2),
            (at("2024-01-03"), at("2024-01-04"), "West", 1),
            (at("2024-01-04"), None, "East", 1),
        ],
    ),
    "optical_trend": Example(
        {
            "telemetry": [
                rollup(P1, "2024-01-01", 50),
                rollup(P1, "2024-01-16", 100),
                rollup(P1, "2024-01-17", 60),
                rollup(None, "2024-01-17", 1),
            ]
        },
        "window_dates pct band",
        [(1, 50.0, "red"), (2, 75.0, "amber"), (2, 80.0, "green")],
    ),
    "sla_trend": Example(
        {
            "snapshots": [
                snapshot(P1, 1.0),
                snapshot(P1, 1.0, "2024-01-02", lookback_end=None),
            ],
            "complaints": [
                complaint("2024-01-01", on_time=True),
                *map(
                    complaint,
                    ["2023-12-31 23:59", "2024-01-30 23:59", "2024-01-31", None],
                ),
            ],
        },
        "snapshot_date sla_ok sla_tot pct",
        [(day("2024-01-01"), 1, 2, 50.0), (day("2024-01-02"), 0, 0, None)],
    ),
    "track_history": Example(
        {
            "snapshots": [
                snapshot(P1, rate, f"2023-{month:02}-05")
                for month, rate in [
                    (1, 74.99),
                    (2, 10.0),
                    (3, 75.0),
                    (4, None),
                    (6, None),
                ]
            ]
        },
        "track previous_track metric_switched months_on_track",
        [
            ("A", None, False, 1),
            ("A", "A", False, 2),
            ("B", "A", True, 1),
            ("U", "B", False, 1),
            ("U", None, False, 1),
        ],
    ),
    "opt_in_change": Example(
        {
            "telemetry": [
                *(rollup(P1, date, 0) for date in ("2023-12-31", "2024-01-31")),
                *(rollup(P1, "2024-01-01", 60), rollup(" P00001", "2024-01-30", 90)),
                *(rollup(P2, "2024-01-15", 10), rollup(P3, "2024-01-16", 30)),
            ],
            "enrollments": [
                opt_in(P1, "2024-01-16"),
                opt_in(P1, "2024-01-20"),
                opt_in(P2, None),
            ],
        },
        "csp_id before_pct after_pct control_before_pct control_after_pct",
        [(P1, 60.0, 90.0, None, 30.0)],
    ),
    "optical_change_drivers": Example(
        {
            "accounts": ACCOUNT * 2,
            "device_pings": [
                *[ping("fixed", "2024-01-15", -30.0)] * 3,
                *[ping(device, "2023-12-16", -30.0) for device in ("weak", "left")],
                *[ping("weak", "2024-02-15", -30.0)] * 3,
                *[
                    ping(device, "2024-01-16", -25.0)
                    for device in ("fixed", "new", None)
                ],
                *[
                    ping("outside", date, -20.0)
                    for date in ("2023-12-15", "2024-02-16")
                ],
            ],
        },
        "stayed_n left_n joined_n stayed_before_pct same_mix_pct stayed_after_pct after_pct",
        [(2, 1, 1, 0.0, 75.0, 25.0, 40.0)],
    ),
    "repeat_complaints": Example(
        {
            "complaints": [
                *[
                    complaint("2024-01-01", "2024-01-02", True, connection_id=n)
                    for n in (1, 2, 3)
                ],
                complaint("2024-01-09", csp_id=None, connection_id=1),
                complaint("2024-01-09 00:00:01", connection_id=2),
                complaint("2024-01-02", connection_id=3),
                complaint("2024-01-01", "2024-01-02", True),
            ]
        },
        "csp_id closures came_back connection_n",
        [(P1, 3, 1, 1)],
    ),
    "complaint_signal": Example(
        {
            "connections": [{"connection_id": 1, "device_id": "da"}],
            "device_pings": [
                ping("da", "2024-01-10 05:00", level) for level in (-25.0, -20.0)
            ],
            "complaints": [
                complaint(time and f"2024-01-{time}", connection_id=1)
                for time in ("10 04:59", "10 05:00", "13 05:00", "13 05:00:01", None)
            ],
        },
        "complaint_id reading_dbm was_weak",
        [
            (0, None, None),
            (1, -25.0, False),
            (2, -25.0, False),
            (3, None, None),
            (4, None, None),
        ],
    ),
    "repair_plan": Example(
        {
            "snapshots": TRACK_A_SNAPSHOTS,
            "accounts": ACCOUNT,
            "active_customers": customers(*"abcd"),
            "device_pings": [
                *(ping(device, "2024-01-27", -30.0) for device in "aabbccc"),
                *[ping("d", "2024-01-30", -25.0)] * 3,
            ],
        },
        "step_no device_id bad_readings pct_after",
        [(1, "c", 3, 60.0), (2, "a", 2, 80.0)],
    ),
    "weak_spells": Example(
        {
            "device_pings": [
                ping("da", f"2024-01-{date}", level)
                for date, level in [
                    (10, -26.0),
                    (11, -28.0),
                    (12, -25.0),
                    (13, -26.0),
                    (30, -27.0),
                ]
            ]
        },
        "spell_days worst_dbm ending",
        [(2, -28.0, "recovered"), (1, -26.0, "went_silent"), (1, -27.0, "ongoing")],
    ),
    "device_silences": Example(
        {
            "active_customers": customers("da", "db", "DC"),
            "device_pings": [
                *(
                    ping("da", f"2024-01-{time}", -20.0)
                    for time in ("27 23:00", "28 23:00", "30")
                ),
                *(ping(device, "2024-01-29 23:00", -21.0) for device in ("db", "dc")),
            ],
        },
        "device_id last_seen back_at silent_hours",
        [
            ("da", at("2024-01-28 23:00"), at("2024-01-30"), 25),
            ("db", at("2024-01-29 23:00"), None, 25),
        ],
    ),
    "area_faults": Example(
        {
            "device_addresses": [
                address(d, "East" if d in EAST else "West") for d in EAST + WEST
            ],
            "device_pings": [
                *(ping(d, "2024-01-10", -25.0) for d in EAST + WEST),
                *(
                    ping(d, "2024-01-11", -30.0 if d in "abcghi" else -25.0)
                    for d in EAST + WEST
                ),
            ],
        },
        "area fault_date at_risk turned_weak mean_drop",
        [("east", day("2024-01-11"), 6, 3, 5.0)],
    ),
    "provider_id_audit": Example(
        {
            "snapshots": [snapshot(csp_id, 1.0) for csp_id in (P1, P2, "", None)],
            "enrollments": [opt_in(" P00001")] * 2,
        },
        "norm_id is_valid spellings row_n table_n last_spelling",
        [(P1, True, 2, 3, 2, P1), ("", False, 1, 1, 1, "")],
    ),
    "version_conflicts": Example(
        {
            "connections": [
                {"connection_id": 1},
                {"connection_id": 2, "is_active": None},
                {"connection_id": 3},
                {"connection_id": 3, "synced_at": at("2024-01-02")},
            ]
        },
        "key_text versions current_rows",
        [("2", 1, 0), ("3", 2, 2)],
    ),
    "orphan_references": Example(
        {
            "accounts": [
                *ACCOUNT * 2,
                {"csp_id": P1, "partner_id": 2, "is_active": False},
            ],
            "device_pings": [
                ping("da", "2024-01-30", -20.0, n) for n in (1, 2, 2, None)
            ],
        },
        "row_n null_n orphan_n orphan_keys",
        [(4, 1, 2, 1)],
        "link_name = 'ping_partner'",
    ),
    "feed_freshness": Example(
        {
            "snapshots": [
                snapshot(P1, 1.0, f"2024-01-{date}") for date in (14, 15, 27, 31)
            ],
            "telemetry": [rollup(P1, "2024-01-26", 1), rollup(P1, "2024-01-30", 0, 0)],
            "accounts": ACCOUNT,
            "device_pings": [ping("da", "2024-01-30", None)],
        },
        "feed lag_days window_dates status",
        [
            ("snapshots", 3, 2, "fresh"),
            ("telemetry", 4, 1, "frozen"),
            ("device_pings", None, 0, "never"),
        ],
    ),
    "rate_reconciliation": Example(
        {
            "snapshots": [snapshot(P1, 20.0), snapshot(P2, 50.0), snapshot(P3, 80.0)],
            "telemetry": [rollup(P1, "2024-01-30", 80), rollup(P2, "2024-01-30", 25)],
        },
        "csp_id optical_diff looks_inverted gate_differs",
        [(P1, -60.0, True, True), (P2, 25.0, False, False), (P3, None, None, False)],
    ),
    "ping_telemetry_reconciliation": Example(
        {
            "accounts": ACCOUNT,
            "telemetry": [
                rollup(P1, f"2024-01-{date}", 95 - date) for date in (14, 15, 16, 17)
            ],
            "device_pings": [
                ping(None, f"2024-01-{date}", -25.0) for date in (15, 16, 18)
            ],
        },
        "ok_pings in_range verdict",
        [
            (80, 1, "agree"),
            (79, 1, "disagree"),
            (78, 0, "no_readings"),
            (0, 1, "no_telemetry"),
        ],
    ),
    "tat_flag_audit": Example(
        {
            "complaints": [
                complaint("2024-01-02", resolved, within_tat, csp_id=None)
                for resolved, within_tat in [
                    (None, True),
                    ("2024-01-01", True),
                    ("2024-01-02", None),
                    ("2024-01-02 04:00:01", True),
                    ("2024-01-02 04:00", False),
                    ("2024-01-02 04:00", True),
                ]
            ]
        },
        "csp_id complaint_n open_n bad_times_n no_flag_n lenient_n strict_n agree_n",
        [(None, 6, 1, 1, 1, 1, 1, 1)],
    ),
    "area_privacy_audit": Example(
        {
            "device_addresses": [
                *map(address, "abcd", ["East", "East", "Flat 4", "Flat 4"])
            ],
            "active_customers": customers(*"aabc"),
        },
        "kind area members singles_out has_number",
        [("device", "East", 2, False, False), ("device", "Flat 4", 1, True, True)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently, since each is too small to use most cores."""
    plans = discover_plans()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        tables, columns, _, condition = EXAMPLES[name]
        result_df = plans[name](
            spark.newSession(), write_sources(base_dir / name, **tables)
        )
        return collect_sorted(result_df.filter(condition), *columns.split())

    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        yield {
            n: pool.submit(run_example, n)
            for n in (t.callspec.params["name"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
