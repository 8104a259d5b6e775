"""Tests for cycle grades and payouts, using synthetic providers and hand-computed results."""

from __future__ import annotations

import pytest

from fibregrade import Cycle
from fibregrade.jobs.settle import (
    GRADES,
    PAYOUTS,
    settle_cycles,
    compute_cycle_settlement,
)
from fibregrade.operators import metrics, page_figures, settlement
from fibregrade.plans.settlement import cycle_payouts
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse
from tests.support import at, day, collect_sorted, write_sources

AUGUST_CYCLE = Cycle(day("2026-08-15"))


@pytest.fixture
def programme(spark, tmp_path):
    """Return a warehouse factory for track A providers: (id, score out of 10,000, opt-in date)."""

    def build_warehouse(*providers, dates=("2026-08-11",)) -> Warehouse:
        baseline_dates = [day(date_str).replace(day=1) for date_str in dates]
        source_dir = write_sources(
            tmp_path / f"sources-{len(list(tmp_path.iterdir()))}",
            snapshots=[
                {
                    "csp_id": csp_id,
                    "snapshot_date": baseline_date,
                    "optical_ok_rate": 60.0,
                }
                for csp_id, _, _ in providers
                for baseline_date in baseline_dates
            ],
            telemetry=[
                {
                    "csp_id": csp_id,
                    "signal_date": day(date_str),
                    "optical_numerator": ok_count,
                    "optical_denominator": ok_count and 10_000,
                }
                for csp_id, ok_count, _ in providers
                for date_str in dates
            ],
            enrollments=[
                {
                    "csp_id": f" {csp_id.upper()} ",
                    "opt_in_date": opt_in_date and day(opt_in_date),
                }
                for csp_id, _, opt_in_date in providers * 2
            ],
        )
        return Warehouse(spark, source_dir)

    return build_warehouse


def test_bonus_is_prorated_by_days_and_rounded_to_the_rupee(programme):
    opt_in_dates = [
        "2026-06-01",
        "2026-07-16",
        "2026-07-17",
        "2026-07-18",
        "2026-07-19",
        "2026-08-15",
    ]
    warehouse = programme(
        *[(f"p0000{n}", 9_770, date_str) for n, date_str in enumerate(opt_in_dates)]
    )
    payouts_df = settlement.get_cycle_payouts(
        compute_cycle_settlement(warehouse, AUGUST_CYCLE)
    )
    assert collect_sorted(payouts_df, "csp_id", "paid_days", "amount", "prorated") == [
        ("p00000", 31, 10_000, False),
        ("p00001", 31, 10_000, False),
        ("p00002", 30, 9_677, True),
        ("p00003", 29, 9_355, True),
        ("p00004", 28, 9_032, True),
        ("p00005", 1, 323, True),
    ]


def test_proration_uses_actual_cycle_length(programme):
    march_cycle = Cycle(day("2026-03-15"))
    settled_df = compute_cycle_settlement(
        programme(("p00001", 9_235, "2026-03-02"), dates=["2026-03-15"]), march_cycle
    )
    notices_df = settlement.build_payout_notices(settled_df, march_cycle)
    assert collect_sorted(
        notices_df, "amount_text", "pct_text", "joined_text", "days_text"
    ) == [("₹5,000", "92.4", "2 मार्च", "14/28")]


def test_report_cards_cover_every_outcome(programme):
    warehouse = programme(
        ("exact", 8_000, "2026-07-01"),
        ("halfway", 9_000, "2026-08-01"),
        ("hair", 7_999, "2026-07-01"),
        ("far", 5_000, "2026-07-01"),
        ("silent", None, "2026-07-01"),
        ("tardy", 9_000, "2026-08-16"),
        ("undated", 9_000, None),
    )
    cards_df = settlement.build_settlement_report_cards(
        compute_cycle_settlement(warehouse, AUGUST_CYCLE), AUGUST_CYCLE
    )
    assert collect_sorted(cards_df, "csp_id", "outcome", "short_by", "amount") == [
        ("exact", "paid_in_full", 0, 10_000),
        ("far", "below_target", 3_000, 0),
        ("hair", "near_miss", 1, 0),
        ("halfway", "paid_prorated", 0, 4_839),
        ("silent", "no_score", None, 0),
        ("tardy", "joined_late", 0, 0),
        ("undated", "not_enrolled", 0, 0),
    ]


def test_grading_window_covers_exactly_last_five_or_fifteen_days(table):
    month_start = day("2026-08-01")
    snapshots_df = table(
        "snapshots",
        {"csp_id": "optical", "snapshot_date": month_start, "optical_ok_rate": 60.0},
        {"csp_id": "unclassified", "snapshot_date": month_start},
        {"csp_id": "newcomer", "snapshot_date": day("2026-08-16")},
    )
    rollups = [
        {
            "csp_id": "optical",
            "signal_date": month_start.replace(day=n),
            "optical_denominator": n,
        }
        for n in (10, 11, 15, 16)
    ]
    open_times = ["2026-07-31 23:59", "2026-08-01", "2026-08-15 23:59", "2026-08-16"]
    tickets = [{"csp_id": "unclassified", "opened_at": at(time)} for time in open_times]
    fact_dfs = table("telemetry", *rollups), table("complaints", *tickets)
    assert collect_sorted(
        settlement.compute_cycle_grades(snapshots_df, *fact_dfs, AUGUST_CYCLE)
    ) == [
        ("optical", "A", 0, 11 + 15, 0.0, False),
        ("unclassified", "U", 0, 2, 0.0, False),
    ]


def test_settlement_rerun_overwrites_only_its_cycle_even_with_no_payouts(
    programme, output
):
    dates = ["2026-07-15", "2026-08-15"]
    passing_warehouse = programme(("p00001", 9_000, "2026-01-01"), dates=dates)
    settle_cycles(
        passing_warehouse, output, [AUGUST_CYCLE.previous, AUGUST_CYCLE, AUGUST_CYCLE]
    )
    july_paths = output.current().paths(PAYOUTS, {dates[0]})

    settle_cycles(passing_warehouse, output, [AUGUST_CYCLE])
    ledger_df = settlement.build_payout_ledger(output.read(PAYOUTS))
    assert collect_sorted(ledger_df, "paid_to_date", "streak") == [
        (10_000, 1),
        (20_000, 2),
    ]

    settle_cycles(
        programme(("p00001", 1_000, "2026-01-01"), dates=dates), output, [AUGUST_CYCLE]
    )
    assert output.current().paths(PAYOUTS) == july_paths
    assert collect_sorted(output.read(GRADES), "cycle_end", "passed") == [
        (AUGUST_CYCLE.previous.end, True),
        (AUGUST_CYCLE.end, False),
    ]


def test_invalid_cycle_end_raises_before_writing(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="15th"):
        cycle_payouts(spark, sources["sample"], str(tmp_path), day("2024-01-16"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("data", "today"),
    [("awkward", "2024-01-30"), ("sample", "2024-01-10"), ("empty", "2024-01-30")],
)
def test_single_scan_inputs_and_grades_match_separate_scans(
    spark, sources, data, today
):
    source_dfs = Warehouse(spark, sources[data]).read(*METRIC_SOURCES)
    cycle = Cycle.holding(day(today)).previous
    expected_dfs = metrics.provider_inputs(
        *source_dfs, day(today)
    ), settlement.compute_cycle_grades(*source_dfs, cycle)
    for actual, expected in zip(
        page_figures.compute_inputs_and_grades(*source_dfs, day(today), cycle),
        expected_dfs,
    ):
        assert actual.dtypes == expected.dtypes
        assert collect_sorted(actual) == collect_sorted(expected)
