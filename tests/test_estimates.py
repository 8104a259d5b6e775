"""Validate approximate and iterative results against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from fibregrade.models import area_effects
from fibregrade.operators import campaigns, fleet
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import DEVICE_AREAS_SQL
from fibregrade.plans.fleet import (
    DEVICE_SIGNAL_SQL,
    reporting_devices,
    signal_drift,
    signal_quantiles,
)
from fibregrade.plans.forecasts import area_adjusted_signal, band_outlook
from fibregrade.plans.service import resolution_quantiles
from fibregrade.plans.views import OPENS, campaign_reach
from tests.support import (
    assert_same_rows,
    day,
    job_group,
    query,
    collect_sorted,
    task_metrics,
)


@pytest.fixture(params=["awkward", "sample", "empty"])
def folder(request, sources) -> str:
    return sources[request.param]


def assert_quantile(estimate, values, quantile: float, tolerance: float) -> None:
    values = np.array(values)
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + tolerance
    assert np.mean(values <= estimate) >= quantile - tolerance


def test_signal_quantiles(spark, folder):
    readings = dict(
        query(
            folder,
            """SELECT partner_id, list(optical_avg) FROM device_pings
            WHERE partner_id IS NOT NULL AND optical_avg IS NOT NULL
            GROUP BY ROLLUP (partner_id) HAVING count(*) > 0""",
        )
    )
    result = signal_quantiles(spark, folder).collect()
    assert Counter(row.partner_id for row in result) == Counter(list(readings))
    for scope, partner_id, count, *estimates in result:
        assert (scope == "network", count) == (
            partner_id is None,
            len(readings[partner_id]),
        )
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, readings[partner_id], quantile, 0.005)


def test_resolution_quantiles(spark, folder):
    groups = query(
        folder,
        f"""SELECT csp_id, {sql.cycle_end("opened_at")},
            list(date_sub('second', opened_at, resolved_at))
        FROM {sql.SERVICE_ROWS} WHERE csp_id IS NOT NULL AND resolved_at >= opened_at
        GROUP BY ALL""",
    )
    result = collect_sorted(resolution_quantiles(spark, folder))
    for row, (*expected_key, durations) in zip(result, sorted(groups), strict=True):
        *key, count, median, p80, max_duration = row
        assert (key, count, max_duration) == (
            expected_key,
            len(durations),
            max(durations),
        )
        assert_quantile(median, durations, 0.5, 0.01)
        assert_quantile(p80, durations, 0.8, 0.01)


def test_reporting_devices(spark, folder):
    exact = query(
        folder,
        f"""SELECT partner_id, d.date_ist, count(*) FILTER (p.date_ist = d.date_ist),
            count(DISTINCT device_id) FILTER (p.date_ist >= d.date_ist - 3),
            count(DISTINCT device_id)
        FROM (SELECT DISTINCT partner_id, date_ist FROM {sql.READINGS}) d
        JOIN {sql.READINGS} p USING (partner_id)
        WHERE p.date_ist BETWEEN d.date_ist - 15 AND d.date_ist GROUP BY ALL""",
    )
    for row, expected in zip(
        collect_sorted(reporting_devices(spark, folder)), sorted(exact), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)


def test_campaign_reach(spark, folder):
    exact = query(
        folder,
        f"""SELECT {sql.cycle_end("ts")}, count(*),
            count(DISTINCT csp_id) FILTER (shown_track = 'A') AS a,
            count(DISTINCT csp_id) FILTER (shown_track = 'B') AS b,
            count(DISTINCT csp_id) AS either, a + b - either
        FROM {OPENS} WHERE page = 'scorecard' AND ts IS NOT NULL AND csp_id IS NOT NULL
        GROUP BY 1""",
    )
    assert_same_rows(collect_sorted(campaign_reach(spark, folder)), exact)


def test_sketches_are_accurate_at_high_cardinality(spark):
    """Use 200,000 synthetic device and provider IDs in two overlapping groups of 120,000."""
    members_df = spark.range(240_000).selectExpr(
        "id",
        "id >= 120000 AS second",
        "concat('p', 100000 + if(second, id - 40000, id)) AS name",
    )
    pings_df = members_df.selectExpr(
        "1 AS partner_id",
        "name AS device_id",
        "date_add(DATE '2024-01-01', 4 * int(second)) AS date_ist",
        "-id / 1000 AS optical_avg",
    )
    _, second_day = collect_sorted(fleet.estimate_reporting_devices(pings_df))
    assert second_day[3:] == pytest.approx((120_000, 200_000), rel=0.03)
    network_row, _ = collect_sorted(fleet.estimate_signal_quantiles(pings_df))
    assert network_row[3:] == pytest.approx((-228, -120, -12), abs=0.5)

    opens_df = members_df.selectExpr(
        "id AS open_id",
        "id AS session_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "if(second, '/service-sla/', '/') AS url",
        "name AS injected_id",
    )
    (reach,) = collect_sorted(campaigns.campaign_reach(opens_df))
    assert reach[1:] == pytest.approx(
        (240_000, 120_000, 120_000, 200_000, 40_000), rel=0.05
    )


def test_signal_drift_matches_linear_fit(spark, folder):
    series = query(
        folder,
        f"""SELECT device_id, list((x, y)) FROM (
            SELECT device_id, date_ist - DATE '2024-01-15' AS x, median(optical_avg) AS y
            FROM {sql.READINGS} WHERE x BETWEEN 0 AND 15 GROUP BY ALL
        ) GROUP BY device_id HAVING count(*) > 1""",
    )
    expected = [
        (device_id, len(points), *np.polyval(np.polyfit(*zip(*points), 1), [0, 15, 31]))
        for device_id, points in series
    ]
    assert_same_rows(collect_sorted(signal_drift(spark, folder)), expected)


def test_partner_effects_match_closed_form_ridge_regression(spark, folder):
    observations = query(
        folder,
        f"""SELECT partner_id, pincode, mean_dbm
        FROM ({DEVICE_SIGNAL_SQL}) JOIN ({DEVICE_AREAS_SQL}) USING (device_id)
        WHERE is_live AND is_customer AND pincode <> ''""",
    )
    expected = []
    if observations:
        partners, pincodes, signals = map(np.array, zip(*observations))
        indicators = [
            factor[:, None] == np.unique(factor) for factor in (partners, pincodes)
        ]
        design_matrix = np.hstack(indicators).astype(float)
        normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
            design_matrix.shape[1]
        )
        effects = np.linalg.solve(
            normal_matrix, design_matrix.T @ (signals - signals.mean())
        )
        for partner_id, effect in zip(np.unique(partners), effects):
            partner_signals = signals[partners == partner_id]
            expected.append(
                (
                    partner_id,
                    len(partner_signals),
                    partner_signals.mean(),
                    signals.mean() + effect,
                )
            )
    assert_same_rows(collect_sorted(area_adjusted_signal(spark, folder)), expected)


def test_partner_effects_converge_with_extreme_outlier(spark, table):
    devices_df = spark.createDataFrame(
        [(1, "da", 1e300), (2, "db", -20.0)],
        "partner_id long, device_id string, mean_dbm double",
    )
    addresses = [
        {"device_id": device_id, "address": '{"pincode":1}'}
        for device_id in ("da", "db")
    ]
    result = area_effects.area_adjusted_signal(
        devices_df, table("device_addresses", *addresses)
    )
    global_mean = 1e300 / 2
    expected = [
        (1, global_mean + global_mean / 11),
        (2, global_mean - global_mean / 11),
    ]
    assert_same_rows(collect_sorted(result, "partner_id", "adjusted_dbm"), expected)


def test_partner_effects_do_not_collect_tables_to_driver(spark):
    synthetic_df = spark.range(10_000).selectExpr(
        "id AS partner_id",
        "concat('d', id) AS device_id",
        "if(id % 2 = 0, -20d, -30d) AS mean_dbm",
        "to_json(named_struct('pincode', id div 2)) AS address",
        "TIMESTAMP_NTZ '2024-01-01' AS added_time",
    )
    devices_df = synthetic_df.select("partner_id", "device_id", "mean_dbm")
    addresses_df = synthetic_df.select("device_id", "address", "added_time")
    with job_group(spark) as group:
        result = area_effects.area_adjusted_signal(devices_df, addresses_df)
    assert max(task.resultSize() for task in task_metrics(spark, group)) < 50_000
    expected = [
        (partner_id, -25 + (-5 if partner_id % 2 else 5) / 11)
        for partner_id in range(10_000)
    ]
    assert_same_rows(collect_sorted(result, "partner_id", "adjusted_dbm"), expected)


def test_band_outlook_matches_daily_markov_chain(spark, folder):
    snapshots = query(
        folder,
        f"""SELECT DISTINCT ON (csp_id, snapshot_date) csp_id, snapshot_date,
            {sql.band("optical_ok_rate")}
        FROM snapshots WHERE is_active AND csp_id IS NOT NULL AND snapshot_date <= '2024-01-30'
        ORDER BY synced_at DESC""",
    )
    bands = {(csp_id, date): band for csp_id, date, band in snapshots}
    transitions = {band: Counter() for band in bands.values()}
    for (csp_id, date), band in bands.items():
        if next_band := bands.get((csp_id, date + timedelta(days=1))):
            transitions[band][next_band] += 1

    def p_green(initial_band: str, steps: int) -> float:
        probs = {initial_band: 1.0}
        for _ in range(steps):
            next_probs = Counter()
            for band, prob in probs.items():
                counts = transitions[band] or Counter([band])
                next_probs.update(
                    {dst: prob * n / counts.total() for dst, n in counts.items()}
                )
            probs = next_probs
        return float(probs.get("green", 0.0))

    horizon = day("2024-02-15")
    latest = {
        csp_id: (date, band, (horizon - date).days)
        for csp_id, date, band in sorted(snapshots)
    }
    expected = [
        (csp_id, *state, p_green(*state[1:])) for csp_id, state in latest.items()
    ]
    assert_same_rows(collect_sorted(band_outlook(spark, folder)), expected)
