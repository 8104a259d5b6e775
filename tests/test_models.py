"""Evaluate trained models against simple baselines on held-out periods."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fibregrade.models import (
    cycle_pass,
    device_weakening,
    late_resolution,
    segments,
    uplift,
)
from fibregrade.models.logistic import LogisticModel
from fibregrade.plans import forecasts
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.reports import SCORED_RECORDS
from fibregrade.plans.scorecards import SCORECARD_SQL
from fibregrade.plans.settlement import CYCLE_GRADE_SQL, grades_sql
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, day, query, collect_sorted

# One query per model, returning the key, true label and baseline prediction for each scored row.
BASELINES = {
    forecasts.late_resolution_model: f"""
        WITH labelled AS (
            SELECT *, resolved_within_tat IS NOT TRUE AS late FROM {sql.SERVICE_COMPLAINTS}
        ), history AS (SELECT * FROM labelled WHERE opened_at < '2024-01-01')
        SELECT complaint_id, late, coalesce(share, (SELECT avg(late::INT) FROM history))
        FROM labelled
        LEFT JOIN (SELECT csp_id, avg(late::INT) AS share FROM history GROUP BY 1) USING (csp_id)
        WHERE opened_at >= '2024-01-01'""",
    forecasts.cycle_pass_model: f"""
        SELECT csp_id, now.passed, coalesce(earlier.passed, false)::DOUBLE
        FROM ({CYCLE_GRADE_SQL}) now
        LEFT JOIN ({grades_sql("2023-12-15")}) earlier USING (csp_id)""",
    forecasts.device_weakening_model: f"""
        SELECT device_id, next_week < -25, -this_week FROM (
            SELECT device_id, avg(optical_avg) FILTER (date_ist <= '2024-01-23') AS this_week,
                avg(optical_avg) FILTER (date_ist > '2024-01-23') AS next_week
            FROM {sql.READINGS} WHERE date_ist BETWEEN '2024-01-17' AND '2024-01-30' GROUP BY 1
        ) WHERE this_week >= -25 AND next_week IS NOT NULL""",
}


def collect_predictions(
    spark, source_dir: str, plan
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify the scored rows, then return labels, model predictions and baseline predictions."""
    result = collect_sorted(plan(spark, source_dir))
    expected = sorted(query(source_dir, BASELINES[plan]))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert all(0 <= row[2] <= 1 for row in result)
    columns = [(result, 1), (result, 2), (expected, 2)]
    return tuple(np.array([row[index] for row in rows]) for rows, index in columns)


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def squared_error(labels: np.ndarray, probs) -> float:
    return np.mean((labels - probs) ** 2)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("plan", BASELINES)
def test_models_score_every_row_with_edge_case_or_empty_data(
    spark, sources, plan, data
):
    collect_predictions(spark, sources[data], plan)


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_late_resolution_model_beats_provider_late_rate_baseline(spark, sources, data):
    labels, probs, baseline = collect_predictions(
        spark, sources[data], forecasts.late_resolution_model
    )
    assert area_under_curve(labels, probs) > area_under_curve(labels, baseline)
    assert squared_error(labels, probs) < squared_error(labels, baseline)


def test_cycle_pass_model_beats_previous_cycle_baseline(spark, sources):
    source_dir = sources["large_sample"]
    labels, probs, baseline = collect_predictions(
        spark, source_dir, forecasts.cycle_pass_model
    )
    ((pass_rate,),) = query(
        source_dir, f"SELECT avg(passed::INT) FROM ({grades_sql('2023-12-15')})"
    )
    assert area_under_curve(labels, probs) > area_under_curve(labels, baseline)
    assert squared_error(labels, probs) < squared_error(labels, pass_rate)


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_device_weakening_model_beats_signal_level_baseline(spark, sources, data):
    labels, probs, baseline = collect_predictions(
        spark, sources[data], forecasts.device_weakening_model
    )
    assert area_under_curve(labels, probs) > area_under_curve(labels, baseline)


def test_features_do_not_leak_future_data(spark, sources):
    warehouse = Warehouse(spark, sources["awkward"])
    as_of = day("2024-01-16")
    snapshots_df, telemetry_df, complaints_df = warehouse.read(*METRIC_SOURCES)
    history_dfs = [
        snapshots_df.where(F.col("snapshot_date") <= as_of),
        telemetry_df.where(F.col("signal_date") < as_of),
        complaints_df.where(F.col("opened_at") < as_of),
    ]
    assert_same_rows(
        collect_sorted(
            cycle_pass.provider_features(
                snapshots_df, telemetry_df, complaints_df, as_of
            )
        ),
        collect_sorted(cycle_pass.provider_features(*history_dfs, as_of)),
    )
    pings_df = warehouse["device_pings"]
    with_future, without_future = (
        collect_sorted(device_weakening.healthy_devices(df, as_of).drop("turned_weak"))
        for df in (pings_df, pings_df.where(F.col("date_ist") <= as_of))
    )
    assert_same_rows(with_future, without_future)


def test_saved_model_scores_unlabelled_complaints(spark, table, output):
    opened_at = at("2023-12-01 10:00")
    history = [
        {
            "csp_id": csp_id,
            "opened_at": opened_at,
            "resolved_within_tat": i < on_time_count,
        }
        for csp_id, on_time_count in [("quick", 38), ("slow", 10)]
        for i in range(40)
    ]
    train_df = late_resolution.labelled_complaints(table("complaints", *history))
    late_resolution.train(train_df, output)
    unlabelled_df = spark.createDataFrame(
        [(csp_id, opened_at) for csp_id in ("quick", "slow", "unseen", None)],
        "csp_id string, opened_at timestamp_ntz",
    )
    p_late = dict(
        collect_sorted(late_resolution.score(unlabelled_df, output), "csp_id", "p_late")
    )
    assert p_late["quick"] < p_late["unseen"] == p_late[None] < p_late["slow"]


def test_model_weights_round_trip_exactly(output):
    model = LogisticModel(-0.1, {"first": 1 / 3, "second": -2e-17})
    with output.publish() as draft:
        model.save(draft)
    assert LogisticModel.load(output.current()) == model


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def test_segments_have_lower_inertia_than_median_split(spark, sources, output):
    result = forecasts.provider_segments(spark, sources["sample"], output.path)
    expected_sql = f"""SELECT csp_id, optical_pct, sla_pct, conns
        FROM ({SCORECARD_SQL}) JOIN {SCORED_RECORDS} USING (csp_id)
        WHERE optical_pct IS NOT NULL AND sla_pct IS NOT NULL"""
    assert_same_rows(
        collect_sorted(result.drop("segment")), query(sources["sample"], expected_sql)
    )

    optical, sla, conns, labels = map(
        np.array, zip(*collect_sorted(result.drop("csp_id")))
    )
    points = np.column_stack([optical, sla, np.log1p(conns)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    quadrants = 2 * (optical > np.median(optical)) + (sla > np.median(sla))
    assert set(labels) == {0, 1, 2, 3}
    assert spread(points, labels) < spread(points, quadrants)

    centroids_df = output.read(segments.CENTRES_TABLE)
    centroids = collect_sorted(centroids_df, "segment", "optical_z", "sla_z", "size_z")
    assert_same_rows(
        centroids, [(n, *points[labels == n].mean(axis=0)) for n in range(4)]
    )
    distances = ((points[:, None] - np.array(centroids)[:, 1:]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()


def test_segmentation_raises_when_not_converged(spark, sources, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        forecasts.provider_segments(spark, sources["awkward"])


def test_feature_selection_keeps_only_predictive_features(spark):
    features = {"useful": F.randn(1), "noise": F.randn(2)}
    train_df = spark.range(2000, numPartitions=1).withColumns(features)
    train_df = train_df.withColumn("outcome", F.col("useful") + F.randn(3) > 0)
    candidates = [["noise"], ["useful"], ["useful", "noise"]]
    assert list(LogisticModel.fit_best(train_df, "outcome", candidates).weights) == [
        "useful"
    ]


@pytest.mark.parametrize(
    ("sizes", "labels"), [(range(-3, 60), 4), ([5, 5, 5], 1), ([], 0)]
)
def test_providers_with_equal_scores_are_segmented_by_size(
    spark, output, sizes, labels
):
    schema = (
        "csp_id string, ok_pings int, all_pings int, sla_ok int, sla_tot int, conns int"
    )
    df = spark.createDataFrame(
        [(f"p{n}", 1, 3, 1, 1, n) for n in sizes], schema
    ).coalesce(2)
    result = segments.provider_segments(df, output)
    assert result.select("segment").distinct().count() == labels


def test_uplift_recovers_treatment_effect_despite_common_trend(table):
    """Simulate providers that all improve daily. Opting in adds 5 points on track A only."""
    rng, start = random.Random(3), day("2023-11-01")
    snapshots, telemetry, enrollments = [], [], []
    for i in range(160):
        csp_id = f"p{i:05d}"
        base_score = (55.0, 80.0)[i % 2]
        opt_in_day = rng.randint(30, 40) if i % 8 > 1 else None
        snapshots.append(
            {"csp_id": csp_id, "snapshot_date": start, "optical_ok_rate": base_score}
        )
        if opt_in_day:
            enrollments.append(
                {"csp_id": csp_id.upper(), "opt_in_date": start + timedelta(opt_in_day)}
            )
        for offset in range(70):
            effect = 5 if opt_in_day and offset >= opt_in_day and base_score < 75 else 0
            score = base_score + 0.15 * offset + effect + rng.gauss(0, 1)
            counts = {
                "optical_numerator": round(10 * score),
                "optical_denominator": 1_000,
            }
            telemetry.append(
                {"csp_id": csp_id, "signal_date": start + timedelta(offset), **counts}
            )

    result = uplift.bonus_uplift(
        table("snapshots", *snapshots, {}),
        table("telemetry", *telemetry, {}),
        table("complaints", {}),
        table("enrollments", *enrollments, {}),
    )
    track_a, track_b = result.orderBy("first_track").collect()
    assert (track_a.providers, track_a.controls) == (60, 20)
    assert track_a.uplift == pytest.approx(5, abs=0.3) and track_a.worth_inviting
    assert track_b.enrolled_change > 4
    assert track_b.uplift_low < 0 < track_b.uplift_high and not track_b.worth_inviting


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_uplift_equals_difference_in_differences(spark, sources, data):
    for row in forecasts.bonus_uplift(spark, sources[data]).collect():
        assert row.uplift == pytest.approx(row.enrolled_change - row.control_change)
