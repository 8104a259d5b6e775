"""Cluster providers into four segments by signal quality, service speed and size.

Uses k-means initialized from a median split on each score. No iteration can increase the
within-cluster sum of squares, so the result is never worse than that split, and no random seed is
needed. MLlib's k-means is not used because its DataFrame API does not accept initial centroids.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.metrics import optical_pct, sla_pct
from fibregrade.operators.ordered import compute_exact_median
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.scratch import materialize

CENTRES_TABLE = "centres"
SEGMENTS = 4

_SCORES = ("optical_pct", "sla_pct")
_AXES = ("optical_z", "sla_z", "size_z")

_MAX_STEPS = 1000

Centroids = Mapping[int, tuple[float, ...]]


def _standardize_features(providers: DataFrame) -> DataFrame:
    """Add the three features as z-scores (mean 0, variance 1). A constant feature becomes 0."""
    log_size = F.log1p(F.greatest("conns", F.lit(0)))
    features = dict(zip(_AXES, (*map(F.col, _SCORES), log_size)))
    stats = providers.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col)).alias(axis)
            for axis, col in features.items()
        ]
    ).first()

    def standardize(axis: str) -> Column:
        mean, stddev = stats[axis]
        return (features[axis] - mean) / stddev if stddev else F.lit(0.0)

    return providers.withColumns({axis: standardize(axis) for axis in _AXES})


def _quadrant(points: DataFrame) -> Column:
    scores = points.unpivot([], list(_SCORES), "score", "value")
    medians = dict(compute_exact_median(scores, ["score"], "value").collect())
    high_optical, high_sla = (
        (F.col(s) > medians.get(s, 0.0)).cast("int") for s in _SCORES
    )
    return 2 * high_optical + high_sla


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""

    def build_candidate(segment: int) -> Column:
        distance = sum(
            (F.col(axis) - coord) ** 2 for axis, coord in zip(_AXES, centroids[segment])
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(F.array(*map(build_candidate, centroids)))


def _summarize_clusters(points: DataFrame, segment: Column) -> DataFrame:
    return points.groupBy(segment.alias("segment")).agg(
        F.count("*").alias("providers"),
        (F.count("*") * sum(F.var_pop(axis) for axis in _AXES)).alias("spread"),
        *[F.avg(name).alias(name) for name in (*_AXES, *_SCORES, "conns")],
    )


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the point furthest from its nearest existing centroid."""
    centroids = dict(centroids)
    for segment in sorted(set(range(SEGMENTS)) - set(centroids)):
        (furthest,) = points.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], *_AXES))
        ).first()
        distance, *coords = furthest
        if not math.isclose(distance, 0, abs_tol=1e-18):
            centroids[segment] = tuple(coords)
    return centroids


def _run_kmeans(points: DataFrame) -> Column:
    """Run k-means to convergence and return an expression for each point's segment.

    Each iteration is a single aggregation into four rows.
    """
    segment = _quadrant(points)
    prev_segment = F.lit(-1)
    for _ in range(_MAX_STEPS):
        assignments = points.select(
            *_AXES, segment.alias("segment"), prev_segment.alias("before")
        )
        reassigned_count = F.count_if(F.col("segment") != F.col("before")).alias(
            "moved"
        )
        summary = (
            assignments.groupBy("segment")
            .agg(reassigned_count, *map(F.avg, _AXES))
            .collect()
        )
        if not summary:
            return segment
        centroids = _reseed_empty_clusters(
            points, {label: tuple(means) for label, _, *means in summary}
        )
        if len(centroids) == len(summary) and not any(row.moved for row in summary):
            return segment
        segment, prev_segment = _nearest_centroid(centroids)["segment"], segment
    raise ArithmeticError(f"the segments did not settle within {_MAX_STEPS} steps")


def provider_segments(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Assign a segment to each provider that has both scores, and publish the centroids."""
    providers = records.select(
        "csp_id",
        optical_pct().alias("optical_pct"),
        sla_pct().alias("sla_pct"),
        "conns",
    )
    points = _standardize_features(materialize(drop_null_rows(providers, *_SCORES)))
    segment = _run_kmeans(points)
    with output.publish() as draft:
        draft.replace(CENTRES_TABLE, _summarize_clusters(points, segment))
    return points.select(*providers.columns, segment.alias("segment"))
