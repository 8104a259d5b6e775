"""Estimate each partner's optical signal level, adjusted for the areas it serves.

A device's level is modelled as the global mean plus a partner effect plus a pincode effect, with a
ridge penalty on all effects. There is one coefficient per partner and per pincode, too many for a
vector on one machine, so the effects are kept in a DataFrame. The pincode effects are eliminated
algebraically, and the partner equations are solved by preconditioned conjugate gradients. Each
iteration works on the aggregated (partner, pincode) cells and never rescans the pings.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fibregrade.operators.areas import device_areas
from fibregrade.operators.combine import skew_safe_join
from fibregrade.sources.scratch import IterationCheckpointer, materialize

PENALTY = 10.0
TOLERANCE_DB = 1e-9

_MAX_STEPS = 500


def _with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `lookup` is not broadcast.

    These tables compress well, so Spark would broadcast them even for a large fleet, sending them
    through the driver on every iteration.
    """
    return lookup.hint("merge")


def _cells(devices: DataFrame, device_addresses: DataFrame) -> DataFrame:
    """Aggregate the device count and the sum of signal levels by partner and known pincode."""
    cells = (
        skew_safe_join(
            devices, _with_shuffle_hint(device_areas(device_addresses)), "device_id"
        )
        .groupBy("partner_id", "pincode")
        .agg(F.count("*").alias("n"), F.sum("mean_dbm").alias("sum_dbm"))
    )
    return materialize(cells).filter(F.col("pincode") != "")


def _build_normal_equations(
    cells: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Return each partner's `diagonal` entry and its right-hand side as the initial `residual`."""
    n = F.col("n")
    centered_sum = F.col("sum_dbm") - F.col("n") * global_mean
    pincodes = cells.groupBy("pincode").agg(
        (F.sum(n) + penalty).alias("weight"), F.sum(centered_sum).alias("area_excess")
    )
    share = n / F.col("weight")
    return (
        skew_safe_join(cells, _with_shuffle_hint(pincodes), "pincode")
        .groupBy("partner_id")
        .agg(
            F.sum(n).alias("devices"),
            (F.sum("sum_dbm") / F.sum(n)).alias("raw_dbm"),
            (F.sum(n - share * n) + penalty).alias("diagonal"),
            F.sum(centered_sum - share * F.col("area_excess")).alias("residual"),
        )
    )


def _with_matrix_vector_product(
    partners: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add `response`: the system matrix, with pincode effects eliminated, times `direction`."""
    n, direction = F.col("n"), F.col("direction")
    pincodes = (
        skew_safe_join(
            cells,
            _with_shuffle_hint(partners.select("partner_id", direction)),
            "partner_id",
        )
        .groupBy("pincode")
        .agg((F.sum(n * direction) / (F.sum(n) + penalty)).alias("shift"))
    )
    area_corrections = (
        skew_safe_join(cells, _with_shuffle_hint(pincodes), "pincode")
        .groupBy("partner_id")
        .agg(F.sum(n * F.col("shift")).alias("absorbed"))
    )
    matvec = (F.col("devices") + penalty) * direction - F.col("absorbed")
    joined = partners.join(_with_shuffle_hint(area_corrections), "partner_id")
    return joined.withColumn("response", matvec).drop("absorbed")


def _solve(
    equations: DataFrame, cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Add each partner's `effect`, within `tolerance` of the exact solution."""
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("response")
    diagonal = F.col("diagonal")
    partners = equations.withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    checkpointer = IterationCheckpointer()
    for _ in range(_MAX_STEPS):
        # Observe the inner products while writing the checkpoint to avoid a second pass.
        observation = Observation()
        partners = checkpointer.store(
            _with_matrix_vector_product(partners, cells, penalty).observe(
                observation,
                F.max(F.abs(residual)).alias("worst"),
                F.sum(direction * matvec).alias("curvature"),
                F.sum(residual * residual / diagonal).alias("misfit"),
                F.sum(residual * matvec / diagonal).alias("overlap"),
                F.sum(matvec * matvec / diagonal).alias("reach"),
            )
        )
        stats = observation.get
        # The matrix is diagonally dominant by `penalty`, so the residual bounds the error.
        if stats["worst"] <= tolerance * penalty:
            return partners
        alpha = stats["misfit"] / stats["curvature"]
        next_residual_norm_sq = (
            stats["misfit"] - 2 * alpha * stats["overlap"] + alpha**2 * stats["reach"]
        )
        beta = max(next_residual_norm_sq, 0.0) / stats["misfit"]
        next_residual = residual - alpha * matvec
        partners = partners.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
    raise ArithmeticError(
        f"the partner effects did not settle within {_MAX_STEPS} steps"
    )


def area_adjusted_signal(
    devices: DataFrame,
    device_addresses: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE_DB,
) -> DataFrame:
    """Return each partner's raw and area-adjusted signal level.

    `devices` comes from `signal.get_in_service_devices`. Devices without a pincode are excluded.
    """
    cells = _cells(devices, device_addresses)
    global_mean, scale = cells.agg(
        F.try_divide(F.sum("sum_dbm"), F.sum("n")),
        F.max(F.abs("sum_dbm") / F.col("n")) + 1,
    ).first()
    if global_mean is None:
        partners = _build_normal_equations(cells, 0.0, penalty)
        adjusted_dbm = F.col("raw_dbm")
    else:
        # Scale by the largest absolute level so that an outlier cannot overflow the inner products.
        scaled_equations = _build_normal_equations(
            cells, global_mean, penalty
        ).withColumn("residual", F.col("residual") / scale)
        partners = _solve(
            scaled_equations,
            cells,
            penalty,
            max(tolerance / scale, sys.float_info.epsilon),
        )
        adjusted_dbm = F.col("effect") * scale + global_mean
    return partners.select(
        "partner_id", "devices", "raw_dbm", adjusted_dbm.alias("adjusted_dbm")
    )
