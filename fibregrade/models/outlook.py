"""Forecast each provider's optical band by modelling bands as a daily Markov chain."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.functions.dates import shift_days
from fibregrade.functions.scores import score_band
from fibregrade.operators.filters import current_rows, drop_null_rows
from fibregrade.operators.metrics import get_latest_snapshot
from fibregrade.rules import BANDS, DEFAULT_RULES, Rules


def transition_matrix(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> np.ndarray:
    """Estimate daily transition probabilities between `BANDS`, with one row per source band.

    A band with no observed outgoing transitions is treated as an absorbing state.
    """
    day = F.col("snapshot_date")
    window = Window.partitionBy("csp_id").orderBy(day)
    next_band = F.when(
        F.lead(day).over(window) == shift_days(day, 1), F.lead("band").over(window)
    )
    transitions = (
        current_rows(snapshots)
        .groupBy("csp_id", day)
        .agg(score_band(F.max_by("optical_ok_rate", "synced_at"), rules).alias("band"))
        .withColumn("next_band", next_band)
        .filter(F.col("next_band").isNotNull())
        .groupBy("band", "next_band")
        .count()
    )
    counts = np.zeros((len(BANDS), len(BANDS)))
    for from_band, to_band, count in transitions.collect():
        counts[BANDS.index(from_band), BANDS.index(to_band)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def band_outlook(
    snapshots: DataFrame, as_of: date, horizon: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each provider's probability of being green on `horizon`, given its `as_of` band."""
    if horizon < as_of:
        raise ValueError(
            f"the horizon, {horizon}, is before the business date, {as_of}"
        )
    history = drop_null_rows(snapshots, "csp_id").filter(
        F.col("snapshot_date") <= as_of
    )
    days_ahead = F.datediff(F.lit(horizon), "snapshot_date").alias("days_ahead")
    matrix = transition_matrix(history, rules)

    # The lookup stays small: four rows per distinct snapshot date, regardless of provider count.
    day_offsets = [days for (days,) in history.select(days_ahead).distinct().collect()]
    probabilities = [
        {
            "band": band,
            "days_ahead": days,
            "p_green": min(row[BANDS.index("green")], 1.0),
        }
        for days in day_offsets
        for band, row in zip(BANDS, np.linalg.matrix_power(matrix, days))
    ]
    schema = pa.schema(
        {"band": pa.string(), "days_ahead": pa.int32(), "p_green": pa.float64()}
    )
    lookup = snapshots.sparkSession.createDataFrame(
        pa.Table.from_pylist(probabilities, schema)
    )

    latest_bands = get_latest_snapshot(history).select(
        "csp_id",
        F.col("snapshot_date").alias("last_date"),
        score_band(F.col("optical_ok_rate"), rules).alias("band"),
        days_ahead,
    )
    return latest_bands.join(F.broadcast(lookup), ["band", "days_ahead"]).select(
        *latest_bands.columns, "p_green"
    )
