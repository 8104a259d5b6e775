"""Predict the probability that a device that is healthy this week has a weak signal next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.models.logistic import LogisticModel, clamp
from fibregrade.operators import signal
from fibregrade.operators.filters import filter_date_range, drop_null_rows
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder

# In order of complexity: the margin above the weak-signal threshold, a term that grows quickly near
# it, then the drift and the fraction of weak readings. The feature set is selected during training.
FEATURES = ("margin", "closeness", "drift", "weak_share")
FEATURE_SETS = (FEATURES[:1], FEATURES[:2], FEATURES)

WEEK_DAYS = 7

# Daily exponential decay of a reading's weight, so that drift is detected early.
DAILY_DECAY = 0.7

# Readings further than this from the threshold add no information on risk, or are sensor faults.
_PLAUSIBLE_MARGIN_DB = 8.0


def healthy_devices(
    pings: DataFrame, cutoff_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return devices that were healthy in the week ending on `cutoff_date`, with their `FEATURES`.

    Features use only that week's readings. The label `turned_weak` comes from the following week,
    and is null if there are no readings for it.
    """
    week = timedelta(days=WEEK_DAYS)
    readings = filter_date_range(
        signal.filter_complete_readings(pings),
        "date_ist",
        cutoff_date - week + timedelta(days=1),
        cutoff_date + week,
    )
    signal_dbm = F.col("optical_avg")
    day_offset = F.datediff("date_ist", F.lit(cutoff_date))
    weight = F.when(day_offset <= 0, F.pow(DAILY_DECAY, -day_offset))
    margin = clamp(signal_dbm - rules.weak_dbm_floor, _PLAUSIBLE_MARGIN_DB)
    return (
        readings.groupBy("device_id")
        .agg(
            signal.is_weak(F.avg(F.when(day_offset <= 0, signal_dbm)), rules).alias(
                "was_weak"
            ),
            signal.is_weak(F.avg(F.when(day_offset > 0, signal_dbm)), rules).alias(
                "turned_weak"
            ),
            (F.sum(weight * margin) / F.sum(weight)).alias("margin"),
            F.avg(F.when(day_offset <= 0, margin)).alias("drift"),
            F.avg(F.when(day_offset <= 0, (margin < 0).cast("int"))).alias(
                "weak_share"
            ),
        )
        .filter(~F.col("was_weak"))
        .withColumn("closeness", 1 / (1 + F.exp("margin")))
        .withColumn("drift", F.col("margin") - F.col("drift"))
        .drop("was_weak")
    )


def train(devices: DataFrame, model_folder: OutputFolder) -> None:
    """Train on the labelled rows from `healthy_devices`, and publish the model."""
    labelled_devices = drop_null_rows(devices, "turned_weak")
    model = LogisticModel.fit_best(labelled_devices, "turned_weak", FEATURE_SETS)
    with model_folder.publish() as draft:
        model.save(draft)


def score(devices: DataFrame, model_folder: OutputFolder) -> DataFrame:
    """Add `p_weak` to the output of `healthy_devices`, and drop the feature columns."""
    probability = LogisticModel.load(model_folder.current()).probability()
    return devices.withColumn("p_weak", probability).drop(*FEATURES)
