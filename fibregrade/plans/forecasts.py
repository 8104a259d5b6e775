"""Estimates and predictions. Models are trained on one period and scored on a later one."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.models import (
    area_effects,
    cycle_pass,
    device_weakening,
    late_resolution,
    outlook,
    segments,
    uplift,
)
from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.settlement import compute_cycle_grades
from fibregrade.operators.signal import get_in_service_devices
from fibregrade.plans.period import BUSINESS_DATE, SETTLED_CYCLE
from fibregrade.plans.reports import scored_records
from fibregrade.rules import Cycle
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse


def area_adjusted_signal(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Estimate each partner's optical power, controlling for area effects.

    This separates poor maintenance from poor shared fibre.
    """
    warehouse = Warehouse(spark, source_dir)
    devices = get_in_service_devices(
        *warehouse.read("device_pings", "active_customers"), as_of
    )
    return area_effects.area_adjusted_signal(devices, warehouse["device_addresses"])


def band_outlook(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Estimate each provider's probability of ending this cycle in the green optical band."""
    snapshots = Warehouse(spark, source_dir)["snapshots"]
    return outlook.band_outlook(snapshots, as_of, Cycle.holding(as_of).end)


def late_resolution_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Train the late-resolution model on earlier months and score this month's complaints."""
    complaints = late_resolution.labelled_complaints(
        Warehouse(spark, source_dir)["complaints"]
    )
    is_training = F.col("opened_at") < as_of.replace(day=1)
    model_folder = OutputFolder.at(spark, output_dir)
    late_resolution.train(complaints.filter(is_training), model_folder)
    predictions = late_resolution.score(complaints.filter(~is_training), model_folder)
    return predictions.select("complaint_id", "was_late", "p_late")


def cycle_pass_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cycle_end: date = SETTLED_CYCLE.end,
) -> DataFrame:
    """Train on the previous cycle and predict which providers will meet the pass threshold.

    Features are computed as of the first day of the month in which each cycle ends.
    """
    facts = Warehouse(spark, source_dir).read(*METRIC_SOURCES)

    def build_dataset(cycle: Cycle) -> tuple[DataFrame, DataFrame]:
        labels = compute_cycle_grades(*facts, cycle).select("csp_id", "passed")
        return labels, cycle_pass.provider_features(*facts, cycle.end.replace(day=1))

    cycle = Cycle(cycle_end)
    model_folder = OutputFolder.at(spark, output_dir)
    cycle_pass.train(*build_dataset(cycle.previous), model_folder)
    return cycle_pass.score(*build_dataset(cycle), model_folder)


def device_weakening_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Predict which healthy devices will turn weak within a week.

    Score the week ending on `as_of` with a model trained on the preceding week.
    """
    pings = Warehouse(spark, source_dir)["device_pings"]
    week = timedelta(days=device_weakening.WEEK_DAYS)
    model_folder = OutputFolder.at(spark, output_dir)
    device_weakening.train(
        device_weakening.healthy_devices(pings, as_of - 2 * week), model_folder
    )
    devices = drop_null_rows(
        device_weakening.healthy_devices(pings, as_of - week), "turned_weak"
    )
    return device_weakening.score(devices, model_folder)


def provider_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Cluster providers into four segments by signal, service and size.

    Segments allow finer campaign targeting than tracks alone.
    """
    records = scored_records(spark, source_dir, as_of)
    return segments.provider_segments(records, OutputFolder.at(spark, output_dir))


def bonus_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the uplift attributable to the bonus by provider type, to target invitations."""
    return uplift.bonus_uplift(
        *Warehouse(spark, source_dir).read(*METRIC_SOURCES, "enrollments")
    )
