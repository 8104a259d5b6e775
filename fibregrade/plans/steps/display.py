"""Steps that derive scorecard values from provider records, each returned with its inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions import dates, display, scores
from fibregrade.operators import metrics
from fibregrade.operators.filters import current_rows, drop_null_rows
from fibregrade.operators.scorecards import score_for_track
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE
from fibregrade.plans.reports import SCORED_RECORDS, scored_records
from fibregrade.plans.scorecards import SCORECARD_SQL, scorecard
from fibregrade.sources.warehouse import Warehouse

_SCORECARDS = f"{SCORED_RECORDS} JOIN ({SCORECARD_SQL}) USING (csp_id)"


def safe_percent(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the optical and SLA percentages with their numerators and denominators."""
    counts_df = scored_records(spark, source_dir, as_of).select(
        "csp_id", *metrics.COUNT_COLUMNS
    )
    return counts_df.withColumns(
        {"optical_pct": metrics.optical_pct(), "sla_pct": metrics.sla_pct()}
    )


SAFE_PERCENT_SQL = f"""
SELECT csp_id, ok_pings, all_pings, sla_ok, sla_tot, optical_pct, sla_pct FROM {_SCORECARDS}
"""


def graded_metric(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the score each provider is graded on, based on its stored track."""
    score = score_for_track(F.col("track")).alias("score")
    return scored_records(spark, source_dir, as_of).select("csp_id", "track", score)


GRADED_METRIC_SQL = f"SELECT csp_id, track, score FROM {_SCORECARDS}"


def score_band(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Assign a colour band to each provider's graded score."""
    band = scores.score_band(F.col("score"))
    return graded_metric(spark, source_dir, as_of).withColumn("band", band)


SCORE_BAND_SQL = f"SELECT csp_id, track, score, band FROM {_SCORECARDS}"


def gap_to_target(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each provider's gap to the target in whole percentage points."""
    gap = scores.gap_to_target(F.col("score"))
    return graded_metric(spark, source_dir, as_of).withColumn("gap", gap)


GAP_TO_TARGET_SQL = f"SELECT csp_id, track, score, gap FROM {_SCORECARDS}"


def progress(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each provider's progress bar value."""
    progress_col = scores.progress(F.col("score"))
    return graded_metric(spark, source_dir, as_of).withColumn("progress", progress_col)


PROGRESS_SQL = f"SELECT csp_id, track, score, progress FROM {_SCORECARDS}"


def format_percent(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each formatted score with its band. A score that rounds up to 80 is still amber."""
    pct_text = display.format_percent(F.col("score"))
    return score_band(spark, source_dir, as_of).withColumn("pct_text", pct_text)


FORMAT_PERCENT_SQL = f"""
SELECT *, coalesce(round(score)::BIGINT::VARCHAR, '—') AS pct_text FROM ({SCORE_BAND_SQL})
"""


def late_count(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count each provider's complaints that were not resolved within the SLA."""
    counts_df = scored_records(spark, source_dir, as_of).select(
        "csp_id", "sla_ok", "sla_tot"
    )
    return counts_df.withColumn(
        "late_n", scores.late_count(F.col("sla_ok"), F.col("sla_tot"))
    )


LATE_COUNT_SQL = f"SELECT csp_id, sla_ok, sla_tot, late_n FROM {_SCORECARDS}"


def format_amount(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Format each provider's ping count for display."""
    counts_df = scored_records(spark, source_dir, as_of).select("csp_id", "all_pings")
    return counts_df.withColumn("pings_text", display.format_amount(F.col("all_pings")))


FORMAT_AMOUNT_SQL = f"""
SELECT csp_id, all_pings, {sql.format_indian_number("all_pings")} AS pings_text FROM {SCORED_RECORDS}
"""


def report_link(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Build the URL of each provider's settlement report."""
    providers_df = scored_records(spark, source_dir, as_of).select("csp_id", "track")
    return providers_df.withColumn(
        "link", display.report_link(F.col("csp_id"), F.col("track"))
    )


REPORT_LINK_SQL = f"""
SELECT csp_id, track, {sql.report_link("csp_id", "track = 'A'")} AS link FROM {SCORED_RECORDS}
"""


def grading_window(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each provider's grading window status as displayed on the day after `as_of`."""
    scorecards_df = scorecard(spark, source_dir, as_of)
    return scorecards_df.select(
        "csp_id", "shown_track", "days_left", "window_days", "in_window"
    )


GRADING_WINDOW_SQL = (
    f"SELECT csp_id, shown_track, days_left, window_days, in_window FROM {_SCORECARDS}"
)


def billing_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest snapshot date per provider and billing cycle."""
    start, end = dates.billing_cycle(F.col("snapshot_date"))
    return (
        drop_null_rows(
            current_rows(Warehouse(spark, source_dir)["snapshots"]), "snapshot_date"
        )
        .groupBy("csp_id", start.alias("cycle_start"), end.alias("cycle_end"))
        .agg(F.max("snapshot_date").alias("last_snapshot"))
    )


BILLING_CYCLE_SQL = f"""
SELECT csp_id, (cycle_end - INTERVAL 1 MONTH)::DATE + 1 AS cycle_start, cycle_end,
    max(snapshot_date) AS last_snapshot
FROM (SELECT *, {sql.cycle_end("snapshot_date")} AS cycle_end FROM snapshots)
WHERE is_active AND snapshot_date IS NOT NULL GROUP BY ALL
"""


def days_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the days from a provider's last snapshot in each cycle to the cycle end."""
    remaining_days = dates.days_left(F.col("last_snapshot"))
    return billing_cycle(spark, source_dir).withColumn("days_left", remaining_days)


DAYS_LEFT_SQL = f"""
SELECT *, (cycle_end - last_snapshot)::INT AS days_left FROM ({BILLING_CYCLE_SQL})
"""


def cycle_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's billing cycles with their display labels."""
    label = display.cycle_label(F.col("cycle_start"), F.col("cycle_end"))
    return billing_cycle(spark, source_dir).withColumn("cycle_label", label)


CYCLE_LABEL_SQL = f"""
SELECT *, {sql.format_day_month("cycle_start")} || ' से ' || {sql.format_day_month("cycle_end")} || ' तक'
    AS cycle_label
FROM ({BILLING_CYCLE_SQL})
"""
