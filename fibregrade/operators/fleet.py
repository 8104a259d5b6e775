"""Device fleet health metrics over time and by neighbourhood.

Window functions run over one row per device and date, so partition size is bounded by the date range.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fibregrade.functions.dates import hour_number, hour_start, shift_days
from fibregrade.functions.scores import safe_percent
from fibregrade.operators import signal
from fibregrade.operators.areas import device_areas
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import filter_date_range, drop_null_rows
from fibregrade.operators.ordered import compute_exact_median, add_row_numbers
from fibregrade.rules import DEFAULT_RULES, Rules

REPORTING_GAP_HOURS = 24

# Minimum count and fraction of an area's devices that must turn weak on one day to flag a fault.
FAULT_MIN_DEVICES = 3
FAULT_MIN_SHARE = 0.5

# A KLL sketch of this size has a rank error of about 0.15%.
SIGNAL_SKETCH_SIZE = 2000
SIGNAL_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Device HLL sketches have 2^14 registers, for a standard error of about 0.8%.
DEVICE_SKETCH_BITS = 14


def _device_date_window() -> WindowSpec:
    return Window.partitionBy("device_id").orderBy("date_ist")


def weak_spells(
    pings: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each device's runs of consecutive weak-signal days and classify how each run ended."""
    day = F.col("date_ist")
    end_status = (
        F.when(F.col("heard_next_day"), "recovered")
        .when(F.col("last_date") >= as_of, "ongoing")
        .otherwise("went_silent")
    )
    return (
        signal.aggregate_daily_signal(pings)
        .withColumn(
            "heard_next_day",
            F.lead(day).over(_device_date_window()) == shift_days(day, 1),
        )
        .filter(signal.is_weak(F.col("dbm"), rules))
        .withColumn(
            "spell", F.unix_date(day) - F.row_number().over(_device_date_window())
        )
        .groupBy("device_id", "spell")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").cast("int").alias("spell_days"),
            F.min("dbm").alias("worst_dbm"),
            F.max_by("heard_next_day", day).alias("heard_next_day"),
        )
        .withColumn("ending", end_status)
        .drop("spell", "heard_next_day")
    )


def device_silences(
    pings: DataFrame, active_customers: DataFrame, as_of: date
) -> DataFrame:
    """Find reporting gaps over 24 hours on active customers' devices, up to the end of `as_of`.

    Such gaps always cross a date boundary, so only each date's first and last hour are needed.
    """
    day = F.col("date_ist")
    last_hour = F.col("last_hour")
    last_seen = hour_number(day, last_hour)
    next_seen = F.lead(hour_number(day, F.col("first_hour"))).over(
        _device_date_window()
    )
    cutoff_hour = hour_number(F.lit(as_of + timedelta(days=1)), F.lit(0))
    gaps = (
        signal.aggregate_hourly_signal(pings.filter(day <= as_of))
        .withColumn("last_dbm", F.get("levels", last_hour))
        .withColumn("back", next_seen)
        .select(
            "device_id",
            hour_start(last_seen).alias("last_seen"),
            hour_start(F.col("back")).alias("back_at"),
            (F.coalesce("back", cutoff_hour) - last_seen).alias("silent_hours"),
            "last_dbm",
        )
        .filter(F.col("silent_hours") > REPORTING_GAP_HOURS)
    )
    return signal.filter_active_customer_devices(gaps, active_customers)


def compute_signal_drift(
    pings: DataFrame, as_of: date, horizon: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a least-squares line to each device's daily medians and evaluate it at `as_of` and `horizon`.

    Medians make the fit robust to outliers such as 0 or -99. Fitted values use raw sums and a single
    division, which loses less precision than going through a rounded slope and intercept.
    """
    start_date = rules.window_start(as_of)
    readings = filter_date_range(
        signal.filter_complete_readings(pings), "date_ist", start_date, as_of
    )
    num_points, y = F.count("*"), F.col("median")

    def predict_dbm(day: date) -> Column:
        x = F.datediff("date_ist", F.lit(day)).cast("bigint")
        numerator = F.sum(y) * F.sum(x * x) - F.sum(x) * F.sum(x * y)
        return F.try_divide(numerator, num_points * F.sum(x * x) - F.sum(x) * F.sum(x))

    return (
        compute_exact_median(readings, ["device_id", "date_ist"], "optical_avg")
        .groupBy("device_id")
        .agg(
            num_points.alias("points"),
            predict_dbm(start_date).alias("start_dbm"),
            predict_dbm(as_of).alias("today_dbm"),
            predict_dbm(horizon).alias("cycle_end_dbm"),
        )
        .filter(F.col("points") >= 2)
    )


def estimate_signal_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate optical signal quantiles per partner and for the whole network.

    Pings are aggregated once into per-partner sketches, which are merged for the network level.
    """
    scope = F.when(F.col("partner_id").isNull(), "network").otherwise("partner")
    return (
        drop_null_rows(pings, "partner_id", "optical_avg")
        .groupBy("partner_id")
        .agg(F.kll_sketch_agg_double("optical_avg", SIGNAL_SKETCH_SIZE).alias("sketch"))
        .rollup("partner_id")
        .agg(F.kll_merge_agg_double("sketch", SIGNAL_SKETCH_SIZE).alias("sketch"))
        .select(
            scope.alias("scope"),
            "partner_id",
            F.kll_sketch_get_n_double("sketch").alias("readings"),
            *[
                F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
                for name, quantile in SIGNAL_QUANTILES.items()
            ],
        )
    )


def estimate_reporting_devices(
    pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct devices per partner and date over the liveness and optical windows.

    The rolling windows merge one fixed-size HLL sketch per date instead of individual device ids.
    """
    partner_window = Window.partitionBy("partner_id").orderBy(F.unix_date("date_ist"))

    def estimate_rolling_count(days: int) -> Column:
        merged = F.hll_union_agg("devices").over(partner_window.rangeBetween(-days, 0))
        return F.hll_sketch_estimate(merged)

    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), DEVICE_SKETCH_BITS)
    return (
        drop_null_rows(pings, *signal.DEVICE_DAY_KEYS, "optical_avg")
        .groupBy("partner_id", "date_ist")
        .agg(F.count("*").alias("readings"), sketch.alias("devices"))
        .withColumns(
            {
                "live_devices": estimate_rolling_count(rules.weak_liveness_days),
                "window_devices": estimate_rolling_count(rules.optical_window_days),
            }
        )
        .drop("devices")
    )


def rank_area_hotspots(
    devices: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate devices by locality and rank each pincode's localities by weak device count.

    `devices` comes from `signal.get_in_service_devices`. `locations` maps each device to its
    `pincode` and `locality`.
    """
    area_stats = (
        skew_safe_join(devices, locations, "device_id", how="left")
        .fillna("", ["pincode", "locality"])
        .groupBy("pincode", F.lower("locality").alias("locality"))
        .agg(
            F.count("*").alias("devices"),
            F.count_if(signal.is_weak(F.col("mean_dbm"), rules)).alias("weak_n"),
            F.count_distinct("partner_id").alias("partners"),
            F.min("mean_dbm").alias("worst_dbm"),
        )
    )
    ranked = add_row_numbers(
        area_stats, ["pincode"], [F.desc("weak_n"), "devices", "locality"], "rank"
    )
    return ranked.select(
        "pincode",
        "locality",
        "devices",
        "weak_n",
        "partners",
        safe_percent(F.col("weak_n"), F.col("devices")).alias("weak_pct"),
        "worst_dbm",
        F.col("rank").cast("int").alias("rank_in_pincode"),
    )


def area_faults(
    pings: DataFrame, device_addresses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect days when at least half of an area's healthy devices turned weak, e.g. a fibre cut."""
    day = F.col("date_ist")
    dbm = F.col("dbm")
    prev_dbm = F.col("earlier_dbm")
    is_consecutive = F.lag(day).over(_device_date_window()) == shift_days(day, -1)
    at_risk = (
        signal.aggregate_daily_signal(pings)
        .withColumn(
            "earlier_dbm",
            F.when(is_consecutive, F.lag(dbm).over(_device_date_window())),
        )
        .filter(~signal.is_weak(prev_dbm, rules))
    )
    # Devices without a locality get a null area and never count as a signal drop. Filtering them
    # out instead would make Spark parse each address again to evaluate the filter.
    area = F.when(F.col("locality").isNotNull(), F.lower("area")).alias("area")
    signal_drop = F.when(
        F.col("area").isNotNull() & signal.is_weak(dbm, rules), prev_dbm - dbm
    )
    degraded_count = F.col("turned_weak")
    return (
        at_risk.join(
            device_areas(device_addresses).select("device_id", area), "device_id"
        )
        .groupBy("area", day.alias("fault_date"))
        .agg(
            F.count("*").alias("at_risk"),
            F.count(signal_drop).alias("turned_weak"),
            F.avg(signal_drop).alias("mean_drop"),
        )
        .filter(
            (degraded_count >= FAULT_MIN_DEVICES)
            & (degraded_count >= FAULT_MIN_SHARE * F.col("at_risk"))
        )
    )
