"""Optical signal levels per device.

The ping feed is by far the largest table and can be heavily skewed towards one partner, so pings
are always pre-aggregated per device, or per device and date, before any join or window function.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import HOURS_PER_DAY, hour_number
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import drop_null_rows, filter_trailing_days
from fibregrade.rules import DEFAULT_RULES, Rules

DEVICE_DAY_KEYS = ("partner_id", "device_id", "date_ist")


def is_weak(dbm: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a signal level is strictly below the weak signal threshold."""
    return dbm < rules.weak_dbm_floor


def is_live(as_of: date, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a device's latest reading (`last_date`) is recent enough to be reliable."""
    return F.col("last_date") >= rules.live_since(as_of)


def has_valid_hour() -> Column:
    """Check whether a ping's hour is between 0 and 23."""
    return F.col("hour_ist").between(0, HOURS_PER_DAY - 1)


def ping_hour() -> Column:
    """Return the hour index for a ping's date and hour."""
    return hour_number(F.col("date_ist"), F.col("hour_ist"))


def build_ping_measures(pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert each ping with non-null keys to additive measures for `add_tallies`."""
    dbm = F.col("optical_avg")
    return drop_null_rows(pings, *DEVICE_DAY_KEYS).select(
        *DEVICE_DAY_KEYS,
        F.lit(1).cast("bigint").alias("pings"),
        dbm.isNotNull().cast("bigint").alias("readings"),
        F.zeroifnull((~is_weak(dbm, rules)).cast("bigint")).alias("in_range"),
        dbm.alias("sum_dbm"),
        dbm.alias("min_dbm"),
    )


def measure_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up ping measures."""
    sums = [
        F.sum(name).alias(name) for name in ("pings", "readings", "in_range", "sum_dbm")
    ]
    return [*sums, F.min("min_dbm").alias("min_dbm")]


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate ping measures per partner, device and date. The result can be re-aggregated."""
    return tallies.groupBy(*DEVICE_DAY_KEYS).agg(*measure_aggs())


def mean_dbm() -> Column:
    """Return the arithmetic mean of the aggregated readings, or null if there are none."""
    return F.try_divide("sum_dbm", "readings")


def aggregate_signal(signal: DataFrame, *keys: str) -> DataFrame:
    """Aggregate signal rows by `keys` into counts, `mean_dbm` and `last_date`."""
    sums = [F.sum(name).alias(name) for name in ("readings", "in_range", "sum_dbm")]
    aggregated = signal.groupBy(*keys).agg(*sums, F.max("last_date").alias("last_date"))
    return aggregated.withColumn("mean_dbm", mean_dbm())


def aggregate_window_signal(
    tallies: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate measures to one row per partner and device with a reading in the optical window."""
    recent = filter_trailing_days(tallies, "date_ist", rules.optical_window_days, as_of)
    readings = drop_null_rows(recent, "sum_dbm").withColumnRenamed(
        "date_ist", "last_date"
    )
    return aggregate_signal(readings, "partner_id", "device_id")


def compute_recent_signal(
    pings: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `aggregate_window_signal` directly from raw pings."""
    return aggregate_window_signal(build_ping_measures(pings, rules), as_of, rules)


def live_devices(
    signal: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to devices that still report, so inactive ones do not keep showing a stale level."""
    return signal.filter(is_live(as_of, rules))


def filter_active_customer_devices(
    df: DataFrame, active_customers: DataFrame
) -> DataFrame:
    """Filter per-device rows to active customers. Duplicate customer rows do not cause fan-out."""
    customers = active_customers.select("device_id").distinct()
    return df.join(customers, "device_id", "left_semi").select(*df.columns)


def flag_customers(df: DataFrame, active_customers: DataFrame) -> DataFrame:
    """Add `is_customer` to per-device rows."""
    customers = active_customers.select(
        "device_id", F.lit(True).alias("is_customer")
    ).distinct()
    return skew_safe_join(df, customers, "device_id", how="left").fillna(
        {"is_customer": False}
    )


def compute_device_signal(
    pings: DataFrame,
    active_customers: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each device's mean signal level with its weak, live and active customer flags."""
    return flag_customers(
        compute_recent_signal(pings, as_of, rules), active_customers
    ).select(
        "partner_id",
        "device_id",
        "readings",
        "mean_dbm",
        "last_date",
        is_weak(F.col("mean_dbm"), rules).alias("is_weak"),
        is_live(as_of, rules).alias("is_live"),
        "is_customer",
    )


def get_in_service_devices(
    pings: DataFrame,
    active_customers: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return `mean_dbm` per partner and device for the live devices of active customers."""
    live = live_devices(compute_recent_signal(pings, as_of, rules), as_of, rules)
    return filter_active_customer_devices(live, active_customers).select(
        "partner_id", "device_id", "mean_dbm"
    )


def filter_complete_readings(pings: DataFrame) -> DataFrame:
    """Filter to pings with a non-null device, date and signal level. The partner may be null."""
    return drop_null_rows(pings, "device_id", "date_ist", "optical_avg")


def aggregate_daily_signal(pings: DataFrame) -> DataFrame:
    """Return each device's mean signal level, `dbm`, for each date with a reading."""
    by_device_day = filter_complete_readings(pings).groupBy("device_id", "date_ist")
    return by_device_day.agg(F.avg("optical_avg").alias("dbm"))


def aggregate_hourly_signal(pings: DataFrame) -> DataFrame:
    """Build a `levels` array per device and date with each hour's minimum reading, null if none.

    Using one aggregate per hour keeps the row size fixed regardless of how often a device reports,
    and shuffles each device-day as a single row.
    """
    hour = F.col("hour_ist")
    dbm = F.col("optical_avg")
    hourly_mins = [F.min(F.when(hour == h, dbm)) for h in range(HOURS_PER_DAY)]
    by_device_day = (
        filter_complete_readings(pings)
        .filter(has_valid_hour())
        .groupBy("device_id", "date_ist")
    )
    return by_device_day.agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.array(*hourly_mins).alias("levels"),
    )
