"""Reports on device fleet health and repair priorities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.operators import areas, device_lists, fleet, localities, metrics, signal
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import DEVICE_AREAS_SQL
from fibregrade.plans.period import BUSINESS_DATE, FOLLOW_UP_DATE
from fibregrade.plans.reports import cohort_devices_sql, listed_devices_sql
from fibregrade.rules import Cycle
from fibregrade.sources.warehouse import Warehouse

_DAILY_SIGNAL = f"""(
    SELECT device_id, date_ist, avg(optical_avg) AS dbm FROM {sql.READINGS} GROUP BY ALL
)"""


def device_signal(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each device's mean signal over the window, with weak, live and customer flags."""
    tables = Warehouse(spark, source_dir).read("device_pings", "active_customers")
    return signal.compute_device_signal(*tables, as_of)


DEVICE_SIGNAL_SQL = f"""
SELECT partner_id, device_id, count(*) AS readings, avg(optical_avg) AS mean_dbm,
    max(date_ist) AS last_date, mean_dbm < -25 AS is_weak,
    last_date >= DATE '2024-01-27' AS is_live,
    coalesce(device_id IN (SELECT device_id FROM active_customers), false) AS is_customer
FROM {sql.READINGS} WHERE partner_id IS NOT NULL AND date_ist >= DATE '2024-01-15'
GROUP BY partner_id, device_id
"""


def get_optical_track_devices(tables: Warehouse, as_of: date) -> DataFrame:
    """Aggregate signal over the window for all track A devices, before eligibility filtering."""
    ping_measures = signal.build_ping_measures(tables["device_pings"])
    baseline = metrics.get_month_baseline(tables["snapshots"], as_of)
    return device_lists.aggregate_cohort_pings(
        baseline, tables["accounts"], ping_measures, as_of
    )


def stale_weak_devices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find weak devices excluded from repair lists by the liveness and active-customer filters."""
    warehouse = Warehouse(spark, source_dir)
    devices = get_optical_track_devices(warehouse, as_of)
    return device_lists.stale_weak_devices(
        devices, warehouse["active_customers"], as_of
    )


STALE_WEAK_DEVICES_SQL = f"""
WITH devices AS MATERIALIZED {cohort_devices_sql()}
SELECT csp_id, device_id, mean_dbm, last_date,
    CASE WHEN is_live THEN 'churned' WHEN is_customer THEN 'silent' ELSE 'churned_and_silent' END
        AS reason,
    list_rank IS NOT NULL AS would_list
FROM devices LEFT JOIN {listed_devices_sql("devices", kept="true")} USING (csp_id, device_id)
WHERE mean_dbm < -25 AND NOT (is_live AND is_customer)
"""


def repair_plan(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find the fewest devices each track A provider must repair to reach the target score."""
    warehouse = Warehouse(spark, source_dir)
    devices = get_optical_track_devices(warehouse, as_of)
    eligible = device_lists.filter_eligible_devices(
        devices, warehouse["active_customers"], as_of
    )
    return device_lists.repair_plan(eligible)


REPAIR_PLAN_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER queue AS step, sum(readings) OVER provider AS all_n,
        sum(readings - bad_readings) OVER provider + sum(bad_readings) OVER queue AS good_after
    FROM {cohort_devices_sql()} WHERE is_live AND is_customer
    WINDOW provider AS (PARTITION BY csp_id),
        queue AS (PARTITION BY csp_id ORDER BY bad_readings DESC, device_id)
)
SELECT csp_id, step::INT AS step_no, device_id, bad_readings,
    {sql.percent("good_after", "all_n")} AS pct_after
FROM steps WHERE 5 * (good_after - bad_readings) < 4 * all_n
"""


def weak_list_follow_up(
    spark: SparkSession,
    source_dir: str,
    listed_on: date = FOLLOW_UP_DATE,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Report the outcome for each device that was on a repair list on `listed_on`."""
    tables = Warehouse(spark, source_dir).read(
        "snapshots", "accounts", "device_pings", "active_customers"
    )
    return device_lists.weak_list_follow_up(*tables, listed_on, as_of)


WEAK_LIST_FOLLOW_UP_SQL = f"""
SELECT csp_id, list_rank, device_id, dbm, recent_dbm,
    CASE WHEN recent_dbm IS NULL THEN 'silent' WHEN recent_dbm < -25 THEN 'still_weak'
        ELSE 'fixed' END AS outcome
FROM {listed_devices_sql(cohort_devices_sql("2024-01-18", known="loaded_at < DATE '2024-01-19'"))}
LEFT JOIN (
    SELECT device_id, avg(optical_avg) AS recent_dbm FROM device_pings
    WHERE date_ist >= DATE '2024-01-27' GROUP BY device_id
) USING (device_id)
"""


def weak_spells(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find runs of consecutive weak-signal days per device and classify how each run ended."""
    return fleet.weak_spells(Warehouse(spark, source_dir)["device_pings"], as_of)


WEAK_SPELLS_SQL = f"""
WITH daily AS MATERIALIZED {_DAILY_SIGNAL}, weak AS (SELECT * FROM daily WHERE dbm < -25),
starts AS (
    SELECT device_id, date_ist AS first_date FROM weak w
    ANTI JOIN weak eve ON eve.device_id = w.device_id AND eve.date_ist = w.date_ist - 1
), spells AS (
    SELECT w.device_id, first_date, max(date_ist) AS last_date, count(*)::INT AS spell_days,
        min(dbm) AS worst_dbm
    FROM weak w ASOF JOIN starts s ON s.device_id = w.device_id AND w.date_ist >= s.first_date
    GROUP BY ALL
)
SELECT s.*, CASE WHEN morrow.dbm IS NOT NULL THEN 'recovered'
    WHEN last_date >= DATE '2024-01-30' THEN 'ongoing' ELSE 'went_silent' END AS ending
FROM spells s
LEFT JOIN daily morrow ON morrow.device_id = s.device_id AND morrow.date_ist = last_date + 1
"""


def device_silences(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find reporting gaps longer than a day for active customers' devices."""
    tables = Warehouse(spark, source_dir).read("device_pings", "active_customers")
    return fleet.device_silences(*tables, as_of)


DEVICE_SILENCES_SQL = f"""
SELECT device_id, taken_at AS last_seen,
    lead(taken_at) OVER (PARTITION BY device_id ORDER BY taken_at) AS back_at,
    date_diff('hour', taken_at, coalesce(back_at, TIMESTAMP '2024-01-31')) AS silent_hours, last_dbm
FROM (
    SELECT device_id, taken_at, min(optical_avg) AS last_dbm
    FROM {sql.TIMESTAMPED_READINGS} SEMI JOIN active_customers USING (device_id)
    WHERE taken_at < TIMESTAMP '2024-01-31' GROUP BY ALL
)
QUALIFY silent_hours > 24
"""


def signal_drift(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Fit a linear trend to each device's daily signal and extrapolate to the end of the cycle."""
    pings = Warehouse(spark, source_dir)["device_pings"]
    return fleet.compute_signal_drift(pings, as_of, Cycle.holding(as_of).end)


SIGNAL_DRIFT_SQL = f"""
WITH medians AS (
    SELECT device_id, date_ist - DATE '2024-01-15' AS x, median(optical_avg) AS y
    FROM {sql.READINGS} WHERE x BETWEEN 0 AND 15 GROUP BY ALL
), normal_equations AS (
    SELECT device_id, count(*) AS points, sum(y) * sum(x * x) - sum(x) * sum(x * y) AS base,
        points * sum(x * y) - sum(x) * sum(y) AS rise,
        points * sum(x * x) - sum(x) * sum(x) AS determinant
    FROM medians GROUP BY device_id HAVING points >= 2
)
SELECT device_id, points, base / determinant AS start_dbm,
    (base + 15 * rise) / determinant AS today_dbm, (base + 31 * rise) / determinant AS cycle_end_dbm
FROM normal_equations
"""


def area_hotspots(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank localities within each pincode by weak device count, across all partners."""
    warehouse = Warehouse(spark, source_dir)
    devices = signal.get_in_service_devices(
        *warehouse.read("device_pings", "active_customers"), as_of
    )
    return fleet.rank_area_hotspots(
        devices, areas.device_areas(warehouse["device_addresses"])
    )


AREA_HOTSPOTS_SQL = f"""
WITH areas AS (
    SELECT coalesce(a.pincode, '') AS pincode, coalesce(lower(a.locality), '') AS locality,
        count(*) AS devices, count(*) FILTER (is_weak) AS weak_n,
        count(DISTINCT partner_id) AS partners, weak_n / devices * 100 AS weak_pct,
        min(mean_dbm) AS worst_dbm
    FROM ({DEVICE_SIGNAL_SQL}) LEFT JOIN ({DEVICE_AREAS_SQL}) a USING (device_id)
    WHERE is_live AND is_customer GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY pincode ORDER BY weak_n DESC, devices, locality))::INT
    AS rank_in_pincode
FROM areas
"""


def matched_area_hotspots(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank area hotspots after mapping locality spellings to canonical names."""
    warehouse = Warehouse(spark, source_dir)
    devices = signal.get_in_service_devices(
        *warehouse.read("device_pings", "active_customers"), as_of
    )
    device_areas = localities.get_canonical_device_areas(
        *warehouse.read("device_addresses", "connections")
    )
    return fleet.rank_area_hotspots(devices, device_areas)


def area_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect area-wide faults, such as fibre cuts, where most devices turn weak on the same day."""
    return fleet.area_faults(
        *Warehouse(spark, source_dir).read("device_pings", "device_addresses")
    )


AREA_FAULTS_SQL = f"""
WITH daily AS MATERIALIZED {_DAILY_SIGNAL}
SELECT lower(a.area) AS area, today.date_ist AS fault_date, count(*) AS at_risk,
    count(*) FILTER (today.dbm < -25) AS turned_weak,
    avg(eve.dbm - today.dbm) FILTER (today.dbm < -25) AS mean_drop
FROM daily today JOIN daily eve USING (device_id) JOIN ({DEVICE_AREAS_SQL}) a USING (device_id)
WHERE eve.date_ist = today.date_ist - 1 AND eve.dbm >= -25 AND locality IS NOT NULL
GROUP BY 1, 2 HAVING turned_weak >= 3 AND 2 * turned_weak >= at_risk
"""


def signal_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate optical power quantiles for each partner and for the whole network."""
    return fleet.estimate_signal_quantiles(Warehouse(spark, source_dir)["device_pings"])


def reporting_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct devices per partner and day over the liveness and optical windows."""
    return fleet.estimate_reporting_devices(
        Warehouse(spark, source_dir)["device_pings"]
    )
