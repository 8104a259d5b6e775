"""Intermediate steps that build the two action lists from pings and complaints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions import dates, records
from fibregrade.operators import (
    areas,
    device_lists,
    filters,
    groups,
    signal,
    ticket_lists,
)
from fibregrade.operators.metrics import get_month_baseline
from fibregrade.operators.ordered import add_row_numbers
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import DEVICE_AREAS_SQL
from fibregrade.plans.fleet import get_optical_track_devices
from fibregrade.plans.period import BUSINESS_DATE
from fibregrade.plans.reports import (
    COHORT_TICKETS,
    TICKETS_WITH_AREA,
    WEAK_DEVICES_SQL,
    cohort_devices_sql,
    weak_devices,
)
from fibregrade.plans.steps.inputs import (
    TRACK_COHORT_SQL,
    service_complaints,
    track_cohort,
)
from fibregrade.rules import DEFAULT_RULES
from fibregrade.sources.warehouse import Warehouse

_DEVICE_COLUMNS = ("csp_id", "device_id", "readings", "mean_dbm", "last_date")


def _devices_sql(condition: str) -> str:
    return f"SELECT {', '.join(_DEVICE_COLUMNS)} FROM {cohort_devices_sql()} WHERE {condition}"


_ELIGIBLE_DEVICES = f"({_devices_sql('is_live AND is_customer')})"


def _get_eligible_devices(
    spark: SparkSession, source_dir: str, as_of: date
) -> DataFrame:
    return signal.live_devices(active_device_pings(spark, source_dir, as_of), as_of)


def require_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pings with a non-null device, date and signal level."""
    return signal.filter_complete_readings(Warehouse(spark, source_dir)["device_pings"])


REQUIRE_PRESENT_SQL = f"SELECT * FROM {sql.READINGS}"


def map_partner(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Map each track A provider to its partner ids in the ping feed."""
    cohort = track_cohort(spark, source_dir, "A", as_of)
    return device_lists.map_partner(cohort, Warehouse(spark, source_dir)["accounts"])


MAP_PARTNER_SQL = f"""
SELECT DISTINCT csp_id, partner_id FROM accounts
WHERE is_active AND partner_id IS NOT NULL AND csp_id IN ({TRACK_COHORT_SQL})
"""


def cohort_pings(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate the window's readings per track A device, before the eligibility filters."""
    return get_optical_track_devices(Warehouse(spark, source_dir), as_of).select(
        *_DEVICE_COLUMNS
    )


COHORT_PINGS_SQL = _devices_sql("true")


def active_device_pings(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the track A devices that belong to active customers."""
    customers = Warehouse(spark, source_dir)["active_customers"]
    return signal.filter_active_customer_devices(
        cohort_pings(spark, source_dir, as_of), customers
    )


ACTIVE_DEVICE_PINGS_SQL = _devices_sql("is_customer")


def live_devices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the track A devices that pass the liveness filter."""
    return signal.live_devices(cohort_pings(spark, source_dir, as_of), as_of)


LIVE_DEVICES_SQL = _devices_sql("is_live")


def rank_devices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank eligible devices per provider, weakest first, without the top-three limit."""
    devices = _get_eligible_devices(spark, source_dir, as_of)
    return add_row_numbers(devices, ["csp_id"], device_lists.WEAKEST_FIRST, "place")


RANK_DEVICES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY csp_id ORDER BY mean_dbm, device_id) AS place
FROM {_ELIGIBLE_DEVICES}
"""


def top_k_per_group(
    spark: SparkSession,
    source_dir: str,
    k: int = DEFAULT_RULES.list_length,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Return each provider's `k` weakest eligible devices, even if their signal is in range."""
    devices = _get_eligible_devices(spark, source_dir, as_of)
    return groups.top_k_per_group(devices, ["csp_id"], device_lists.WEAKEST_FIRST, k)


TOP_K_PER_GROUP_SQL = f"""
SELECT * EXCLUDE (place), place::INT AS list_rank FROM ({RANK_DEVICES_SQL}) WHERE place <= 3
"""


def weak_device_count(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count weak devices per provider, even if none meets the listing threshold."""
    weak_count = F.count_if(signal.is_weak(F.col("mean_dbm"))).alias("weak_n")
    return (
        _get_eligible_devices(spark, source_dir, as_of)
        .groupBy("csp_id")
        .agg(weak_count)
    )


WEAK_DEVICE_COUNT_SQL = f"""
SELECT csp_id, count(*) FILTER (mean_dbm < -25) AS weak_n FROM {_ELIGIBLE_DEVICES} GROUP BY csp_id
"""


def listed_weak_devices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return all devices that qualify for an action list, ignoring the length limit."""
    return device_lists.listed_weak_devices(
        _get_eligible_devices(spark, source_dir, as_of)
    )


LISTED_WEAK_DEVICES_SQL = f"""
SELECT *, round(mean_dbm)::INT AS dbm FROM {_ELIGIBLE_DEVICES} WHERE mean_dbm <= -25.5
"""


def attach_device_address(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Join each device that meets the listing threshold to its service area."""
    addresses = Warehouse(spark, source_dir)["device_addresses"]
    devices = listed_weak_devices(spark, source_dir, as_of).select(
        "device_id", "csp_id", "dbm"
    )
    return areas.attach_device_address(devices, addresses)


ATTACH_DEVICE_ADDRESS_SQL = f"""
SELECT device_id, csp_id, dbm, coalesce(area, '') AS area
FROM ({LISTED_WEAK_DEVICES_SQL}) LEFT JOIN ({DEVICE_AREAS_SQL}) USING (device_id)
"""


def action_item(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Serialize each listed device as the JSON item sent to the page."""
    item = records.action_item(
        **{name: F.col(name) for name in records.LIST_FIELDS["worst"]}
    )
    listed_devices = weak_devices(spark, source_dir, as_of)
    return listed_devices.select("csp_id", "list_rank", F.to_json(item).alias("item"))


ACTION_ITEM_SQL = f"""
SELECT csp_id, list_rank, to_json({{d: device_id, v: dbm, a: area}})::VARCHAR AS item
FROM ({WEAK_DEVICES_SQL})
"""


def ordered_list(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Collect the device list per raw provider id, before case-insensitive deduplication."""
    listed_devices = weak_devices(spark, source_dir, as_of)
    lists = groups.collect_ordered_list(
        listed_devices, ["csp_id", "weak_n"], records.LIST_FIELDS["worst"], "worst"
    )
    return lists.withColumn("worst", F.to_json("worst"))


ORDERED_LIST_SQL = f"""
SELECT csp_id, weak_n,
    to_json(list(struct_pack(device_id, dbm, area) ORDER BY list_rank))::VARCHAR AS worst
FROM ({WEAK_DEVICES_SQL}) GROUP BY csp_id, weak_n
"""


def open_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unresolved service complaints for all providers, regardless of track."""
    return filters.filter_open_complaints(service_complaints(spark, source_dir))


OPEN_COMPLAINTS_SQL = f"SELECT * FROM {sql.SERVICE_ROWS} WHERE resolved_at IS NULL"


def age_days(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each open service complaint's opening time and displayed age in days."""
    age = dates.age_days(F.col("opened_at"), as_of).alias("age_days")
    return open_complaints(spark, source_dir).select(
        "complaint_id", "csp_id", "opened_at", age
    )


AGE_DAYS_SQL = f"""
SELECT complaint_id, csp_id, opened_at, (DATE '2024-01-30' - opened_at::DATE)::INT AS age_days
FROM ({OPEN_COMPLAINTS_SQL})
"""


def cohort_complaints(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return all open service complaints for track B providers."""
    snapshots, complaints = Warehouse(spark, source_dir).read("snapshots", "complaints")
    return ticket_lists.get_cohort_complaints(
        get_month_baseline(snapshots, as_of), complaints, as_of
    )


COHORT_COMPLAINTS_SQL = f"SELECT * FROM {COHORT_TICKETS}"


def rank_tickets(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank open tickets per provider, oldest first, without the top-three limit."""
    tickets = cohort_complaints(spark, source_dir, as_of).drop("connection_id")
    return add_row_numbers(tickets, ["csp_id"], ticket_lists.oldest_first(), "place")


RANK_TICKETS_SQL = f"""
SELECT * EXCLUDE (connection_id),
    row_number() OVER (PARTITION BY csp_id ORDER BY age_days DESC NULLS LAST, complaint_id) AS place
FROM {COHORT_TICKETS}
"""


def _tickets_with_area(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    connections = Warehouse(spark, source_dir)["connections"]
    return ticket_lists.attach_connection(
        cohort_complaints(spark, source_dir, as_of), connections
    )


def attach_connection(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Join each open ticket to every current row of its connection to add the area."""
    columns = "csp_id", "complaint_id", "connection_id", "age_days", "area"
    return _tickets_with_area(spark, source_dir, as_of).select(*columns)


ATTACH_CONNECTION_SQL = f"SELECT * FROM {TICKETS_WITH_AREA}"


def open_ticket_count(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each provider's published backlog size and distinct ticket count."""
    tickets_by_provider = _tickets_with_area(spark, source_dir, as_of).groupBy("csp_id")
    return tickets_by_provider.agg(
        F.count("*").alias("open_n"), F.count_distinct("complaint_id").alias("tickets")
    )


OPEN_TICKET_COUNT_SQL = f"""
SELECT csp_id, count(*) AS open_n, count(DISTINCT complaint_id) AS tickets
FROM {TICKETS_WITH_AREA} GROUP BY csp_id
"""
