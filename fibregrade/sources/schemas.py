"""Declared schemas of the source tables.

Timestamps are in local business time, except `received_utc`. Tables with `is_active` are versioned:
`synced_at` is when a version reached the warehouse, and `is_active` marks the current version.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT, _FLAG = StringType(), BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_versioned_schema(**columns: DataType) -> StructType:
    return _build_schema(**columns, is_active=_FLAG, synced_at=_TIME)


SCHEMAS = {
    "snapshots": _build_versioned_schema(
        csp_id=_TEXT,
        snapshot_date=_DATE,
        lookback_start=_DATE,
        lookback_end=_DATE,
        active_connection_count=_LONG,
        optical_ok_rate=_DOUBLE,
        tat_pass_rate=_DOUBLE,
    ),
    "telemetry": _build_versioned_schema(
        rollup_id=_LONG,
        csp_id=_TEXT,
        signal_date=_DATE,
        optical_numerator=_LONG,
        optical_denominator=_LONG,
    ),
    "complaints": _build_versioned_schema(
        complaint_id=_LONG,
        csp_id=_TEXT,
        connection_id=_LONG,
        primary_class=_TEXT,
        opened_at=_TIME,
        resolved_at=_TIME,
        resolved_within_tat=_FLAG,
    ),
    "connections": _build_versioned_schema(
        connection_id=_LONG, service_address=_TEXT, device_id=_TEXT
    ),
    "accounts": _build_versioned_schema(csp_id=_TEXT, partner_id=_LONG),
    "device_pings": _build_schema(
        partner_id=_LONG,
        device_id=_TEXT,
        date_ist=_DATE,
        hour_ist=_INT,
        optical_avg=_DOUBLE,
        loaded_at=_TIME,
    ),
    "active_customers": _build_schema(device_id=_TEXT),
    "device_addresses": _build_schema(device_id=_TEXT, address=_TEXT, added_time=_TIME),
    "enrollments": _build_schema(csp_id=_TEXT, opt_in_date=_DATE),
    "page_opens": _build_schema(
        open_id=_LONG,
        ts=_TIME,
        url=_TEXT,
        injected_id=_TEXT,
        session_id=_LONG,
        received_utc=_TIME,
    ),
    "live_replies": _build_schema(
        reply_id=_LONG, csp_id=_TEXT, fetched_at=_TIME, body=_TEXT
    ),
}

# Business keys that identify a record across versions. Accounts have no reliable key.
VERSION_KEYS = {
    "snapshots": ("csp_id", "snapshot_date"),
    "telemetry": ("rollup_id",),
    "complaints": ("complaint_id",),
    "connections": ("connection_id",),
}

# Required columns for each source table used by a refresh.
REQUIRED_COLUMNS = {
    "snapshots": ("csp_id", "snapshot_date"),
    "telemetry": ("csp_id", "signal_date"),
    "complaints": ("csp_id", "primary_class"),
    "connections": ("connection_id",),
    "accounts": ("csp_id", "partner_id"),
    "device_pings": ("partner_id", "device_id", "date_ist", "optical_avg"),
    "active_customers": ("device_id",),
    "device_addresses": ("device_id", "address"),
}
REFRESH_SOURCES = tuple(REQUIRED_COLUMNS)

# Source tables used to compute tracks and scores.
METRIC_SOURCES = ("snapshots", "telemetry", "complaints")

# Ingestion timestamp column for each feed.
ARRIVAL_COLUMNS = {
    "telemetry": "synced_at",
    "complaints": "synced_at",
    "device_pings": "loaded_at",
    "page_opens": "received_utc",
}
