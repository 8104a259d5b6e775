"""Derive coarse areas from JSON addresses so that published tables never contain raw addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.json import json_field, parse_json_safe
from fibregrade.functions.values import (
    blank_to_null,
    compact_parts,
    coalesce_non_blank,
    join_parts,
)
from fibregrade.operators.filters import current_rows, drop_null_rows
from fibregrade.operators.groups import get_max_row_per_key
from fibregrade.operators.ordered import OrderedGroups

# Separator between the locality and the place in a published area.
AREA_SEPARATOR = " · "

# Address lines have the format "house, locality, street", so segment 2 identifies no household.
LOCALITY_PIECE = 2


def address_segment(address_line: Column, position: int) -> Column:
    """Return the comma-separated segment at 1-based `position`, or an empty string if missing."""
    return F.split_part(address_line, F.lit(","), F.lit(position))


def parse_address_fields(df: DataFrame, address_col: str) -> DataFrame:
    """Replace a JSON address column with `locality`, `city` and `pincode` (null if malformed)."""
    address_json = F.col(address_col)
    address_line = json_field(address_json, "address")
    return df.withColumn(address_col, parse_json_safe(address_json)).select(
        *[column for column in df.columns if column != address_col],
        blank_to_null(address_segment(address_line, LOCALITY_PIECE)).alias("locality"),
        json_field(address_json, "city").alias("city"),
        json_field(address_json, "pincode").alias("pincode"),
    )


def with_coarse_area(df: DataFrame, address_col: str, use_city: bool) -> DataFrame:
    """Replace a JSON address column with `locality`, `place` and their concatenation, `area`.

    `place` is the city if `use_city` is set and a city is present, and the pincode otherwise.
    """
    place = (
        coalesce_non_blank(F.col("city"), F.col("pincode"))
        if use_city
        else F.col("pincode")
    )
    area = join_parts(compact_parts(F.col("locality"), place), AREA_SEPARATOR)
    with_area = parse_address_fields(df, address_col).withColumns(
        {"place": place, "area": area}
    )
    return with_area.drop("city", "pincode")


def line_areas(connections: DataFrame) -> DataFrame:
    """Return the area of every current connection row, including duplicates."""
    current = current_rows(connections).select(
        "connection_id", "synced_at", "service_address"
    )
    return with_coarse_area(current, "service_address", use_city=True)


def connection_areas(connections: DataFrame) -> DataFrame:
    """Return the area of each current connection version, deduplicated."""
    return line_areas(connections).dropDuplicates(["connection_id", "synced_at"])


def latest_address(device_addresses: DataFrame) -> DataFrame:
    """Return each device's latest non-null address, even if it is malformed."""
    non_null = drop_null_rows(device_addresses, "device_id", "address")
    return get_max_row_per_key(non_null, ["device_id"], ["added_time", "address"])


def device_areas(device_addresses: DataFrame) -> DataFrame:
    """Return the `locality`, `pincode` and `area` of each device's latest address."""
    latest = latest_address(device_addresses).select("device_id", "address")
    return with_coarse_area(latest, "address", use_city=False).withColumnRenamed(
        "place", "pincode"
    )


def attach_device_address(devices: DataFrame, device_addresses: DataFrame) -> DataFrame:
    """Add each device's `area` (empty if it has no address). Only matched addresses are parsed."""
    latest = latest_address(device_addresses).select("device_id", "address")
    with_address = devices.join(latest, "device_id", "left").select(
        *devices.columns, "address"
    )
    return with_coarse_area(with_address, "address", use_city=False).drop(
        "locality", "place"
    )


def address_history(device_addresses: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each device's area; the last interval is open-ended.

    Versions are scanned newest first to carry each interval's `valid_to` back to all its versions.
    That value then serves as the interval's grouping key.
    """
    versions = (
        drop_null_rows(device_addresses, "device_id", "address", "added_time")
        .groupBy("device_id", "added_time")
        .agg(F.max("address").alias("address"))
    )
    with_area = with_coarse_area(versions, "address", use_city=False).drop(
        "locality", "place"
    )
    changed_at = F.when(
        F.col("successor.area") != F.col("area"), F.col("successor.added_time")
    )
    ordered_versions = (
        OrderedGroups.of(with_area, ["device_id"], [F.desc("added_time")])
        .with_preceding(lasts={"successor": F.struct("added_time", "area")})
        .with_preceding(lasts={"later_move": changed_at})
    )
    valid_to = F.coalesce(changed_at, "later_move").alias("valid_to")
    return (
        ordered_versions.rows.groupBy("device_id", valid_to, "area")
        .agg(F.min("added_time").alias("valid_from"), F.count("*").alias("versions"))
        .select("device_id", "valid_from", "valid_to", "area", "versions")
    )
