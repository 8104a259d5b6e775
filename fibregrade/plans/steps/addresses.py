"""Steps that derive a published area from a JSON address. None returns a full address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions import json, values
from fibregrade.operators import areas
from fibregrade.plans import sql_terms as sql
from fibregrade.sources.warehouse import Warehouse

_PARSED_ADDRESSES = f"""(
    SELECT connection_id, synced_at, {sql.json_object_or_null("service_address")} AS doc
    FROM connections
)"""
_CITY = "nullif(trim(doc ->> 'city', ' '), '')"
_CITY_OR_PINCODE = f"coalesce({_CITY}, doc ->> 'pincode')"


def _select_per_connection(
    spark: SparkSession, source_dir: str, **columns: Column
) -> DataFrame:
    """Evaluate `columns` against the parsed address (`document`) of every connection version."""
    document = json.parse_json_safe(F.col("service_address")).alias("document")
    connections_df = Warehouse(spark, source_dir)["connections"]
    return (
        connections_df.select("connection_id", "synced_at", document)
        .withColumns(columns)
        .drop("document")
    )


def _per_connection_sql(select_list: str) -> str:
    return f"SELECT connection_id, synced_at, {select_list} FROM {_PARSED_ADDRESSES}"


def _address_field(name: str) -> Column:
    return json.json_field(F.col("document"), name)


def _locality_segment() -> Column:
    return areas.address_segment(_address_field("address"), areas.LOCALITY_PIECE)


def _city_or_pincode() -> Column:
    return values.coalesce_non_blank(_address_field("city"), _address_field("pincode"))


def _area_parts() -> Column:
    return values.compact_parts(
        values.blank_to_null(_locality_segment()), _city_or_pincode()
    )


def parse_json_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each connection's address parses as a JSON object."""
    return _select_per_connection(
        spark, source_dir, readable=json.is_json_object(F.col("document"))
    )


PARSE_JSON_SAFE_SQL = _per_connection_sql("doc IS NOT NULL AS readable")


def json_field(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each connection's raw city and pincode."""
    return _select_per_connection(
        spark,
        source_dir,
        city=_address_field("city"),
        pincode=_address_field("pincode"),
    )


JSON_FIELD_SQL = _per_connection_sql(
    "doc ->> 'city' AS city, doc ->> 'pincode' AS pincode"
)


def address_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the untrimmed locality segment of each address."""
    return _select_per_connection(spark, source_dir, piece=_locality_segment())


ADDRESS_SEGMENT_SQL = _per_connection_sql(
    "string_split((doc ->> 'address') || ',', ',')[2] AS piece"
)


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each connection's trimmed city, with blanks converted to null."""
    return _select_per_connection(
        spark, source_dir, city=values.blank_to_null(_address_field("city"))
    )


BLANK_TO_NULL_SQL = _per_connection_sql(f"{_CITY} AS city")


def first_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each connection's city, falling back to its pincode."""
    return _select_per_connection(spark, source_dir, place=_city_or_pincode())


FIRST_PRESENT_SQL = _per_connection_sql(f"{_CITY_OR_PINCODE} AS place")


def compact_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the non-null area parts (locality and place) for each connection."""
    return _select_per_connection(spark, source_dir, parts=F.array_size(_area_parts()))


COMPACT_PARTS_SQL = _per_connection_sql(
    f"list_count([{sql.locality('doc')}, {_CITY_OR_PINCODE}])::INT AS parts"
)


def join_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the area label for every connection version, including historical ones."""
    return _select_per_connection(
        spark, source_dir, area=values.join_parts(_area_parts(), areas.AREA_SEPARATOR)
    )


JOIN_PARTS_SQL = _per_connection_sql(
    f"concat_ws(' · ', {sql.locality('doc')}, {_CITY_OR_PINCODE}) AS area"
)


def coarse_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the coarse area for every device address, including historical ones."""
    return areas.with_coarse_area(
        Warehouse(spark, source_dir)["device_addresses"], "address", False
    )


COARSE_AREA_SQL = f"""
SELECT device_id, added_time, {sql.locality("doc")} AS locality, doc ->> 'pincode' AS place,
    concat_ws(' · ', locality, place) AS area
FROM (SELECT *, {sql.json_object_or_null("address")} AS doc FROM device_addresses)
"""


def latest_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the timestamp and SHA-256 digest of each device's latest address."""
    latest_df = areas.latest_address(Warehouse(spark, source_dir)["device_addresses"])
    return latest_df.select(
        "device_id", "added_time", F.sha2("address", 256).alias("digest")
    )


LATEST_ADDRESS_SQL = """
SELECT DISTINCT ON (device_id) device_id, added_time, sha256(address) AS digest
FROM device_addresses WHERE device_id IS NOT NULL AND address IS NOT NULL
ORDER BY added_time DESC NULLS LAST, address DESC
"""
