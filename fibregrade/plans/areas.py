"""Connection and device locations at a granularity suitable for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibregrade.operators import areas, localities
from fibregrade.plans import sql_terms as sql
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.warehouse import Warehouse

ADDRESS_PERIODS = "address_periods"


def connection_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each active connection's locality and city, using the pincode if city is missing."""
    return areas.connection_areas(Warehouse(spark, source_dir)["connections"])


CONNECTION_AREAS_SQL = f"""
SELECT DISTINCT connection_id, synced_at,
    {sql.locality("doc")} AS locality,
    coalesce(nullif(trim(doc ->> 'city', ' '), ''), doc ->> 'pincode') AS place,
    concat_ws(' · ', locality, place) AS area
FROM (SELECT *, {sql.json_object_or_null("service_address")} AS doc FROM connections)
WHERE is_active
"""


def device_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the locality and pincode from each device's latest address."""
    return areas.device_areas(Warehouse(spark, source_dir)["device_addresses"])


DEVICE_AREAS_SQL = f"""
SELECT device_id, {sql.locality("doc")} AS locality, doc ->> 'pincode' AS pincode,
    concat_ws(' · ', locality, pincode) AS area
FROM (
    SELECT DISTINCT ON (device_id) device_id, {sql.json_object_or_null("address")} AS doc
    FROM device_addresses WHERE device_id IS NOT NULL AND address IS NOT NULL
    ORDER BY added_time DESC NULLS LAST, address DESC
)
"""


def address_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each device's area history as an SCD Type 2 table for point-in-time lookups."""
    output = OutputFolder.at(spark, output_dir)
    with output.publish() as staging:
        periods = areas.address_history(
            Warehouse(spark, source_dir)["device_addresses"]
        )
        staging.replace(ADDRESS_PERIODS, periods)
    return output.read(ADDRESS_PERIODS)


ADDRESS_HISTORY_SQL = f"""
WITH recorded AS (
    SELECT DISTINCT ON (device_id, added_time) *, {sql.json_object_or_null("address")} AS doc
    FROM device_addresses
    WHERE device_id IS NOT NULL AND address IS NOT NULL AND added_time IS NOT NULL
    ORDER BY address DESC
), located AS (
    SELECT device_id, added_time, concat_ws(' · ', {sql.locality("doc")}, doc ->> 'pincode') AS area
    FROM recorded
), ended AS (
    SELECT *, (
        SELECT min(later.added_time) FROM located later
        WHERE later.device_id = this.device_id AND later.added_time > this.added_time
            AND later.area <> this.area
    ) AS valid_to
    FROM located this
)
SELECT device_id, min(added_time) AS valid_from, valid_to, area, count(*) AS versions
FROM ended GROUP BY ALL
"""


def locality_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map locality spellings to canonical names, handling different writing systems and typos."""
    addresses = Warehouse(spark, source_dir).read("device_addresses", "connections")
    return localities.match_localities(localities.count_locality_spellings(*addresses))
