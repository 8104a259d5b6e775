"""Intermediate steps that build records from the three reports, publish them and read them back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions import dates, ids, json, values
from fibregrade.functions import records as record_format
from fibregrade.jobs.refresh import build_snapshot, refresh
from fibregrade.operators import filters, groups, records
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE, REFRESH_TIME
from fibregrade.plans.reports import (
    PROVIDER_INPUTS_SQL,
    provider_inputs,
    scored_records,
)
from fibregrade.plans.snapshot import (
    NESTED_RECORDS,
    NORMALIZE_ACTION_ITEMS_SQL,
    SNAPSHOT_DOCUMENT_SQL,
    SNAPSHOT_META_SQL,
    SNAPSHOT_REFRESH_SQL,
)
from fibregrade.plans.steps.inputs import LATEST_SNAPSHOT_SQL, latest_snapshot
from fibregrade.sources import snapshots
from fibregrade.sources.outputs import OutputFolder, Release
from fibregrade.sources.scratch import materialize
from fibregrade.sources.warehouse import Warehouse


def _snapshot(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    return build_snapshot(Warehouse(spark, source_dir), as_of)


def _dry_run_refresh(
    spark: SparkSession, source_dir: str, as_of: date, now: datetime, documents: bool
) -> Release:
    output = OutputFolder.scratch(spark)
    refresh(Warehouse(spark, source_dir), output, as_of, now, documents=documents)
    return output.current()


def drop_blank_ids(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Drop provider inputs with a null or empty id, which cannot be published."""
    return filters.drop_blank_ids(provider_inputs(spark, source_dir, as_of))


DROP_BLANK_IDS_SQL = f"SELECT * FROM ({PROVIDER_INPUTS_SQL}) WHERE length(csp_id) > 0"


def normalize_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each raw id in the snapshots to the normalized id it is published under."""
    raw_ids = Warehouse(spark, source_dir)["snapshots"].select("csp_id").distinct()
    return raw_ids.withColumn("published_id", ids.normalize_id(F.col("csp_id")))


NORMALIZE_ID_SQL = (
    "SELECT DISTINCT csp_id, lower(csp_id) AS published_id FROM snapshots"
)


def valid_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each published id is valid for use in a page URL."""
    is_valid = ids.valid_id(F.col("published_id"))
    return normalize_id(spark, source_dir).withColumn("reachable", is_valid)


VALID_ID_SQL = f"SELECT *, {sql.is_valid_id('published_id')} AS reachable FROM ({NORMALIZE_ID_SQL})"


def dedupe_ids(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Deduplicate provider ids, returning the retained raw id and variant count for each."""
    inputs = provider_inputs(spark, source_dir, as_of)
    id_variants = inputs.select("csp_id", F.col("csp_id").alias("spelling"), "track")
    return groups.deduplicate_provider_ids(id_variants, F.count("*").alias("spellings"))


DEDUPE_IDS_SQL = f"""
SELECT lower(i.csp_id) AS csp_id, max(i.csp_id) AS spelling, arg_max(i.track, i.csp_id) AS track,
    count(*) AS spellings
FROM ({DROP_BLANK_IDS_SQL}) i GROUP BY 1
"""


def cast_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's stored and displayed connection counts. Null displays as 0."""
    display_count = values.cast_with_default(F.col("conns"), "bigint", 0).alias(
        "shown_conns"
    )
    return latest_snapshot(spark, source_dir).select("csp_id", "conns", display_count)


CAST_WITH_DEFAULT_SQL = f"""
SELECT csp_id, conns, coalesce(conns, 0) AS shown_conns FROM ({LATEST_SNAPSHOT_SQL})
"""


def merge_action_lists(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the total and displayed item counts of the action lists joined to each record."""
    return _snapshot(spark, source_dir, as_of).select(
        "csp_id",
        "track",
        "weak_n",
        F.array_size("worst").alias("devices_shown"),
        "open_n",
        F.array_size("tickets").alias("tickets_shown"),
    )


MERGE_ACTION_LISTS_SQL = f"""
SELECT csp_id, track, weak_n, len(wk)::INT AS devices_shown, open_n, len(tk)::INT AS tickets_shown
FROM {NESTED_RECORDS}
"""


def provider_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Build the records for a refresh without publishing them."""
    snapshot = _snapshot(spark, source_dir, as_of).select(*records.RECORD_COLUMNS)
    return records.flatten_lists(snapshot)


PROVIDER_SNAPSHOT_SQL = SNAPSHOT_REFRESH_SQL


def track_counts(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count provider ids per track. A sudden shift to track A suggests an inverted rate."""
    return scored_records(spark, source_dir, as_of).agg(*records.track_count_aggs())


TRACK_COUNTS_SQL = f"SELECT track_a, track_b, track_u FROM ({SNAPSHOT_META_SQL})"


def refresh_summary(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count the records and lists that a refresh would publish."""
    return records.summarize_refresh(_snapshot(spark, source_dir, as_of))


REFRESH_SUMMARY_SQL = f"""
SELECT csps, track_a, track_b, track_u, weak_lists, ticket_lists FROM ({SNAPSHOT_META_SQL})
"""


def sparse_record(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Serialize each record as the JSON response to a single-provider lookup."""
    record_json = F.to_json(
        record_format.sparse_record(), record_format.SPARSE_JSON_OPTIONS
    ).alias("record_json")
    return _snapshot(spark, source_dir, as_of).select("csp_id", record_json)


SPARSE_RECORD_SQL = SNAPSHOT_DOCUMENT_SQL


def keyed_document(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the `data` field of each export document as a JSON string."""
    entries = materialize(
        records.records_to_entries(_snapshot(spark, source_dir, as_of))
    )
    documents = snapshots.keyed_document(entries, snapshots.shard_count(entries))
    return documents.withColumn(
        "data", F.to_json("data", record_format.SPARSE_JSON_OPTIONS)
    )


def write_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Publish to a scratch folder and return the JSON keys actually written for each record."""
    release = _dry_run_refresh(spark, source_dir, as_of, now, documents=False)
    return spark.read.text(release.paths(snapshots.RECORDS)).select(
        F.get_json_object("value", "$.csp_id").alias("csp_id"),
        F.array_join(F.json_object_keys("value"), ",").alias("written_keys"),
    )


_PRESENT_KEYS = ", ".join(
    f"if({c} IS NULL, NULL, '{c}')" for c in records.RECORD_COLUMNS
)

WRITE_SNAPSHOT_SQL = f"""
SELECT csp_id, concat_ws(',', {_PRESENT_KEYS}) AS written_keys FROM ({SNAPSHOT_REFRESH_SQL})
"""


def read_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Export to a scratch folder and read back the metrics that a page would load."""
    release = _dry_run_refresh(spark, source_dir, as_of, now, documents=True)
    _, entries = snapshots.read_snapshot(spark, [release.output.path])
    metrics = entries.select("csp_id", "record.*").drop("wk", "tk")
    return metrics.withColumn("op0", F.col("op0").cast("double"))


READ_SNAPSHOT_SQL = f"""
SELECT csp_id, track AS tr, conns AS cn, ok_pings AS ok, all_pings AS "all", sla_ok AS sok,
    sla_tot AS stot, op0, weak_n AS wn, open_n AS tn
FROM {NESTED_RECORDS}
"""


def normalize_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the device items that can be parsed from each live reply."""
    key = record_format.RECORD_KEYS["worst"]
    items = record_format.normalize_items(json.json_array(F.col("body"), key))
    return (
        Warehouse(spark, source_dir)["live_replies"]
        .dropDuplicates(["reply_id"])
        .withColumn("body", json.parse_json_safe(F.col("body")))
        .select("reply_id", F.inline(items))
        .drop("age_days")
    )


NORMALIZE_ITEMS_SQL = f"""
SELECT reply_id, device_id, dbm, area FROM ({NORMALIZE_ACTION_ITEMS_SQL}) WHERE kind = 'device'
"""


def business_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page open's event time and its UTC arrival time converted to business time."""
    received_at = dates.business_time(F.col("received_utc")).alias("received_at")
    return (
        Warehouse(spark, source_dir)["page_opens"]
        .select("open_id", "ts", received_at)
        .distinct()
    )


BUSINESS_TIME_SQL = """
SELECT DISTINCT open_id, ts, received_utc + INTERVAL 330 MINUTES AS received_at FROM page_opens
"""
