"""Plans for publishing the snapshot and overlaying it with live replies."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions.records import SPARSE_JSON_OPTIONS
from fibregrade.jobs.refresh import build_snapshot, build_snapshot_metadata, refresh
from fibregrade.operators import live, records
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE, REFRESH_TIME
from fibregrade.plans.reports import (
    OVERDUE_TICKETS_SQL,
    PROVIDER_INPUTS_SQL,
    SCORED_RECORDS,
    WEAK_DEVICES_SQL,
    scored_records,
)
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.snapshots import DOCUMENTS, META, RECORDS, read_documents
from fibregrade.sources.warehouse import Warehouse


def snapshot_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Run the full refresh and return the published records with arrays flattened to strings."""
    output = OutputFolder.at(spark, output_dir)
    refresh(Warehouse(spark, source_dir), output, as_of, now)
    return records.flatten_lists(output.read(RECORDS))


# Scored records with the weak-device and overdue-ticket arrays nested under their JSON keys.
NESTED_RECORDS = f"""(
    SELECT * FROM {SCORED_RECORDS}
    LEFT JOIN (
        SELECT DISTINCT ON (lower(w.csp_id)) lower(w.csp_id) AS csp_id, weak_n,
            list({{d: device_id, v: dbm, a: area}} ORDER BY list_rank) AS wk
        FROM ({WEAK_DEVICES_SQL}) w GROUP BY w.csp_id, weak_n ORDER BY w.csp_id DESC
    ) USING (csp_id)
    LEFT JOIN (
        SELECT DISTINCT ON (lower(t.csp_id)) lower(t.csp_id) AS csp_id, open_n,
            list({{a: area, g: coalesce(age_days, 0)}} ORDER BY list_rank) AS tk
        FROM ({OVERDUE_TICKETS_SQL}) t GROUP BY t.csp_id, open_n ORDER BY t.csp_id DESC
    ) USING (csp_id)
)"""

SNAPSHOT_REFRESH_SQL = f"""
SELECT * EXCLUDE (wk, open_n, tk),
    array_to_string([concat_ws(':', item.d, item.v, item.a) FOR item IN wk], '|') AS worst,
    open_n, array_to_string([concat_ws(':', item.g, item.a) FOR item IN tk], '|') AS tickets
FROM {NESTED_RECORDS}
"""


def snapshot_meta(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Dry-run the refresh: write only the metadata to a scratch directory and return it."""
    output = OutputFolder.scratch(spark)
    with output.publish() as staging:
        snapshot = build_snapshot(Warehouse(spark, source_dir), as_of)
        staging.replace(META, build_snapshot_metadata(snapshot, now), "json")
    return output.read(META).drop("sources")


SNAPSHOT_META_SQL = f"""
SELECT '2024-01-30 23:59 IST' AS generated_at, csps, tracks.*, weak_lists, ticket_lists,
    15 AS optical_window_days, 4 AS sla_tat_hours, 80 AS target_pct, 75 AS track_split_pct,
    -25 AS weak_dbm_floor, 3 AS weak_liveness_days
FROM (
    SELECT count(*) AS csps, count(wk) AS weak_lists, count(tk) AS ticket_lists
    FROM {NESTED_RECORDS}
) POSITIONAL JOIN (
    SELECT count(*) FILTER (track = 'A') AS track_a, count(*) FILTER (track = 'B') AS track_b,
        count(*) FILTER (track = 'U') AS track_u
    FROM ({PROVIDER_INPUTS_SQL}) WHERE csp_id <> ''
) tracks
"""


def snapshot_document(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Run the refresh, export the frontend documents, and return each of their records as JSON."""
    output = OutputFolder.at(spark, output_dir)
    refresh(Warehouse(spark, source_dir), output, as_of, now, documents=True)
    record_json = F.to_json("record", SPARSE_JSON_OPTIONS).alias("record_json")
    return read_documents(spark, f"{output.path}/{DOCUMENTS}").select(
        "csp_id", record_json
    )


SNAPSHOT_DOCUMENT_SQL = f"""
SELECT csp_id, '{{' || concat_ws(',',
    '"tr":' || to_json(track), '"cn":' || conns, '"ok":' || ok_pings, '"all":' || all_pings,
    '"sok":' || sla_ok, '"stot":' || sla_tot, '"op0":' || printf('%.1f', op0),
    '"wn":' || weak_n, '"wk":' || to_json(wk), '"tn":' || open_n, '"tk":' || to_json(tk)
) || '}}' AS record_json
FROM {NESTED_RECORDS}
"""


def prefer_live(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each provider's latest live reply if valid, falling back to its stored record."""
    replies_df = Warehouse(spark, source_dir)["live_replies"]
    return live.prefer_live(replies_df, scored_records(spark, source_dir, as_of))


def _json_integer_sql(key: str) -> str:
    return f"if(json_type(doc, '{key}') LIKE '%BIGINT', try_cast(doc ->> '{key}' AS BIGINT), NULL)"


PREFER_LIVE_SQL = f"""
WITH newest AS (
    SELECT DISTINCT ON (lower(csp_id)) lower(csp_id) AS id, {sql.json_object_or_null("body")} AS doc
    FROM live_replies ORDER BY fetched_at DESC, reply_id DESC
), usable AS (
    SELECT * FROM newest WHERE list_has_any(json_keys(doc), ['all', 'stot'])
)
SELECT id AS csp_id, 'live' AS origin,
    if(json_type(doc, 'tr') = 'VARCHAR', doc ->> 'tr', NULL) AS track, {_json_integer_sql("cn")} AS conns,
    {_json_integer_sql("ok")} AS ok_pings, {_json_integer_sql("all")} AS all_pings,
    {_json_integer_sql("sok")} AS sla_ok, {_json_integer_sql("stot")} AS sla_tot
FROM usable
UNION ALL
SELECT csp_id, 'stored', track, conns, ok_pings, all_pings, sla_ok, sla_tot
FROM {SCORED_RECORDS} WHERE csp_id NOT IN (SELECT id FROM usable)
"""


def normalize_action_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse action items from live replies into typed rows, with defaults for missing fields."""
    return live.normalize_action_items(Warehouse(spark, source_dir)["live_replies"])


def _coerce_integer_sql(document: str, key: str) -> str:
    raw_value = f"({document} ->> {key})"
    is_decimal = f"regexp_full_match({raw_value}, '[+-]?[0-9]+([.][0-9]+)?')"
    is_numeric = f"json_type({document}, {key}) = 'DOUBLE' OR {is_decimal}"
    return f"if({is_numeric}, try_cast(trunc(try_cast({raw_value} AS DOUBLE)) AS BIGINT), NULL)"


NORMALIZE_ACTION_ITEMS_SQL = f"""
WITH replies AS (
    SELECT DISTINCT reply_id, {sql.json_object_or_null("body")} AS doc FROM live_replies
), texts AS (
    SELECT reply_id, 'device' AS kind, doc ->> 'wk' AS text, {_coerce_integer_sql("doc", "'wn'")} AS n
    FROM replies
    UNION ALL
    SELECT reply_id, 'ticket', doc ->> 'tk', {_coerce_integer_sql("doc", "'tn'")} FROM replies
), lists AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_extract(text, '$[*]') END AS elements FROM texts
), items AS (
    SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) AS position FROM lists
    WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN elements])
)
SELECT reply_id, kind, position::INT AS item_no, coalesce(nullif(n, 0), len(elements)) AS total_n,
    if(kind = 'device', item ->> 'd', NULL) AS device_id,
    if(kind = 'device', try_cast({_coerce_integer_sql("item", "'v'")} AS INT), NULL) AS dbm,
    if(kind = 'ticket', coalesce(try_cast({_coerce_integer_sql("item", "'g'")} AS INT), 0), NULL)
        AS age_days,
    coalesce(item ->> 'a', '') AS area
FROM items
"""
