"""Data quality audits for the source tables used in scoring and payouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.operators import audits, families
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import CONNECTION_AREAS_SQL, DEVICE_AREAS_SQL
from fibregrade.plans.period import BUSINESS_DATE
from fibregrade.plans.reports import PROVIDER_INPUTS_SQL, PROVIDER_STATUS
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse

# One row per reading and provider, joined through active accounts on partner_id.
_PROVIDER_READINGS = """(
    SELECT * FROM device_pings
    JOIN (SELECT DISTINCT csp_id, partner_id FROM accounts WHERE is_active) USING (partner_id)
    WHERE optical_avg IS NOT NULL
)"""


def provider_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find provider IDs that are invalid in campaign URLs or inconsistently formatted."""
    return audits.provider_id_audit(Warehouse(spark, source_dir))


_ID_OCCURRENCES = " UNION ALL ".join(
    f"SELECT csp_id, '{table}' AS source FROM {table}"
    for table in ("snapshots", "telemetry", "complaints", "accounts", "enrollments")
)

PROVIDER_ID_AUDIT_SQL = f"""
SELECT norm_id, {sql.is_valid_id("norm_id")} AS is_valid, count(DISTINCT csp_id) AS spellings,
    count(*) AS row_n, count(DISTINCT source) AS table_n, max(csp_id) AS last_spelling
FROM (SELECT *, lower(trim(csp_id, ' ')) AS norm_id FROM ({_ID_OCCURRENCES}))
WHERE csp_id IS NOT NULL GROUP BY norm_id HAVING spellings > 1 OR NOT is_valid
"""


def version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys in versioned tables with missing, multiple or stale active rows."""
    return audits.version_conflicts(Warehouse(spark, source_dir))


VERSION_CONFLICTS_SQL = """
WITH keyed AS (
    SELECT 'snapshots' AS source_table, csp_id || '|' || snapshot_date AS key_text, is_active,
        synced_at
    FROM snapshots
    UNION ALL SELECT 'telemetry', rollup_id::VARCHAR, is_active, synced_at FROM telemetry
    UNION ALL SELECT 'complaints', complaint_id::VARCHAR, is_active, synced_at FROM complaints
    UNION ALL SELECT 'connections', connection_id::VARCHAR, is_active, synced_at FROM connections
)
SELECT source_table, key_text, count(DISTINCT synced_at) AS versions,
    count(*) FILTER (is_active) AS current_rows,
    CASE WHEN current_rows = 0 THEN 'no_current'
        WHEN count(DISTINCT synced_at) FILTER (is_active) > 1 THEN 'several_current'
        WHEN current_rows > 1 THEN 'repeated_current'
        WHEN max(synced_at) > max(synced_at) FILTER (is_active) THEN 'stale_current' END AS problem
FROM keyed WHERE key_text IS NOT NULL GROUP BY source_table, key_text HAVING problem IS NOT NULL
"""


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with null or orphaned foreign keys for each join in the refresh.

    These rows are silently dropped or left without an address.
    """
    return audits.orphan_references(Warehouse(spark, source_dir))


def _current_rows_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE is_active)"


def _reference_counts_sql(name: str, source: str, target: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS link_name, count(*) AS row_n, count(*) - count(s.{key}) AS null_n,
        count(s.{key}) FILTER (t.{key} IS NULL) AS orphan_n,
        count(DISTINCT s.{key}) FILTER (t.{key} IS NULL) AS orphan_keys
    FROM {source} s LEFT JOIN (SELECT DISTINCT {key} FROM {target}) t ON t.{key} = s.{key}
    """


ORPHAN_REFERENCES_SQL = "UNION ALL".join(
    _reference_counts_sql(*relationship)
    for relationship in [
        (
            "telemetry_provider",
            _current_rows_sql("telemetry"),
            _current_rows_sql("snapshots"),
            "csp_id",
        ),
        (
            "complaint_provider",
            _current_rows_sql("complaints"),
            _current_rows_sql("snapshots"),
            "csp_id",
        ),
        (
            "account_provider",
            _current_rows_sql("accounts"),
            _current_rows_sql("snapshots"),
            "csp_id",
        ),
        (
            "complaint_connection",
            _current_rows_sql("complaints"),
            _current_rows_sql("connections"),
            "connection_id",
        ),
        ("ping_partner", "device_pings", _current_rows_sql("accounts"), "partner_id"),
        ("ping_customer", "device_pings", "active_customers", "device_id"),
        ("customer_address", "active_customers", "device_addresses", "device_id"),
    ]
)


def feed_freshness(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Check feed freshness per provider to catch stale data before it reaches a scorecard."""
    tables = Warehouse(spark, source_dir).read(
        "snapshots", "telemetry", "accounts", "device_pings"
    )
    return audits.feed_freshness(*tables, as_of)


FEED_FRESHNESS_SQL = f"""
WITH heard AS (
    SELECT csp_id, 'snapshots' AS feed, snapshot_date AS day FROM snapshots WHERE is_active
    UNION
    SELECT csp_id, 'telemetry', signal_date FROM telemetry
    WHERE is_active AND optical_denominator > 0
    UNION
    SELECT csp_id, 'device_pings', date_ist FROM {_PROVIDER_READINGS}
)
SELECT csp_id, feed, max(day) AS last_date, (DATE '2024-01-30' - last_date)::INT AS lag_days,
    count(*) FILTER (day >= DATE '2024-01-15') AS window_dates,
    CASE WHEN last_date IS NULL THEN 'never' WHEN lag_days > 3 THEN 'frozen' ELSE 'fresh' END
        AS status
FROM (
    SELECT DISTINCT csp_id, unnest(['snapshots', 'telemetry', 'device_pings']) AS feed
    FROM snapshots WHERE is_active AND csp_id IS NOT NULL
) LEFT JOIN (SELECT * FROM heard WHERE day <= DATE '2024-01-30') USING (csp_id, feed)
GROUP BY csp_id, feed
"""


def rate_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Reconcile the source's stored rates with rates recomputed from the fact tables."""
    return audits.rate_reconciliation(
        *Warehouse(spark, source_dir).read(*METRIC_SOURCES), as_of
    )


RATE_RECONCILIATION_SQL = f"""
SELECT csp_id, optical_ok_rate AS stored_optical,
    {sql.percent("ok_pings", "all_pings")} AS optical_pct,
    stored_optical - optical_pct AS optical_diff,
    tat_pass_rate AS stored_sla, {sql.percent("sla_ok", "sla_tot")} AS sla_pct,
    stored_sla - sla_pct AS sla_diff,
    abs(100 - stored_optical - optical_pct) < abs(optical_diff) - 1e-9 AS looks_inverted,
    ((stored_optical >= 80) <> (optical_pct >= 80)) IS TRUE
        OR ((stored_sla >= 80) <> (sla_pct >= 80)) IS TRUE AS gate_differs
FROM ({PROVIDER_INPUTS_SQL}) JOIN {PROVIDER_STATUS} USING (csp_id)
"""


def ping_telemetry_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Reconcile grading telemetry with the pings used for repair lists, by provider and day."""
    tables = Warehouse(spark, source_dir).read("telemetry", "accounts", "device_pings")
    return audits.ping_telemetry_reconciliation(*tables, as_of)


PING_TELEMETRY_RECONCILIATION_SQL = f"""
WITH sides AS (
    SELECT csp_id, signal_date, coalesce(ok, 0) AS ok_pings, coalesce(total, 0) AS all_pings,
        coalesce(good, 0) AS in_range, coalesce(n, 0) AS readings
    FROM (
        SELECT csp_id, signal_date, sum(optical_numerator)::BIGINT AS ok,
            sum(optical_denominator)::BIGINT AS total
        FROM telemetry WHERE is_active GROUP BY ALL
    ) FULL JOIN (
        SELECT csp_id, date_ist AS signal_date, count(*) FILTER (optical_avg >= -25) AS good,
            count(*) AS n
        FROM {_PROVIDER_READINGS} GROUP BY ALL
    ) USING (csp_id, signal_date)
)
SELECT *, CASE WHEN all_pings <= 0 THEN 'no_telemetry' WHEN readings = 0 THEN 'no_readings'
    WHEN (ok_pings / all_pings >= 0.8) = (in_range / readings >= 0.8) THEN 'agree'
    ELSE 'disagree' END AS verdict
FROM sides WHERE csp_id IS NOT NULL AND signal_date >= DATE '2024-01-15'
"""


def tat_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the source's on-time flag, which drives the bonus, against complaint timestamps."""
    return audits.tat_flag_audit(Warehouse(spark, source_dir)["complaints"])


TAT_FLAG_AUDIT_SQL = f"""
SELECT csp_id, count(*) AS complaint_n, count(*) FILTER (finding = 'open') AS open_n,
    count(*) FILTER (finding = 'bad_times') AS bad_times_n,
    count(*) FILTER (finding = 'no_flag') AS no_flag_n,
    count(*) FILTER (finding = 'lenient') AS lenient_n,
    count(*) FILTER (finding = 'strict') AS strict_n, count(*) FILTER (finding = 'agree') AS agree_n
FROM (
    SELECT csp_id, resolved_at - opened_at > INTERVAL 4 HOURS AS late, CASE
        WHEN resolved_at IS NULL THEN 'open'
        WHEN opened_at IS NULL OR resolved_at < opened_at THEN 'bad_times'
        WHEN resolved_within_tat IS NULL THEN 'no_flag'
        WHEN resolved_within_tat AND late THEN 'lenient'
        WHEN NOT resolved_within_tat AND NOT late THEN 'strict' ELSE 'agree' END AS finding
    FROM {sql.SERVICE_ROWS}
)
GROUP BY csp_id
"""


def area_privacy_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag areas in the public snapshot that identify a household or may expose a house number."""
    warehouse = Warehouse(spark, source_dir)
    return audits.area_privacy_audit(
        *warehouse.read("device_addresses", "connections", "active_customers")
    )


AREA_PRIVACY_AUDIT_SQL = f"""
SELECT kind, area, count(DISTINCT member) AS members, members = 1 AS singles_out,
    bool_or(regexp_matches(coalesce(locality, ''), '[0-9]')) AS has_number
FROM (
    SELECT 'device' AS kind, area, device_id AS member, locality
    FROM ({DEVICE_AREAS_SQL}) SEMI JOIN active_customers USING (device_id)
    UNION ALL
    SELECT 'ticket', area, connection_id::VARCHAR, locality FROM ({CONNECTION_AREAS_SQL})
)
WHERE area <> '' GROUP BY kind, area
"""


def account_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of providers linked by current or historical partner IDs.

    Used to detect a business that is graded under multiple provider IDs.
    """
    return families.account_families(Warehouse(spark, source_dir)["accounts"])


ACCOUNT_FAMILIES_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(csp_id) AS id, partner_id FROM accounts WHERE csp_id IS NOT NULL
), relatives(csp_id, relative) AS (
    SELECT id, id FROM links
    UNION
    SELECT csp_id, b.id
    FROM relatives JOIN links a ON a.id = relative JOIN links b USING (partner_id)
)
SELECT csp_id, min(relative) AS family_id, count(DISTINCT relative) AS providers,
    count(DISTINCT partner_id) AS partners
FROM relatives JOIN links ON id = relative GROUP BY csp_id
"""
