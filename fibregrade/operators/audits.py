"""Data quality checks for source issues that a refresh would propagate silently."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import hours
from fibregrade.functions.ids import normalize_typed_id, valid_id
from fibregrade.operators import areas, metrics, signal
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.device_lists import partner_links
from fibregrade.operators.filters import (
    current_rows,
    drop_null_rows,
    filter_service_complaints,
    filter_trailing_days,
)
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.schemas import VERSION_KEYS

Tables = Mapping[str, DataFrame]

PROVIDER_ID_TABLES = ("snapshots", "telemetry", "complaints", "accounts", "enrollments")

# Joins performed by a refresh, as (source table, target table, join key).
LINKS = {
    "telemetry_provider": ("telemetry", "snapshots", "csp_id"),
    "complaint_provider": ("complaints", "snapshots", "csp_id"),
    "account_provider": ("accounts", "snapshots", "csp_id"),
    "complaint_connection": ("complaints", "connections", "connection_id"),
    "ping_partner": ("device_pings", "accounts", "partner_id"),
    "ping_customer": ("device_pings", "active_customers", "device_id"),
    "customer_address": ("active_customers", "device_addresses", "device_id"),
}


def provider_id_audit(tables: Tables) -> DataFrame:
    """Find provider ids that are invalid (unreachable by link) or spelled inconsistently."""
    source_ids = [
        tables[name].select("csp_id", F.lit(1 << position).alias("table_bits"))
        for position, name in enumerate(PROVIDER_ID_TABLES)
    ]
    return (
        drop_null_rows(union_by_name(*source_ids), "csp_id")
        .groupBy("csp_id")
        .agg(F.count("*").alias("row_n"), F.bit_or("table_bits").alias("table_bits"))
        .withColumn("norm_id", normalize_typed_id(F.col("csp_id")))
        .groupBy("norm_id")
        .agg(
            valid_id(F.col("norm_id")).alias("is_valid"),
            F.count("*").alias("spellings"),
            F.sum("row_n").alias("row_n"),
            F.bit_count(F.bit_or("table_bits")).cast("bigint").alias("table_n"),
            F.max("csp_id").alias("last_spelling"),
        )
        .filter(~F.col("is_valid") | (F.col("spellings") > 1))
    )


def version_conflicts(tables: Tables) -> DataFrame:
    """Find keys that lack exactly one up-to-date current row.

    Reports would drop or double-count these keys.
    """
    current_synced_at = F.when(F.col("current_copies") > 0, F.col("synced_at"))
    conflict_type = (
        F.when(F.count(current_synced_at) == 0, "no_current")
        .when(F.count(current_synced_at) > 1, "several_current")
        .when(F.sum("current_copies") > 1, "repeated_current")
        .when(F.max(current_synced_at) < F.max("synced_at"), "stale_current")
    )

    def check_versions(table: str, keys: tuple[str, ...]) -> DataFrame:
        return (
            drop_null_rows(tables[table], *keys)
            .groupBy(*keys, "synced_at")
            .agg(F.count_if("is_active").alias("current_copies"))
            .groupBy(*keys)
            .agg(
                F.lit(table).alias("source_table"),
                F.concat_ws("|", *[F.col(key).cast("string") for key in keys]).alias(
                    "key_text"
                ),
                F.count("*").alias("versions"),
                F.sum("current_copies").alias("current_rows"),
                conflict_type.alias("problem"),
            )
            .drop(*keys)
        )

    return drop_null_rows(
        union_by_name(*[check_versions(*entry) for entry in VERSION_KEYS.items()]),
        "problem",
    )


def orphan_references(tables: Tables) -> DataFrame:
    """Count rows with a null or unmatched join key for each join in a refresh."""

    def select_keys(table: str, join_key: str, is_source: bool) -> DataFrame:
        df = tables[table]
        df = current_rows(df) if "is_active" in df.columns else df
        return df.select(F.col(join_key).alias("key"), F.lit(is_source).alias("refers"))

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("uses"))))

    is_orphan = F.col("key").isNotNull() & F.col("unmatched")

    def count_orphans(name: str, source: str, target: str, join_key: str) -> DataFrame:
        return (
            union_by_name(
                select_keys(source, join_key, is_source=True),
                select_keys(target, join_key, is_source=False),
            )
            .groupBy("key")
            .agg(
                F.count_if("refers").alias("uses"),
                F.bool_and("refers").alias("unmatched"),
            )
            .agg(
                F.lit(name).alias("link_name"),
                count_rows_where(F.lit(True)).alias("row_n"),
                count_rows_where(F.col("key").isNull()).alias("null_n"),
                count_rows_where(is_orphan).alias("orphan_n"),
                F.count_if(is_orphan).alias("orphan_keys"),
            )
        )

    return union_by_name(*[count_orphans(name, *link) for name, link in LINKS.items()])


def _provider_ping_days(
    pings: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Count readings per `signal_date` for each of a provider's partner ids."""
    daily_counts = (
        drop_null_rows(pings, "partner_id", "optical_avg")
        .groupBy("partner_id", F.col("date_ist").alias("signal_date"))
        .agg(
            F.count_if(~signal.is_weak(F.col("optical_avg"), rules)).alias("in_range"),
            F.count("*").alias("readings"),
        )
    )
    return skew_safe_join(daily_counts, partner_links(accounts), "partner_id").drop(
        "partner_id"
    )


def feed_freshness(
    snapshots: DataFrame,
    telemetry: DataFrame,
    accounts: DataFrame,
    pings: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the last date with data and the freshness status for each provider and feed."""
    nonempty_telemetry = current_rows(telemetry).filter(
        F.col("optical_denominator") > 0
    )
    feeds = {
        "snapshots": current_rows(snapshots).select("csp_id", "snapshot_date"),
        "telemetry": nonempty_telemetry.select("csp_id", "signal_date"),
        "device_pings": _provider_ping_days(pings, accounts, rules).select(
            "csp_id", "signal_date"
        ),
    }
    feed_dates = [
        df.toDF("csp_id", "day").withColumn("feed", F.lit(f)) for f, df in feeds.items()
    ]

    def summarize_feed(feed: str) -> Column:
        day = F.when((F.col("feed") == feed) & (F.col("day") <= as_of), F.col("day"))
        return F.struct(
            F.lit(feed).alias("feed"),
            F.max(day).alias("last_date"),
            F.datediff(F.lit(as_of), F.max(day)).alias("lag_days"),
            F.count_if(day >= rules.window_start(as_of)).alias("window_dates"),
        )

    is_stale = F.col("lag_days") > rules.weak_liveness_days
    return (
        union_by_name(*feed_dates)
        .distinct()
        .groupBy("csp_id")
        .agg(
            F.bool_or(F.col("feed") == "snapshots").alias("is_graded"),
            F.array(*map(summarize_feed, feeds)).alias("feeds"),
        )
        .filter(F.col("is_graded") & F.col("csp_id").isNotNull())
        .select("csp_id", F.inline("feeds"))
        .withColumn(
            "status",
            F.when(is_stale, "frozen").when(~is_stale, "fresh").otherwise("never"),
        )
    )


def rate_reconciliation(
    snapshots: DataFrame,
    telemetry: DataFrame,
    complaints: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the latest snapshot's stored rates with rates recomputed from the fact tables.

    An optical rate stored as the share *out* of range would put nearly every provider on the wrong
    track, so inverted rates are flagged explicitly.
    """
    providers = metrics.get_latest_snapshot(drop_null_rows(snapshots, "csp_id"))
    stored_optical = F.col("optical_ok_rate")
    stored_sla = F.col("tat_pass_rate")
    optical = metrics.optical_pct()
    sla = metrics.sla_pct()

    def straddles_target(stored: Column, recomputed: Column) -> Column:
        return (stored >= rules.target_pct) != (recomputed >= rules.target_pct)

    # (100 - stored) is closer than stored to the recomputed rate iff 50 lies between the two rates.
    looks_inverted = (stored_optical - 50) * (optical - 50) < 0
    outcome_differs = straddles_target(stored_optical, optical) | straddles_target(
        stored_sla, sla
    )
    return metrics.attach_metrics(
        providers, telemetry, complaints, as_of, rules
    ).select(
        "csp_id",
        stored_optical.alias("stored_optical"),
        optical.alias("optical_pct"),
        (stored_optical - optical).alias("optical_diff"),
        stored_sla.alias("stored_sla"),
        sla.alias("sla_pct"),
        (stored_sla - sla).alias("sla_diff"),
        looks_inverted.alias("looks_inverted"),
        F.coalesce(outcome_differs, F.lit(False)).alias("gate_differs"),
    )


def ping_telemetry_reconciliation(
    telemetry: DataFrame,
    accounts: DataFrame,
    pings: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile telemetry (used for grades) with pings (for repair lists) per provider and day."""
    days = rules.optical_window_days
    telemetry_counts = filter_trailing_days(
        current_rows(telemetry), "signal_date", days, as_of
    ).select(
        "csp_id",
        "signal_date",
        F.col("optical_numerator").alias("ok_pings"),
        F.col("optical_denominator").alias("all_pings"),
    )
    ping_counts = _provider_ping_days(
        filter_trailing_days(pings, "date_ist", days, as_of), accounts, rules
    )

    def meets_target(numerator: str, denominator: str) -> Column:
        return 100 * F.col(numerator) >= rules.target_pct * F.col(denominator)

    status = (
        F.when(F.col("all_pings") <= 0, "no_telemetry")
        .when(F.col("readings") == 0, "no_readings")
        .when(
            meets_target("ok_pings", "all_pings")
            == meets_target("in_range", "readings"),
            "agree",
        )
        .otherwise("disagree")
    )
    count_cols = ("ok_pings", "all_pings", "in_range", "readings")
    return (
        drop_null_rows(union_by_name(telemetry_counts, ping_counts), "csp_id")
        .groupBy("csp_id", "signal_date")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .withColumn("verdict", status)
    )


def tat_flag_audit(complaints: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate the source's on-time flag against the complaint timestamps, per provider."""
    opened = F.col("opened_at")
    resolved = F.col("resolved_at")
    flag = F.col("resolved_within_tat")
    has_valid_times = F.coalesce(resolved >= opened, F.lit(False))
    on_time = resolved <= opened + hours(rules.sla_tat_hours)
    checks = {
        "open_n": resolved.isNull(),
        "bad_times_n": resolved.isNotNull() & ~has_valid_times,
        "no_flag_n": has_valid_times & flag.isNull(),
        "lenient_n": has_valid_times & flag & ~on_time,
        "strict_n": has_valid_times & ~flag & on_time,
        "agree_n": has_valid_times & (flag == on_time),
    }
    return (
        filter_service_complaints(current_rows(complaints), rules)
        .groupBy("csp_id")
        .agg(
            F.count("*").alias("complaint_n"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )


def area_privacy_audit(
    device_addresses: DataFrame, connections: DataFrame, active_customers: DataFrame
) -> DataFrame:
    """Check whether each publishable area could identify a single household."""
    devices = areas.device_areas(device_addresses)
    sources = [
        (
            "device",
            signal.filter_active_customer_devices(devices, active_customers),
            "device_id",
        ),
        ("ticket", areas.line_areas(connections), "connection_id"),
    ]
    members = [
        df.select(
            F.lit(kind).alias("kind"),
            "area",
            F.col(key).cast("string").alias("member"),
            "locality",
        )
        for kind, df, key in sources
    ]
    # Use a conditional count instead of filtering out empty areas, because predicate pushdown
    # would duplicate the JSON parsing closer to the scan.
    member_with_area = F.when(F.col("area") != "", F.col("member"))
    return (
        union_by_name(*members)
        .groupBy("kind", "area")
        .agg(
            F.count_distinct(member_with_area).alias("members"),
            (F.count_distinct(member_with_area) == 1).alias("singles_out"),
            (F.count_if(F.col("locality").rlike("[0-9]")) > 0).alias("has_number"),
        )
        .filter(F.col("members") > 0)
    )
