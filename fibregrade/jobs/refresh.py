"""Build the three reports for a business date, then merge and publish them as the snapshot."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.operators import device_lists, metrics, records, signal, ticket_lists
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder
from fibregrade.sources.schemas import REFRESH_SOURCES
from fibregrade.sources.scratch import cached, materialize, scratch_scope
from fibregrade.sources.snapshots import (
    DOCUMENTS,
    META,
    RECORDS,
    write_documents,
    write_snapshot,
)


class Reports(NamedTuple):
    """The three reports for one business date, keyed by raw provider id."""

    provider_inputs: DataFrame
    weak_devices: DataFrame
    overdue_tickets: DataFrame


def build_reports(
    tables: Mapping[str, DataFrame],
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    ping_measures_df: DataFrame | None = None,
) -> Reports:
    """Build the reports in one snapshots scan, using daily `ping_measures_df` over pings if given."""
    if ping_measures_df is None:
        ping_measures_df = signal.build_ping_measures(tables["device_pings"], rules)
    status_df = materialize(
        metrics.build_provider_status(tables["snapshots"], as_of, rules)
    )
    complaints_df = tables["complaints"]
    customers_df = tables["active_customers"]
    addresses_df = tables["device_addresses"]
    return Reports(
        metrics.build_inputs_from_status(
            status_df, tables["telemetry"], complaints_df, as_of, rules
        ),
        device_lists.weak_devices(
            status_df,
            tables["accounts"],
            ping_measures_df,
            customers_df,
            addresses_df,
            as_of,
            rules,
        ),
        ticket_lists.overdue_tickets(
            status_df, complaints_df, tables["connections"], as_of, rules
        ),
    )


def build_snapshot(
    tables: Mapping[str, DataFrame],
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    ping_measures_df: DataFrame | None = None,
) -> DataFrame:
    """Merge the output of `build_reports` into one nested record per provider."""
    return records.build_provider_snapshot(
        *build_reports(tables, as_of, rules, ping_measures_df)
    )


def build_snapshot_metadata(
    snapshot_df: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the metadata row to publish, including the source table names."""
    metadata_df = records.snapshot_meta(snapshot_df, now, rules)
    return metadata_df.withColumn("sources", F.lit(list(REFRESH_SOURCES)))


def stage_snapshot(
    draft: Draft,
    snapshot_df: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    documents: bool = False,
) -> None:
    """Write a snapshot's records and metadata, and optionally the documents that the pages load.

    If the output already has documents, they are always regenerated to stay in sync with the records.
    """
    with cached(snapshot_df):
        records_df = snapshot_df.select(*records.RECORD_COLUMNS)
        write_snapshot(
            draft, records_df, build_snapshot_metadata(snapshot_df, now, rules)
        )
    if documents or DOCUMENTS in draft:
        write_documents(
            draft, records.records_to_entries(draft.read(RECORDS)), draft.read(META)
        )


def refresh(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    as_of: date,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    documents: bool = False,
) -> None:
    """Replace the entire published snapshot. If the run fails, the previous one stays in place."""
    with scratch_scope(), output.publish() as draft:
        stage_snapshot(
            draft, build_snapshot(tables, as_of, rules), now, rules, documents
        )
