"""Export the three provider reports to Parquet, with one record per provider, sorted by provider."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.jobs.refresh import build_reports
from fibregrade.operators.groups import collect_ordered_list
from fibregrade.operators.records import sort_by_provider
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.scratch import cached, scratch_scope


def _collect_ranked_items(
    ranked_df: DataFrame, total_col: str, output_col: str
) -> DataFrame:
    fields = [
        column for column in ranked_df.columns if column not in ("csp_id", total_col)
    ]
    return collect_ordered_list(ranked_df, ["csp_id", total_col], fields, output_col)


def export_reports(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite each `<output>/<report>`. Read in file name order, rows ascend by raw provider id."""
    with scratch_scope(), output.publish() as draft:
        reports = build_reports(tables, as_of, rules)
        nested_reports = reports._replace(
            weak_devices=_collect_ranked_items(reports.weak_devices, "weak_n", "worst"),
            overdue_tickets=_collect_ranked_items(
                reports.overdue_tickets, "open_n", "tickets"
            ),
        )
        for name, report_df in nested_reports._asdict().items():
            # Cache because a global sort reads its input twice, first to sample partition bounds.
            with cached(report_df):
                draft.replace(name, sort_by_provider(report_df))


def read_in_order(output: OutputFolder, report: str) -> DataFrame:
    """Read an exported report as plain Parquet, adding each record's 1-based position as `row_no`."""
    report_df = output.spark.read.parquet(f"{output.path}/{report}")
    records_df = report_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_counts_df = records_df.groupBy("release", "file_name").count()
    running_total = F.sum("count").over(
        Window.partitionBy("release").orderBy("file_name")
    )
    offsets_df = file_counts_df.select(
        "file_name", (running_total - F.col("count") + 1).alias("row_no")
    )
    return (
        records_df.join(offsets_df, "file_name")
        .withColumn("row_no", F.col("row_no") + F.col("row_index"))
        .drop("release", "file_name", "row_index")
    )
