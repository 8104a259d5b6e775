"""Validate the refresh source tables and load their current, valid rows."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fibregrade.operators.combine import union_by_name
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.sources.schemas import REFRESH_SOURCES, REQUIRED_COLUMNS, SCHEMAS
from fibregrade.sources.warehouse import Warehouse


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds a source's rejected rows."""
    return f"{table}_quarantine"


def _is_current(table: str) -> Column:
    is_versioned = "is_active" in SCHEMAS[table].names
    return F.col("is_active").eqNullSafe(True) if is_versioned else F.lit(True)


def _reject_reason(table: str) -> Column:
    """Return `missing_<column>` for the first null or empty required column, or null if valid."""

    def check_required_column(name: str) -> Column:
        is_string = isinstance(SCHEMAS[table][name].dataType, StringType)
        value = F.nullif(name, F.lit("")) if is_string else F.col(name)
        return F.when(value.isNull(), f"missing_{name}")

    return F.coalesce(*map(check_required_column, REQUIRED_COLUMNS[table]))


def _load_source(draft: Draft, table: str, source_df: DataFrame) -> None:
    checked_df = source_df.filter(_is_current(table)).withColumn(
        "reason", _reject_reason(table)
    )
    draft.replace(table, checked_df.filter(F.col("reason").isNull()).drop("reason"))
    draft.replace(
        quarantine_table_name(table), checked_df.filter(F.col("reason").isNotNull())
    )


def _run_per_source_in_parallel(
    spark: SparkSession, action: Callable[[str], None]
) -> None:
    """Run `action` on all sources concurrently, so small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(len(REFRESH_SOURCES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), t)
            for t in REFRESH_SOURCES
        ]
    for future in futures:
        future.result()


def load_sources(warehouse: Warehouse, output: OutputFolder) -> None:
    """Overwrite the landing and quarantine tables of every source.

    All schemas are validated first, so a missing or mistyped column fails the run before any write.
    """
    _run_per_source_in_parallel(warehouse.spark, warehouse.check)
    with output.publish() as draft:
        _run_per_source_in_parallel(
            warehouse.spark, lambda table: _load_source(draft, table, warehouse[table])
        )


def load_report(warehouse: Warehouse, release: Release) -> DataFrame:
    """Reconcile row counts per source. Landed and rejected counts come from the stored tables."""
    count_dfs = []
    for table in REFRESH_SOURCES:
        source_table = F.lit(table).alias("source_table")
        row_count = F.count("*")
        inactive_count = F.count_if(~_is_current(table)).alias("not_current")
        count_dfs += [
            warehouse[table].agg(
                source_table, row_count.alias("rows_read"), inactive_count
            ),
            release.read(quarantine_table_name(table)).agg(
                source_table, row_count.alias("rejected")
            ),
            release.read(table).agg(source_table, row_count.alias("landed")),
        ]
    count_cols = ("rows_read", "not_current", "rejected", "landed")
    return (
        union_by_name(*count_dfs)
        .groupBy("source_table")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
    )
