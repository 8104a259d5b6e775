"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fibregrade.sources.schemas import SCHEMAS

TODAY = date(2024, 1, 30)

day = date.fromisoformat
at = datetime.fromisoformat

_DEFAULTS = {
    "is_active": True,
    "primary_class": "SERVICE_ISSUE",
    "synced_at": at("2024-01-01"),
    "loaded_at": at("2024-01-30 23:00"),
    "received_utc": at("2024-01-30"),
    "fetched_at": at("2024-01-30"),
}
_AUTO_ID_COLUMNS = ("rollup_id", "complaint_id", "open_id", "reply_id")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def arrow_table(name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the named source's schema.

    Omitted auto-ID columns get the row index; other omitted columns get a default or null.
    """
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    records = [
        {**_DEFAULTS, **dict.fromkeys(_AUTO_ID_COLUMNS, n), **row}
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def write_sources(source_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            (1,)
            if value is None
            else (0, round(value, 6) if type(value) is float else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_statement(
    source_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB and return its (column name, Spark type) pairs and result rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def query(source_dir: str, sql: str) -> list[tuple]:
    return run_statement(source_dir, sql)[1]


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate an expression for each input (a tuple or single value), preserving input order."""
    rows = [
        (n, *(row if isinstance(row, tuple) else [row])) for n, row in enumerate(inputs)
    ]
    df = spark.createDataFrame(rows, f"position int, {schema}").coalesce(1)
    return [
        value for _, value in sorted(df.select(F.col("position"), expression).collect())
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign Spark jobs started in this context to a new job group and yield its ID."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _stage_ids(spark: SparkSession, group_id: str) -> set[int]:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids, "the action ran no job"
    return stage_ids


def task_metrics(spark: SparkSession, group_id: str) -> list:
    """Return metrics for every task in a job group. A streaming query's group ID is its `runId`."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [
        store.taskList(stage_id, 0, 2**31 - 1)
        for stage_id in _stage_ids(spark, group_id)
    ]
    metric_options = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    return [option.get() for option in metric_options if option.isDefined()]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of shuffle records its Spark jobs write."""
    with job_group(spark) as group_id:
        action()
    stage_ids = _stage_ids(spark, group_id)
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )
