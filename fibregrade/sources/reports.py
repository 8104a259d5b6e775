"""Ad hoc SQL reports over the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources.abc import Traversable
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from fibregrade.sources.scratch import checkpoint
from fibregrade.sources.warehouse import Warehouse


class ReportError(RuntimeError):
    """A report could not be read, planned or executed."""


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Register each source table as a temporary view and plan `query`.

    Parameters use the `:name` syntax and are bound as values, which prevents SQL injection.
    """
    for table, df in warehouse.items():
        df.createOrReplaceTempView(table)
    return warehouse.spark.sql(query, args=dict(parameters or {}))


def run_report(
    warehouse: Warehouse,
    report: Traversable | str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Eagerly execute a UTF-8 SQL file so that any failure is raised with the report's name.

    The result preserves the query's row order and supports any column names and types.
    """
    path = Path(report) if isinstance(report, str) else report
    try:
        return checkpoint(
            run_sql(warehouse, path.read_text(encoding="utf-8"), parameters)
        )
    except (OSError, UnicodeError, PySparkException, Py4JJavaError) as error:
        raise ReportError(f"report {path.name} failed: {error}") from error
