"""Access to the source tables, each stored as a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fibregrade.sources import files
from fibregrade.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """A source is unreadable, is missing a declared column, or has a column type mismatch."""


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the declared schema of `table`, avoiding inference from file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Raise `SchemaError` unless the files contain every declared column with its declared type.

    Without this check, reading with the declared schema silently fills a dropped column with nulls.
    """
    try:
        actual_types = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaError(
            f"{table}: no common schema can be read from {path}"
        ) from error
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


class Warehouse(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the source tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return scan_table(self.spark, self.path(table), table)

    def __contains__(self, table: object) -> bool:
        return table in SCHEMAS and files.exists(self.spark, self.path(table))

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, *tables: str) -> list[DataFrame]:
        """Return a DataFrame for each table, in the order given."""
        return [self[table] for table in tables]

    def check(self, table: str) -> None:
        """Raise `SchemaError` if a table's files do not match its declared schema."""
        check_schema(self.spark, self.path(table), table)
