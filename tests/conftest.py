from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from fibregrade.session import create_session
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import SCHEMAS
from tests import awkward
from tests.support import arrow_table, write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler, whose cost outweighs its benefit on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Expose session time zone dependencies with a DST zone far from UTC and the business zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class Sources(dict):
    """Source directories by name. TEST_DATA_DIR is only required by tests that use a sample."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"sample": "sf0.01", "large_sample": "sf0.1"}[name]
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sources(tmp_path_factory: pytest.TempPathFactory) -> Sources:
    """Provide two sample datasets, a synthetic edge-case dataset and an empty dataset."""
    return Sources(
        awkward=write_sources(
            tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
        ),
        empty=write_sources(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a source table from dicts. Rows are current by default."""
    return lambda name, *rows: spark.createDataFrame(
        arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
