"""Streaming readers for feeds: source tables that arrive in batches."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions.dates import timestamp_ntz_literal
from fibregrade.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from fibregrade.sources.scratch import scratch_folder
from fibregrade.sources.warehouse import Warehouse

# Maximum input size per micro-batch when processing a backlog. Each batch is published separately.
BATCH_BYTES = 256 << 30

# By default, a file stream ignores files more than a week older than the newest it has read.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}
# A stream reads a batch's files more than once if any of their paths contains a glob character.
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")


def read_feed(
    spark: SparkSession,
    inbox: str,
    table: str,
    batch_bytes: int = BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(inbox)


def split_into_batches(
    warehouse: Warehouse, table: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split a stored feed by arrival time. Each row belongs to exactly one batch."""
    remaining_df = warehouse[table]
    arrival_col = F.col(ARRIVAL_COLUMNS[table])
    batches = []
    for boundary in boundaries:
        batches.append(
            remaining_df.filter(arrival_col < timestamp_ntz_literal(boundary))
        )
        remaining_df = remaining_df.filter(
            arrival_col >= timestamp_ntz_literal(boundary)
        )
    return [*batches, remaining_df]


def even_batch_boundaries(
    warehouse: Warehouse, table: str, deliveries: int
) -> list[datetime]:
    """Return the arrival times that split a stored feed into batches of equal duration."""
    arrival_col = ARRIVAL_COLUMNS[table]
    min_ts, max_ts = (
        warehouse[table].agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    if min_ts is None:
        min_ts = max_ts = datetime.max
    return [
        min_ts + (max_ts - min_ts) * step / deliveries for step in range(1, deliveries)
    ]


def deliver_by_arrival(
    warehouse: Warehouse, table: str, deliveries: int
) -> Iterator[DataFrame]:
    """Copy a stored feed to a landing folder in arrival order, yielding its stream per batch."""
    inbox = scratch_folder(warehouse.spark, "inbox")
    for batch_df in split_into_batches(
        warehouse, table, even_batch_boundaries(warehouse, table, deliveries)
    ):
        batch_df.write.mode("append").parquet(inbox)
        yield read_feed(warehouse.spark, inbox, table)


def deliver_by_file(
    warehouse: Warehouse, table: str, deliveries: int
) -> Iterator[DataFrame]:
    """Stream a stored feed in place, widening the glob filter on each yield until all files match.

    Falls back to `deliver_by_arrival` if there are too few files or a path has glob characters.
    """
    paths = [unquote(path) for path in warehouse[table].inputFiles()]
    names = sorted({path.rpartition("/")[2] for path in paths})
    if len(names) < max(deliveries, 2) or any(map(_GLOB_CHARACTER.search, paths)):
        yield from deliver_by_arrival(warehouse, table, deliveries)
        return
    folder = warehouse.path(table)
    patterns = [
        ",".join(names[: len(names) * step // deliveries])
        for step in range(1, deliveries)
    ]
    for pattern in [*patterns, "*"]:
        yield read_feed(
            warehouse.spark,
            folder,
            table,
            pathGlobFilter=f"{{{pattern}}}",
            **_NO_FILE_AGE_LIMIT,
        )
