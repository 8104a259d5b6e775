"""Track each device's latest reading and whether it is still reporting.

The table is merge-on-read: each micro-batch appends its latest ping per device without modifying
existing rows. Readers deduplicate to the latest ping, as does compaction to limit table growth.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.groups import get_max_row_per_key
from fibregrade.operators.signal import is_live
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.streaming.runner import publish_batches

DEVICES_TABLE = "devices"


def latest_pings(pings: DataFrame) -> DataFrame:
    """Return the latest ping for each device, preferring pings with a non-null reading.

    Ties are broken deterministically, so duplicates and arrival order do not affect the result.
    """
    level = F.col("optical_avg")
    sort_keys = "date_ist", "hour_ist", "loaded_at", -level, F.bitwise_not("partner_id")
    return get_max_row_per_key(pings, ["device_id"], [level.isNotNull(), *sort_keys])


def _upsert(draft: Draft, batch: DataFrame) -> None:
    draft.append(DEVICES_TABLE, latest_pings(batch), merge=latest_pings)


def start(
    pings: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest ping per device from each micro-batch."""
    valid_df = drop_null_rows(pings, "device_id", "date_ist")
    return publish_batches(valid_df, output, DEVICES_TABLE, _upsert, every)


def device_status(
    release: Release, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each device's status on `as_of`. Computed on read as silent devices emit no events."""
    live = is_live(as_of, rules)
    status = F.when(live, "live").when(~live, "silent").otherwise("no_signal")
    level = F.col("optical_avg")
    reading = F.struct(
        "partner_id", F.col("date_ist").alias("last_date"), level.alias("last_dbm")
    )
    return (
        latest_pings(release.read(DEVICES_TABLE))
        .withColumn("reading", F.when(level.isNotNull(), reading))
        .select("device_id", "reading.*")
        .withColumn("status", status)
    )
