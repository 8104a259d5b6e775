"""Analytics events for page opens, emitted as the opens arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fibregrade.jobs.events import EVENTS, append_events
from fibregrade.sources.outputs import OutputFolder
from fibregrade.streaming.runner import publish_batches


def start(
    page_opens: DataFrame,
    names: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Label each page open exactly once, even if late, from the static `campaigns.event_names`."""
    return publish_batches(
        page_opens,
        output,
        EVENTS,
        lambda draft, batch: append_events(draft, batch, names),
        every,
    )
