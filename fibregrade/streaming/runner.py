"""Start streams that publish each micro-batch exactly once, and replay stored feeds.

Every job keeps its state in its own tables instead of Spark's state store. As a result, no watermark
can drop late rows, and the number of state partitions is not fixed when a stream first starts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fibregrade.sources.feeds import deliver_by_arrival, deliver_by_file
from fibregrade.sources.outputs import Draft, OutputFolder
from fibregrade.sources.scratch import scratch_scope
from fibregrade.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


def start_stream(
    writer: DataStreamWriter, output: OutputFolder, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream, triggered every `interval` (e.g. "1 hour") or until caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{output.path}/_checkpoints/{name}"
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def publish_batches(
    stream: DataFrame,
    output: OutputFolder,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that uses `process_batch` to build one release of `output` per micro-batch.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    skipped. Only the last batch is ever replayed, so an earlier ID indicates a lost checkpoint.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if output.current().marks.get(name, batch_id) > batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is behind the tables in {output.path}"
            )
        with scratch_scope():
            output.publish_once(
                name, lambda draft: process_batch(draft, batch), batch_id
            )

    return start_stream(
        stream.writeStream.foreachBatch(publish_batch), output, name, interval
    )


def replay(
    warehouse: Warehouse,
    tables: Sequence[str],
    *jobs: Callable[..., StreamingQuery],
    deliveries: int = REPLAY_BATCHES,
    any_order: bool = False,
) -> None:
    """Rebuild streaming job outputs by replaying stored feeds in arrival order.

    Each job is called with one stream per table. It is restarted after every delivery and runs
    until it has caught up, as it would under a scheduler. Set `any_order` for order-independent
    jobs to deliver the stored files directly, which avoids rewriting each feed.
    """
    deliver = deliver_by_file if any_order else deliver_by_arrival
    for streams in zip(*[deliver(warehouse, table, deliveries) for table in tables]):
        queries = [start_job(*streams) for start_job in jobs]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
