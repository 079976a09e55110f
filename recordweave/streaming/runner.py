"""Starting a streaming query for one consumer group and running it over what has arrived.

A consumer group is a checkpoint folder: restarting with the same folder resumes
after the last committed micro-batch, and another folder is an independent group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    sink_path: str | None = None,
    output_mode: str = "append",
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, committing each, then stop.

    Either ``handler`` (a ``foreachBatch`` function) or a file sink
    (``sink_format`` and ``sink_path``) receives the batches.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def run_every(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], interval: str = "1 second"
) -> StreamingQuery:
    """Keep processing as records arrive, committing progress every ``interval``; the caller stops it."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(processingTime=interval)
        .start()
    )
