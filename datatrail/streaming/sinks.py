"""Exactly-once table output for micro-batches.

Each micro-batch writes into its own ``epoch=<id>`` partition with dynamic
partition overwrite. After a failure the stream replays the unfinished epoch
with the same id and the same input, so the rewrite replaces the partial
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.sources.storage import write_partition


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    write_partition(df.withColumn("epoch", F.lit(int(epoch_id))), path, "epoch")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress and state are
    kept in ``checkpoint`` so the next run resumes where this one ended."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
