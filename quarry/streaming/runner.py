"""Running a streaming aggregate until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.buckets import BucketedTable


def write_running_result(result: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         query_name: str | None = None) -> StreamingQuery:
    """Start ``result`` (a streaming aggregate) in complete mode; after every micro-batch
    the whole current result replaces ``result_path``.

    Progress and aggregation state live in ``checkpoint``: a restarted query continues
    from the last committed batch, and a batch that is run again after a failure
    rewrites the same result, so nothing is lost or counted twice. With
    ``available_now`` the query processes what has arrived and stops.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(result, "complete", publish, checkpoint, available_now, processing_time, query_name)


def write_changed_results(result: DataFrame, table: BucketedTable, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          query_name: str | None = None) -> StreamingQuery:
    """Start ``result`` (a streaming aggregate per key of ``table``) in update mode; every
    micro-batch puts the groups that it changed in the place of their earlier results.

    So a batch costs what it changes, however many groups there are. A batch carries whole
    results, not differences: when it is run again after a failure, nothing is counted twice.
    A new checkpoint needs a new table.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.put(batch)

    return _start(result, "update", publish, checkpoint, available_now, processing_time, query_name)


def _start(result: DataFrame, mode: str, publish: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, processing_time: str | None, query_name: str | None) -> StreamingQuery:
    writer = (result.writeStream.outputMode(mode).foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish (or ``timeout_seconds``), then stop it."""
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
