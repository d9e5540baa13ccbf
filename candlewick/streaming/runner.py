"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``on_batch`` and stop; a later call
    with the same checkpoint resumes where this one stopped."""
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def start(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], every: str):
    """Start ``on_batch`` as a long-running query that triggers every ``every`` (for
    example ``"2 minutes"``) and return the query handle; it resumes from
    ``checkpoint`` after a restart."""
    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def drain_to_files(stream: DataFrame, checkpoint: str, path: str, fmt: str = "parquet") -> None:
    """Append every available row of ``stream`` to a file sink (exactly once through the
    sink's own log) and stop."""
    q = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
