"""Run streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.sources.workspace import releasing_intermediates


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    By default, the job processes all available files in one batch and returns, which suits scheduled runs.
    ``files_per_batch`` limits the batch size. With a ``poll_interval``, such as "5 minutes", the job runs
    until it is stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    pace: Pace,
) -> None:
    """Process each micro-batch at least once, resuming from the checkpoint in ``<job_dir>/progress``."""
    trigger = (
        {"processingTime": pace.poll_interval}
        if pace.poll_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        releasing_intermediates()(process_batch)
    )
    query = (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
