"""Helpers to start and await streaming queries that write to idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from logging import getLogger

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.session import run_concurrently

log = getLogger(__name__)

# Receives a micro-batch and its batch ID. After a failure it is retried with the same arguments.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Job:
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


class JobsFailedError(RuntimeError):
    """Raised when one or more jobs fail, after the remaining jobs have finished."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(f"failed: {', '.join(errors)}")
        self.errors = dict(errors)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    write_batch: BatchWriter,
    trigger_interval: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of `stream` to `write_batch`.

    Without a `trigger_interval`, the query processes the available data and stops. Batch IDs
    include a suffix of the checkpointed query ID, so multiple streams can share a sink.
    """

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"stream-{query_id[-12:]}-{batch_number:08d}")

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.foreachBatch(write_with_batch_id).start()


def parse_batch_number(batch_id: str) -> int:
    """Extract the zero-based micro-batch number from a batch ID."""
    return int(batch_id.rpartition("-")[2])


def force_batch_evaluation(write_once: Callable[[DataFrame, str], bool]) -> BatchWriter:
    """Wrap an idempotent sink so that the batches it skips are still evaluated.

    `write_once` returns False for a batch it has already written. A stateful query must still
    compute that batch on replay in order to update its state.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not write_once(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return write_batch


def await_all(spark: SparkSession, jobs: Mapping[str, Job]) -> None:
    """Wait for all jobs. Failures are logged immediately and raised once every job has finished."""
    errors = {}

    def await_job(name: str) -> None:
        try:
            jobs[name].query.awaitTermination()
        except StreamingQueryException as error:
            log.error("%s failed: %s", name, error)
            errors[name] = error

    run_concurrently(spark, [partial(await_job, name) for name in jobs])
    if errors:
        raise JobsFailedError(errors) from next(iter(errors.values()))


def await_results(spark: SparkSession, jobs: Mapping[str, Job]) -> dict[str, DataFrame]:
    """Wait for all jobs and return their outputs by job name."""
    await_all(spark, jobs)
    return {name: job.read() for name, job in jobs.items()}
