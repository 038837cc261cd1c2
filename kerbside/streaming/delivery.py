"""Streaming jobs that write prepared records to multiple sinks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import SECOND, floor_time, format_at_offset
from kerbside.operators.frames import union_with_label
from kerbside.session import run_concurrently
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, start_foreach_batch


def start_fan_out(
    records: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_interval: timedelta | None = None,
) -> Job:
    """Add a processing timestamp to each record and write it to a table and a JSON log.

    In a stream, `current_timestamp` is the checkpointed batch time, so both sinks get the same
    timestamp even if one is written before a failure and the other after the restart.
    """
    timestamped_df = records.withColumn(
        "stamp", floor_time(F.current_timestamp(), SECOND)
    )
    table = warehouse.table(name, timestamped_df.schema, time="stamp")
    log = warehouse.log(name)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        formatted_df = batch_df.withColumn("stamp", format_at_offset("stamp"))
        writes = [
            lambda: table.append(batch_df, batch_id),
            lambda: log.append(formatted_df, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read_sinks() -> DataFrame:
        table_df = table.read().select(*timestamped_df.columns)
        return union_with_label(
            {"table": table_df, "log": log.read(timestamped_df.schema)}, "sink"
        )

    checkpoint = warehouse.checkpoint(f"fan-out-{name}")
    return Job(
        start_foreach_batch(timestamped_df, checkpoint, write_batch, trigger_interval),
        read_sinks,
    )


def start_audited_append(
    records: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_interval: timedelta | None = None,
) -> Job:
    """Append records to a date-partitioned table and audit each write. `Job.read` reconciles the two."""
    table = warehouse.table(name, records.schema)
    audit = warehouse.audit(name)

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.append(batch_df, batch_id)
        audit.append(table.read(table.parts(batch_id)), batch_id)

    query = start_foreach_batch(
        records, warehouse.checkpoint(f"append-{name}"), append_batch, trigger_interval
    )
    return Job(query, lambda: audit.reconcile(table.read()))


def start_console_sink(
    records: DataFrame, checkpoint: str, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Print every record as a line of JSON. Records are fetched one partition at a time."""
    json_col = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )

    def print_batch(batch_df: DataFrame, batch_id: str) -> None:
        for (line,) in batch_df.select(json_col).toLocalIterator():
            print(line)

    return start_foreach_batch(records, checkpoint, print_batch, trigger_interval)
