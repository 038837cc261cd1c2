"""Streaming upserts into tables that hold the current state of each entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.dashboard.layers import Layer
from kerbside.feeds.builtin import STATIONS
from kerbside.feeds.decoding import get_valid_rows, rejected
from kerbside.operators.frames import union_with_label
from kerbside.operators.latest import latest_per_key, latest_n_per_group, recency_key
from kerbside.session import cached, ensure_parallelism
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, force_batch_evaluation, start_foreach_batch

_STATION_STATE_COLUMNS = [
    "id",
    "seq",
    "ts",
    "name",
    "empty_slots",
    "free_bikes",
    "status",
]


def start_upserts(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    key_cols: Sequence[str],
    trigger_interval: timedelta | None = None,
) -> Job:
    """Upsert each batch's changed rows from a streaming aggregation into a keyed table."""
    table = warehouse.state(name, key_cols)
    upsert = force_batch_evaluation(table.merge)
    query = start_foreach_batch(
        aggregated_df,
        warehouse.checkpoint(name),
        upsert,
        trigger_interval,
        mode="update",
    )
    return Job(query, table.read)


def start_latest_state(
    streams: Mapping[Layer, DataFrame],
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> Job:
    """Maintain each entity's latest reading and row count, using one state row per entity."""
    readings = union_with_label(
        {layer.name: layer.readings(df) for layer, df in streams.items()}, "layer"
    )
    latest_df = (
        readings.filter(F.col("entity").isNotNull())
        .withColumn("recency", recency_key())
        .groupBy("layer", "entity")
        .agg(
            F.max_by("seq", "recency").alias("seq"),
            F.max("ts").alias("ts"),
            F.max_by("metric", "recency").alias("metric"),
            F.count("*").alias("observations"),
        )
    )
    return start_upserts(
        latest_df, warehouse, "latest_state", ["layer", "entity"], trigger_interval
    )


def start_station_state(
    history: DataFrame,
    messages: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> Job:
    """Seed a table with each station's latest historical row and upsert newer messages into it.

    On timestamp ties, a message takes precedence over a historical row. `outcome` records whether
    a row was `kept` from the history, `updated` by a message, or `inserted` for a station missing
    from the history.
    """
    state = warehouse.state("station_state", ["id"])
    quarantine = warehouse.quarantine("station_state")
    if not state.exists():
        seed_df = latest_per_key(history, "id").select(
            *_STATION_STATE_COLUMNS, F.lit("kept").alias("outcome")
        )
        state.merge(seed_df, "seed")

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        with cached(STATIONS.decode(ensure_parallelism(batch_df))) as decoded:
            quarantine.append_packed(rejected(decoded), batch_id)
            updates_df = latest_n_per_group(
                get_valid_rows(decoded).filter(F.col("id").isNotNull()), ["id"]
            )
            state.merge(_filter_newer_messages(updates_df, state.read()), batch_id)

    query = start_foreach_batch(
        messages, warehouse.checkpoint("station_state"), upsert, trigger_interval
    )
    return Job(query, state.read)


def _filter_newer_messages(updates_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return updates that supersede their station's stored row or belong to a new station."""

    def build_precedence_key(is_message: Column) -> Column:
        return F.struct("ts", is_message.alias("is_message"), "seq")

    existing_df = state_df.select(
        "id",
        build_precedence_key(F.col("outcome") != "kept").alias("to_beat"),
        (F.col("outcome") != "inserted").alias("was_seeded"),
    )
    outcome = F.when(F.col("was_seeded"), "updated").otherwise("inserted")
    return (
        updates_df.join(existing_df, "id", "left")
        .filter(
            F.col("to_beat").isNull()
            | (build_precedence_key(F.lit(True)) > F.col("to_beat"))
        )
        .select(*_STATION_STATE_COLUMNS, outcome.alias("outcome"))
    )
