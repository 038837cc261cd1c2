"""Streaming tests: final tables must not depend on arrival order, batching or failures."""

import json
import os
import random
import re
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from kerbside.feeds import builtin
from kerbside.feeds.custom import create_python_feed
from kerbside.plans import ingestion, live
from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.registry import PLANS
from kerbside.session import run_concurrently, using_settings
from kerbside.sources.catalog import Catalog
from kerbside.sources.dated import DatePartitionedTable
from kerbside.sources.logs import RecordLog, WriteAudit
from kerbside.sources.maintenance import backfill, compact
from kerbside.sources.stretches import IntervalTable
from kerbside.sources.topics import Topic, from_kafka, to_kafka
from kerbside.streaming.delivery import start_console_sink
from kerbside.streaming.ingest import ingest_feeds, start_ingest, start_line_ingest
from kerbside.streaming.panels import start_gauge_totals
from kerbside.streaming.publishing import start_relay
from kerbside.streaming.runner import JobsFailedError
from tests import awkward_messages
from tests import plain_feeds as plain
from tests.compare import (
    assert_same_rows,
    read_table,
    collect_records,
    run_sql,
    utc,
    write_table,
)

STORED_TABLES = [
    "station_status",
    "traffic_status",
    "counter_readings",
    "parking_status",
]
SOURCES_BY_JOB = {
    "stream_gauge_totals": ["station_status"],
    "stream_trailing_averages": ["station_status"],
    "stream_top_stations": ["station_status"],
    "stream_empty_station_alerts": ["station_status"],
    "stream_silent_stations": ["station_status"],
    "stream_congestion_sessions": ["traffic_status"],
    "stream_latest_state": STORED_TABLES,
    "stream_distinct_messages": ["station_messages"],
    "stream_fan_out": ["counter_readings"],
    "append_with_write_audit": STORED_TABLES,
    "snapshot_split_publish": ["station_snapshots"],
    "stream_dashboard": [*STORED_TABLES[:3], "station_status_v1"],
}
DOWNSTREAM_JOBS = [
    name for name, tables in SOURCES_BY_JOB.items() if tables[0] in STORED_TABLES
]
MONITORING_JOBS = [
    "stream_empty_station_alerts",
    "stream_silent_stations",
    "stream_congestion_sessions",
]
NUM_BATCHES = 3


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into time-ordered batches, assigning about 20% of them to a random batch."""
    rng = random.Random(1)
    time_col = next(
        name for name in ("ts", "received_at", "fetched_at") if name in rows[0]
    )
    batches = [[] for _ in range(NUM_BATCHES)]
    for i, row in enumerate(
        sorted(rows, key=lambda row: row[time_col] or utc("1970-01-01"))
    ):
        on_time_batch = i * NUM_BATCHES // len(rows)
        batches[
            rng.randrange(NUM_BATCHES) if rng.random() < 0.2 else on_time_batch
        ].append(row)
    return batches


def delete_last_commits(root: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between sink write and commit."""
    for commits_dir in root.glob("checkpoints/*/commits"):
        last_batch = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch)).unlink()
        (commits_dir / f".{last_batch}.crc").unlink(missing_ok=True)


def run_in_batches(spark, plan, tables: dict[str, list[dict]], work_dir: Path):
    """Restart the plan for each input batch, simulating a crash before the last one."""
    for batch_id in range(NUM_BATCHES):
        for name, rows in tables.items():
            schema = pa.Table.from_pylist(rows).schema
            write_table(
                work_dir / "in" / f"{name}.parquet",
                f"w{batch_id}",
                split_into_batches(rows)[batch_id],
                schema,
            )
        if batch_id == NUM_BATCHES - 1:
            delete_last_commits(work_dir / "out")
        result_df = plan(spark, str(work_dir / "in"), root=str(work_dir / "out"))
    return result_df


@pytest.mark.parametrize(
    "name", [name for name in SOURCES_BY_JOB if name not in DOWNSTREAM_JOBS]
)
def test_output_matches_sql_after_late_rows_restarts_and_replays(
    spark, awkward_dir, tmp_path, name
):
    tables = {table: read_table(awkward_dir, table) for table in SOURCES_BY_JOB[name]}
    result_df = run_in_batches(spark, PLANS[name], tables, tmp_path)
    assert_same_rows(result_df, run_sql(load_sql_definition(name), awkward_dir))


@pytest.mark.parametrize(
    "name, source",
    [
        ("ingest_stations", "station_messages"),
        ("custom_feed_transform", "station_messages"),
        ("station_state_upsert", "station_messages"),
        ("snapshots_to_dashboard", "station_snapshots"),
    ],
)
def test_interrupted_ingest_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, name, source
):
    write_table(
        tmp_path / "in", "station_status", read_table(awkward_dir, "station_status")
    )
    result_df = run_in_batches(
        spark, PLANS[name], {source: read_table(awkward_dir, source)}, tmp_path
    )
    assert_same_rows(result_df, collect_records(PLANS[name](spark, awkward_dir)))


@pytest.mark.parametrize("name", MONITORING_JOBS)
def test_monitoring_job_matches_sql_after_each_row(spark, tmp_path, name):
    events = [(0, 0), (40, 0), (3000, 5), (20, 3), (3010, 0), (-15, 0)]
    for seq, (minute, bikes) in enumerate(events):
        ts = utc("2020-09-29 23:50:00") + timedelta(minutes=minute)
        row = dict(seq=seq, ts=ts, id="a", free_bikes=bikes, idtramo=1, estado=seq + 1)
        write_table(
            tmp_path / "in" / f"{SOURCES_BY_JOB[name][0]}.parquet", f"row{seq}", [row]
        )
        result_df = PLANS[name](spark, str(tmp_path / "in"), root=str(tmp_path / "out"))
        assert_same_rows(result_df, run_sql(load_sql_definition(name), tmp_path / "in"))


@pytest.mark.parametrize("name", DOWNSTREAM_JOBS)
def test_downstream_job_tolerates_late_rows_crashes_and_compaction_between_runs(
    spark, awkward_dir, warehouse, name
):
    catalog = Catalog(spark, awkward_dir)
    retain_all_cutoff = utc("1960-01-01")

    def append_and_compact(table: str, batch_id: int) -> None:
        rows = split_into_batches(read_table(awkward_dir, table))[batch_id]
        batch_df = spark.createDataFrame(
            pa.Table.from_pylist(rows), catalog[table].schema
        )
        warehouse.table(table).append(batch_df.coalesce(1), f"wave-{batch_id}")
        compact(warehouse.table(table), warehouse.archive(table), retain_all_cutoff)

    for batch_id in range(NUM_BATCHES):
        if batch_id == NUM_BATCHES - 1:
            delete_last_commits(Path(warehouse.root, "job"))
        run_concurrently(
            spark,
            [
                partial(append_and_compact, table, batch_id)
                for table in SOURCES_BY_JOB[name]
            ],
        )
        result_df = PLANS[name](
            spark, f"{warehouse.root}/tables", f"{warehouse.root}/job"
        )
    assert_same_rows(result_df, run_sql(load_sql_definition(name), awkward_dir))


def test_maintenance_is_deferred_until_consumer_catches_up_or_is_removed(
    spark, awkward_dir, warehouse
):
    catalog = Catalog(spark, awkward_dir)
    table = warehouse.table("station_status")

    def compact_and_get_skipped_batches() -> set[str]:
        compact(table, warehouse.archive("station_status"), utc("1960-01-01"))
        return {part.batch for part in table.parts() if not part.is_packed}

    for batch_id in (0, 1):
        table.append(
            catalog["station_status"].filter(f"pmod(seq, 2) = {batch_id}"),
            f"half-{batch_id}",
        )
        assert compact_and_get_skipped_batches() == ({"half-1"} if batch_id else set())
        live.stream_gauge_totals(spark, f"{warehouse.root}/tables", warehouse.root)
    assert not compact_and_get_skipped_batches()
    result_df = live.stream_gauge_totals(
        spark, f"{warehouse.root}/tables", warehouse.root
    )
    assert_same_rows(
        result_df, run_sql(load_sql_definition("stream_gauge_totals"), awkward_dir)
    )

    with pytest.raises(RuntimeError, match="gauge_totals"):
        backfill(catalog["station_snapshots"], warehouse)
    table.append(catalog["station_status"].limit(1), "unread")
    Path(warehouse.checkpoint("gauge_totals")).rename(f"{warehouse.root}/retired")
    assert not compact_and_get_skipped_batches()


@pytest.mark.parametrize("name", MONITORING_JOBS)
def test_on_time_batch_does_not_read_or_rewrite_old_partitions(spark, tmp_path, name):
    def write_batch(batch_name: str, hours: range) -> None:
        start = utc("2020-09-01")
        entity = dict(id="a", idtramo=1, estado=1)
        rows = [
            dict(entity, seq=n, ts=start + timedelta(hours=n), free_bikes=n % 2)
            for n in hours
        ]
        write_table(
            tmp_path / "in" / f"{SOURCES_BY_JOB[name][0]}.parquet", batch_name, rows
        )

    def list_old_partition_files() -> set[Path]:
        return set((tmp_path / "out").glob("*/*/obs_date=2020-09-0*/*/*.parquet"))

    write_batch("history", range(0, 300, 7))
    PLANS[name](spark, str(tmp_path / "in"), root=str(tmp_path / "out"))
    original_contents = {file: file.read_bytes() for file in list_old_partition_files()}
    # Corrupt the old partitions so that any attempt to read them fails.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    write_batch("news", range(301, 303))
    result_df = PLANS[name](spark, str(tmp_path / "in"), root=str(tmp_path / "out"))
    assert original_contents and list_old_partition_files() == set(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(result_df, run_sql(load_sql_definition(name), tmp_path / "in"))


def test_interval_table_compacts_only_partitions_that_reach_threshold(spark, tmp_path):
    schema = StructType.fromDDL("id int, until timestamp")
    table = IntervalTable(spark, str(tmp_path), schema, ["id"], "until", fold_every=3)
    old_ts = utc("2020-01-01")
    recent_ts = utc("2020-09-30")
    merges = [
        ([(0, old_ts), (1, None)], []),
        ([(1, recent_ts), (2, None)], [(1, None)]),
        ([(2, recent_ts), (3, None)], [(2, None)]),
    ]
    for batch_id, changes in [*enumerate(merges), (2, merges[2])]:
        upserts_df, deletes_df = (
            spark.createDataFrame(rows, schema) for rows in changes
        )
        table.merge(upserts_df, f"merge-{batch_id}", deletes_df)
    end_times = [old_ts, recent_ts, recent_ts, None]
    assert_same_rows(
        table.read(), [{"id": n, "until": end} for n, end in enumerate(end_times)]
    )
    assert sorted(row.id for row in table.reopen(recent_ts.date()).collect()) == [
        1,
        2,
        3,
    ]
    assert [part.day for part in table.changes.parts() if part.is_packed] == [None]


def test_line_ingest_preserves_sequence_numbers_and_timestamps_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("the quarantine is unreachable")

    def ingest():
        return start_line_ingest(
            builtin.PARKING, str(tmp_path / "in"), warehouse
        ).result()

    messages = [
        row
        for row in awkward_messages.make_messages("parking")
        if row["payload"] is not None
    ]
    lines = [re.sub("[\r\n]", " ", row["payload"]) for row in messages]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(["", *lines, "  "]))
    started_at = datetime.now(timezone.utc).replace(microsecond=0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DatePartitionedTable, "append_packed", fail_write)
        ingest()
    failed_at = datetime.now(timezone.utc)
    (tmp_path / "in" / "b.json").write_text("\n".join(lines))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        stored = collect_records(ingest())
    quarantined = collect_records(warehouse.quarantine("parking_status").read())

    expected_messages = [
        dict(seq=batch_id * 2**36 + line_number, received_at=started_at, payload=line)
        for batch_id in (0, 1)
        for line_number, line in enumerate(
            (line for line in lines if line.strip(" ")), 1
        )
    ]
    valid, invalid = plain.split_valid_and_rejected("parking", expected_messages)
    assert_same_rows(
        stored, [{name: row[name] for name in ("seq", "id")} for row in valid]
    )
    assert_same_rows(
        quarantined,
        [{name: row[name] for name in ("seq", "reason", "payload")} for row in invalid],
    )
    timestamps = {row["ts"] for row in stored if row["seq"] < 2**36}
    timestamps |= {
        row["received_at"].replace(microsecond=0)
        for row in quarantined
        if row["seq"] < 2**36
    }
    assert len(timestamps) == 1 and started_at <= timestamps.pop() <= failed_at


def make_parking_lines() -> list[str]:
    # Synthetic data: a mix of valid and deliberately corrupted messages.
    payloads = [row["payload"] for row in awkward_messages.make_messages("parking")]
    return [
        re.sub("[\r\n]", " ", payload) for payload in payloads if payload is not None
    ]


def test_decoded_batch_is_cached_before_audit_log_and_quarantine_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    def get_fully_cached_rdd_ids() -> set[int]:
        rdd_infos = spark._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in rdd_infos
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def record_cache_count(*_):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        cache_counts.append(len(get_fully_cached_rdd_ids() - initial_rdd_ids))

    cache_counts = []
    initial_rdd_ids = get_fully_cached_rdd_ids()
    monkeypatch.setattr(WriteAudit, "append", record_cache_count)
    monkeypatch.setattr(RecordLog, "append", record_cache_count)
    monkeypatch.setattr(DatePartitionedTable, "append_packed", record_cache_count)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(make_parking_lines()))
    start_line_ingest(builtin.PARKING, str(tmp_path / "in"), warehouse).result()
    # Each write sees two cached RDDs: the raw lines and the decoded rows.
    assert cache_counts == [2, 2, 2]


@pytest.mark.parametrize(
    "lines",
    [[], ["", "  "], ["", *make_parking_lines()]],
    ids=["empty", "blank", "messages"],
)
def test_line_ingest_reads_input_once_and_unpersists_it(
    spark, warehouse, tmp_path, lines
):
    (tmp_path / "in").mkdir()
    for name in ("a.json", "copy.json"):
        (tmp_path / "in" / name).write_text("".join(f"{line}\n" for line in lines))
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    job = start_line_ingest(builtin.PARKING, str(tmp_path / "in"), warehouse)
    rows = collect_records(job.result()) + collect_records(
        warehouse.quarantine("parking_status").read()
    )
    expected_count = 2 * sum(bool(line.strip(" ")) for line in lines)
    assert sorted(row["seq"] for row in rows) == list(range(1, expected_count + 1))
    assert sum(
        progress.numInputRows for progress in job.query.recentProgress
    ) == 2 * len(lines)
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_subscribing_to_missing_topic_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Topic(spark, tmp_path / "staitons").subscribe()


def test_subscription_reads_new_file_with_old_modification_time(
    spark, warehouse, tmp_path
):
    for seq, mtime in enumerate([utc("2020-10-01"), utc("2019-01-01")]):
        write_table(
            tmp_path / "topic",
            f"m{seq}",
            [dict(seq=seq, received_at=mtime, payload="")],
        )
        os.utime(tmp_path / "topic" / f"m{seq}.parquet", (0, mtime.timestamp()))
        relay_job = start_relay(
            Topic(spark, tmp_path / "topic").subscribe(), warehouse, "copy"
        )
        assert relay_job.result().count() == seq + 1


def test_fan_out_sinks_share_timestamp_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("the log is unreachable")

    started_at = datetime.now(timezone.utc).replace(microsecond=0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RecordLog, "append", fail_write)
        live.stream_fan_out(spark, awkward_dir, root=str(tmp_path))
    failed_at = datetime.now(timezone.utc)
    delivered = collect_records(
        live.stream_fan_out(spark, awkward_dir, root=str(tmp_path))
    )
    (timestamp,) = {row["stamp"] for row in delivered}
    assert started_at <= timestamp <= failed_at
    assert len(delivered) == 2 * len(read_table(awkward_dir, "counter_readings"))


def test_ingest_logs_and_audits_stored_rows(spark, warehouse, tmp_path, caplog):
    caplog.set_level("INFO", "kerbside")
    messages = awkward_messages.make_messages("parking")
    for batch_id, batch in enumerate(split_into_batches(messages)):
        write_table(tmp_path / "topic", f"w{batch_id}", batch)
    subscription = Topic(spark, tmp_path / "topic").subscribe(max_files=1)
    stored_df = start_ingest(builtin.PARKING, subscription, warehouse).result()
    audit_rows = collect_records(warehouse.audit("parking_status").read())
    assert len({row["batch"] for row in audit_rows}) == NUM_BATCHES
    valid, _ = plain.split_valid_and_rejected("parking", messages)
    assert sum(row["row_count"] for row in audit_rows) == len(valid)
    assert sum(map(int, re.findall(r"stored (\d+) rows", caplog.text))) == len(valid)
    expected_df = stored_df.drop("obs_date", "batch")
    assert_same_rows(
        warehouse.log("parking_status").read(expected_df.schema),
        collect_records(expected_df),
    )


def test_feed_failure_is_reported_and_other_feeds_complete(
    spark, awkward_dir, warehouse, tmp_path
):
    (tmp_path / "broken").mkdir()
    # Synthetic data: an invalid Parquet file.
    (tmp_path / "broken" / "part.parquet").write_text("not parquet")
    subscriptions = {
        builtin.COUNTERS: Topic(spark, tmp_path / "broken").subscribe(),
        builtin.PARKING: Catalog(spark, awkward_dir).stream("parking_messages"),
    }
    with pytest.raises(JobsFailedError) as exc_info:
        ingest_feeds(subscriptions, warehouse)
    assert list(exc_info.value.errors) == ["counters"]
    valid, _ = plain.split_valid_and_rejected(
        "parking", awkward_messages.make_messages("parking")
    )
    assert warehouse.catalog()["parking_status"].count() == len(valid)


def test_transform_error_or_schema_mismatch_quarantines_only_that_message(
    spark, warehouse, tmp_path
):
    def parse_words(payload):
        for word in payload.split():
            yield {"word": word, "letters": word if word == "misfit" else len(word)}

    payloads = ["two words", None, "", "a misfit", "end"]
    rows = [
        dict(seq=n, received_at=utc("2020-10-01"), payload=p)
        for n, p in enumerate(payloads)
    ]
    write_table(tmp_path / "topic", "all", rows)
    feed = create_python_feed("words", "word string, letters int", parse_words)
    stored_df = start_ingest(
        feed, Topic(spark, tmp_path / "topic").subscribe(), warehouse
    ).result()
    assert sorted(stored_df.select("seq", "word", "letters").collect()) == [
        (0, "two", 3),
        (0, "words", 5),
        (4, "end", 3),
    ]
    quarantined_df = (
        warehouse.quarantine("words").read().select("seq", "payload", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (1, None, "transform_failed"),
        (3, "a misfit", "transform_failed"),
    ]


def test_records_requiring_lossy_conversion_are_rejected_with_error_detail(spark):
    payloads = [
        '{"n": 3}',
        "{}",
        '{"n": 3.7}',
        '{"m": 3}',
        '{"tags": "ab"}',
        '{"n": 1e99}',
        "{",
    ]
    rows = [(seq, utc("2020-10-01"), payload) for seq, payload in enumerate(payloads)]
    messages_df = spark.createDataFrame(
        rows, "seq long, received_at timestamp, payload string"
    )
    feed = create_python_feed(
        "plain", "n bigint, tags array<string>", lambda text: [json.loads(text)]
    )
    decoded = collect_records(feed.decode(messages_df).sort("seq"))
    assert [row["reason"] for row in decoded] == [None] * 2 + ["transform_failed"] * 5
    error_types = [row["reason_detail"].partition("(")[0] for row in decoded[2:]]
    assert error_types == [
        "TypeError",
        "KeyError",
        "TypeError",
        "TypeError",
        "JSONDecodeError",
    ]


def test_processing_time_stream_keeps_running_and_drops_rows_behind_watermark(
    spark, warehouse, tmp_path
):
    def write_event(name, event_time):
        row = {
            "ts": utc(f"2020-09-30 {event_time}"),
            "empty_slots": 1500,
            "free_bikes": 1,
        }
        write_table(tmp_path / "stations", name, [row])

    write_event("first", "12:01:00")
    stream_df = Catalog(spark, tmp_path).stream("stations")
    job = start_gauge_totals(
        stream_df, warehouse, timedelta(seconds=0.2), lateness=timedelta(hours=1)
    )
    try:
        job.query.processAllAvailable()
        write_event("late", "11:30:00")
        write_event("too_late", "09:00:00")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    band_by_window = {
        row["window_end"]: row["empty_slots_band"]
        for row in collect_records(job.read())
    }
    assert band_by_window == {
        utc("2020-09-30 12:05:00"): "yellow",
        utc("2020-09-30 11:35:00"): "yellow",
    }


def test_subscriptions_deliver_new_input_without_duplicates(
    spark, awkward_dir, tmp_path
):
    topics = {
        name: read_table(awkward_dir, name) for name in builtin.FEED_TOPICS.values()
    }
    result_df = run_in_batches(spark, ingestion.topic_subscriptions, topics, tmp_path)
    assert_same_rows(
        result_df, run_sql(load_sql_definition("topic_subscriptions"), awkward_dir)
    )


def test_quarantine_stores_new_input_without_duplicates(spark, awkward_dir, tmp_path):
    topics = {
        name: read_table(awkward_dir, name) for name in builtin.FEED_TOPICS.values()
    }
    result_df = run_in_batches(spark, ingestion.quarantine_replay, topics, tmp_path)
    assert_same_rows(
        result_df, collect_records(ingestion.quarantine_replay(spark, awkward_dir))
    )
    summary_df = ingestion.ingest_all_feeds(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert {row.feed: row.rejected for row in summary_df.collect()} == {
        feed.name: len(plain.split_valid_and_rejected(feed.name, topics[name])[1])
        for feed, name in builtin.FEED_TOPICS.items()
    }


def test_console_sink_prints_all_records_including_null_fields(spark, tmp_path, capsys):
    racks = [{"seq": n, "id": f"P{n}" if n else None} for n in range(570)]
    write_table(tmp_path / "racks", "all", racks)
    stream_df = Catalog(spark, tmp_path).stream("racks")
    start_console_sink(stream_df, str(tmp_path / "progress")).awaitTermination()
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 570 and '{"seq":0,"id":null}' in output_lines


def test_from_kafka_converts_records_to_messages(spark):
    kafka_df = spark.createDataFrame(
        [(41, 2, utc("2020-10-01"), "{ç}".encode())],
        "offset long, partition int, timestamp timestamp, value binary",
    )
    expected = {
        "seq": 41 * 2**16 + 2,
        "pos": 2,
        "received_at": utc("2020-10-01"),
        "payload": "{ç}",
    }
    assert collect_records(from_kafka(kafka_df)) == [expected]


def test_to_kafka_keys_messages_by_entity_id(spark):
    messages_df = spark.createDataFrame(
        [('{"properties": {"id": "P1"}}',), ("",)], "payload string"
    )
    kafka_records = to_kafka(messages_df, "properties.id").collect()
    assert kafka_records == [("P1", '{"properties": {"id": "P1"}}'), (None, "")]
