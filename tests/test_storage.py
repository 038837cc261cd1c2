"""Storage tests: idempotent writes, crash recovery and lossless round trips."""

import gzip
import json
import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbside.plans import tables
from kerbside.sources import maintenance
from kerbside.sources.catalog import Catalog
from kerbside.sources.dated import DatePartitionedTable
from kerbside.sources.documents import load_documents, write_documents
from kerbside.sources.folders import Folder
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.snapshots import audit_snapshots, scan_landed
from kerbside.streaming.publishing import start_snapshot_split
from tests.compare import (
    assert_same_rows,
    read_table,
    collect_records,
    utc,
    write_table,
)

RETENTION_CUTOFF = utc("2020-02-29 12:00:00")


def list_data_files(table: DatePartitionedTable, day: str = "*") -> set[Path]:
    return set(Path(table.folder.path).glob(f"obs_date={day}/*/*.parquet"))


@pytest.fixture
def tiers(spark, awkward_dir, warehouse):
    """Return a live table with three appended batches, an empty archive and the expected rows."""
    history_df = Catalog(spark, awkward_dir)["station_status"]
    live, archive = (
        warehouse.table(name, history_df.schema) for name in ("live", "archive")
    )
    for i in range(3):
        live.append(
            history_df.where(F.pmod("seq", F.lit(3)) == i).repartition(2), f"b{i}"
        )
    return live, archive, read_table(awkward_dir, "station_status")


@contextmanager
def crashing_after(moves: int):
    """Inject an OSError after `moves` successful folder moves and assert the block raises it."""
    remaining_moves = iter(range(moves))
    original_move = Folder.move_to

    def move_or_fail(folder, target):
        if next(remaining_moves, None) is None:
            raise OSError("the machine is gone")
        original_move(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield


def assert_split_at_cutoff(live, archive, rows) -> None:
    assert_same_rows(
        live.read(), [row for row in rows if row["ts"] >= RETENTION_CUTOFF]
    )
    assert_same_rows(
        archive.read(), [row for row in rows if row["ts"] < RETENTION_CUTOFF]
    )


def with_alternating_dates(df, num_days: int):
    return df.withColumn("ts", F.timestamp_seconds(F.col("id") % num_days * 86_400))


def test_append_writes_rows_incrementally_without_sorting(spark, warehouse):
    row_count = 2_000_000
    table = warehouse.table("stations")
    table_dir = Path(table.folder.path)

    def add_file_count(batches):
        for batch in batches:
            yield batch.assign(files_begun=len(list(table_dir.rglob("*.parquet"))))

    df = spark.range(row_count, numPartitions=1)
    file_counts_df = df.mapInPandas(add_file_count, "id long, files_begun long")
    table.append(with_alternating_dates(file_counts_df, 40), "only")
    assert table.read().agg(F.count("*"), F.max("files_begun")).first() == (
        row_count,
        40,
    )
    assert len(list_data_files(table)) == 40


def test_append_partitions_correctly_when_dates_exceed_open_file_limit(
    spark, warehouse
):
    table = warehouse.table("stations")
    epoch = date(1970, 1, 1)
    table.append(with_alternating_dates(spark.range(700, numPartitions=1), 70), "only")
    stored = sorted(
        (row.id, (row.obs_date - epoch).days) for row in table.read().collect()
    )
    assert stored == [(i, i % 70) for i in range(700)]


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, tiers):
    live, _, rows = tiers
    replayed_df = spark.createDataFrame(
        [row for row in rows if row["seq"] % 3 == 1], live.schema
    )
    files_before = list_data_files(live)
    assert not live.append(replayed_df, "b1")
    assert list_data_files(live) == files_before
    assert_same_rows(spark.read.parquet(live.folder.path), rows)


def test_append_replayed_after_compaction_adds_no_duplicates(spark, tiers):
    live, archive, rows = tiers
    maintenance.compact(live, archive, RETENTION_CUTOFF)
    live.append(
        spark.createDataFrame([r for r in rows if r["seq"] % 3 == 2], live.schema), "b2"
    )
    assert_split_at_cutoff(live, archive, rows)


def test_interrupted_append_completes_on_replay(spark, awkward_dir, warehouse):
    history_df = Catalog(spark, awkward_dir)["station_status"]
    table = warehouse.table("stations")
    with crashing_after(moves=2):
        table.append(history_df, "only")
    table.append(history_df, "only")
    assert_same_rows(table.read(), read_table(awkward_dir, "station_status"))


def test_compaction_merges_files_archives_old_rows_and_is_idempotent(tiers):
    live, archive, rows = tiers
    maintenance.compact(live, archive, RETENTION_CUTOFF)
    assert_split_at_cutoff(live, archive, rows)
    assert {
        row["file_count"]
        for row in collect_records(maintenance.summarize_partitions(live, "id", "uid"))
    } == {1}
    compacted_files = list_data_files(live, "2020-09-*") | list_data_files(archive)
    maintenance.compact(live, archive, RETENTION_CUTOFF)
    assert_split_at_cutoff(live, archive, rows)
    assert (
        list_data_files(live, "2020-09-*") | list_data_files(archive) == compacted_files
    )


@pytest.mark.parametrize("moves_before_crash", [0, 4, 11])
def test_interrupted_compaction_completes_on_retry(tiers, moves_before_crash):
    live, archive, rows = tiers
    with crashing_after(moves_before_crash):
        maintenance.compact(live, archive, RETENTION_CUTOFF)
    maintenance.compact(live, archive, RETENTION_CUTOFF)
    assert_split_at_cutoff(live, archive, rows)


def test_compaction_aborts_on_row_loss_and_preserves_live_table(tiers, monkeypatch):
    live, archive, rows = tiers
    append = DatePartitionedTable.append_packed
    is_dropped = F.col("seq") == rows[0]["seq"]
    monkeypatch.setattr(
        DatePartitionedTable,
        "append_packed",
        lambda table, df, batch: append(table, df.where(~is_dropped), batch),
    )
    with pytest.raises(RuntimeError, match="compaction"):
        maintenance.compact(live, archive, RETENTION_CUTOFF)
    assert_same_rows(live.read(), rows)


def test_backfill_overwrites_only_target_dates_and_quarantines_once(
    spark, awkward_dir, warehouse
):
    snapshots_df = Catalog(spark, awkward_dir)["station_snapshots"]
    table = maintenance.backfill(snapshots_df, warehouse)
    quarantine = warehouse.quarantine("station_status")
    loaded = collect_records(table.read().drop("batch"))
    rejected = collect_records(quarantine.read().drop("batch"))
    assert {"empty", "malformed", "no_stations", "missing_key", "bad_value"} == {
        row["reason"] for row in rejected
    }
    out_of_range_row = loaded[0] | {
        "ts": utc("2020-10-01"),
        "obs_date": date(2020, 10, 1),
    }
    table.append(
        spark.createDataFrame([out_of_range_row, loaded[0]], table.schema), "streamed"
    )
    maintenance.backfill(snapshots_df, warehouse, date(2020, 10, 3), date(2020, 10, 3))
    assert_same_rows(table.read(), [*loaded, out_of_range_row])
    assert_same_rows(quarantine.read(), rejected)


def test_keyed_table_merges_changes_in_order_and_compacts_them(spark, tmp_path):
    def make_df(values):
        return spark.createDataFrame(list(values.items()), "key long, value string")

    table, expected = KeyedTable(spark, tmp_path, ["key"], fold_every=3), {}
    for step in range(6):
        upserts, deletes = {step: f"new {step}", 0: None}, {step - 2: "", 0: ""}
        assert table.merge(make_df(upserts), f"step-{step}", deletes=make_df(deletes))
        assert not table.merge(make_df({99: "replayed"}), f"step-{step}")
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_catalog_glob_matches_full_table_names_only(spark, tmp_path):
    for name in ("bike_a", "bike.b", "bike", "public_bikes", "Bike"):
        write_table(tmp_path, name, [{"seq": 1}])
    catalog = Catalog(spark, tmp_path)
    assert catalog.names("bike*") == ["bike", "bike.b", "bike_a"]
    assert catalog.names("bike.*") == ["bike.b"]
    with pytest.raises(FileNotFoundError):
        catalog.family("tram*")


def test_documents_round_trip_with_inferred_types(spark, awkward_dir, tmp_path):
    history_df = Catalog(spark, awkward_dir)["station_status"]
    write_documents(history_df, str(tmp_path / "documents"))
    loaded_df = load_documents(spark, str(tmp_path / "documents"), points=["location"])
    point_type = "struct<lon:double,lat:double>"
    assert dict(loaded_df.dtypes) == dict(history_df.dtypes, location=point_type)
    expected = [
        row | {"location": {"lon": row["longitude"], "lat": row["latitude"]}}
        for row in read_table(awkward_dir, "station_status")
    ]
    assert_same_rows(loaded_df, expected, tolerance=0)


def test_large_export_splits_into_gzip_files_and_schema_inference_reads_all(
    spark, tmp_path
):
    row_count = 250_001
    export_dir = tmp_path / "documents"
    sparse_col = F.when(F.col("id") == row_count - 1, 0.5).alias("share")
    write_documents(
        spark.range(row_count, numPartitions=1).select("id", sparse_col),
        str(export_dir),
    )
    files = sorted(export_dir.glob("*.json.gz"))
    contents = [gzip.decompress(file.read_bytes()) for file in files]
    assert [content.count(b"\n") for content in contents] == [250_000, 1]
    assert 4 * sum(file.stat().st_size for file in export_dir.iterdir()) < sum(
        map(len, contents)
    )
    loaded_df = load_documents(spark, str(export_dir))
    assert loaded_df.dtypes == [("id", "bigint"), ("share", "double")]
    totals_df = loaded_df.agg(F.count("*"), F.sum("id"), F.sum("share"))
    assert totals_df.first() == (row_count, sum(range(row_count)), 0.5)


def test_schema_inference_preserves_datetime_and_numeric_strings(spark, tmp_path):
    document = {
        "year": "2020",
        "day": "2020-09-30",
        "clock": "12:30",
        "place": [-0.5, 39],
    }
    (tmp_path / "one.json").write_text(json.dumps(document))
    loaded_df = load_documents(spark, str(tmp_path), points=["place"])
    assert collect_records(loaded_df) == [
        document | {"place": {"lon": -0.5, "lat": 39.0}}
    ]


def test_point_export_is_lossless_and_partitioned_by_layer(
    spark, awkward_dir, tmp_path
):
    exported = collect_records(
        tables.export_point_encodings(spark, awkward_dir, str(tmp_path))
    )
    for row in exported:
        assert set(row["point_text"]) <= set("0123456789.,-")
        assert [float(coord) for coord in row["point_text"].split(",")] == row[
            "point_array"
        ][::-1]
    files = list(tmp_path.glob("**/layer=*/*.json"))
    assert {file.parent.name for file in files} == {"layer=counters", "layer=parking"}
    assert sum(len(file.read_text().splitlines()) for file in files) == len(exported)


def test_each_landed_file_is_one_snapshot_in_batch_and_streaming(
    spark, warehouse, tmp_path
):
    # Synthetic data: two valid responses with a different schema, and an error page.
    bodies = [
        '{"data":\n {"racks": [{"id": 1},\n null]}}',
        "<html>",
        '{"data": {"racks": [2]}}',
    ]
    (tmp_path / "landed" / "north").mkdir(parents=True)
    for i, body in enumerate(bodies):
        file = tmp_path / "landed" / "north" / f"{i}.json"
        file.write_text(body)
        os.utime(file, (0, utc("2020-10-03").timestamp() + 300 * i))
    snapshots_df = scan_landed(spark, str(tmp_path / "landed"))
    earliest = collect_records(snapshots_df.orderBy("fetched_at"))[0]
    assert (earliest["body"], earliest["fetched_at"]) == (bodies[0], utc("2020-10-03"))
    assert earliest["origin"].endswith("north/0.json")
    audit_df = audit_snapshots(snapshots_df, "data.racks").orderBy("fetched_at")
    assert audit_df.select("outcome", "elements", "gap_seconds").collect() == [
        ("ok", 2, None),
        ("malformed", None, 300),
        ("ok", 1, 300),
    ]
    stream_df = scan_landed(spark, str(tmp_path / "landed"), streaming=True)
    messages_df = start_snapshot_split(
        stream_df, warehouse, "racks", "data.racks"
    ).result()
    assert sorted(row.payload for row in messages_df.collect()) == ["", "2", '{"id":1}']
