"""Test the CLI, from snapshot ingestion to dashboard output."""

import json

import pytest

from kerbside.cli import main
from kerbside.plans import ingestion
from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.registry import PLANS
from tests.awkward_messages import VALID_DOCUMENTS
from tests.compare import assert_same_rows, read_table, collect_records, run_sql
from tests.plain_feeds import split_valid_and_rejected


def read_output_panels(spark, output_dir) -> list[dict]:
    return [
        row | {"panel": panel_dir.name}
        for panel_dir in output_dir.iterdir()
        for row in collect_records(spark.read.parquet(str(panel_dir)))
    ]


def test_plans_command_lists_every_plan_with_summary(capsys):
    main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_plans_command_prints_full_description_of_named_plan(capsys):
    main(["plans", "rebalancing_moves"])
    assert "two kilometres" in capsys.readouterr().out


def test_split_ingest_compact_and_dashboard_match_end_to_end_plan(
    spark, small_data_dir, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(["split", f"{small_data_dir}/station_snapshots.parquet", *warehouse_args])
    main(["ingest", f"stations={tmp_path}/topics/stations", *warehouse_args])
    main(["compact", "station_status", "--keep-from", "2020-03-01", *warehouse_args])
    options = ["--as-of", "2020-10-03T01:10+01:00", "--layers", "stations"]
    main(
        ["dashboard", f"{tmp_path}/tables", *options, "--output", f"{tmp_path}/panels"]
    )
    expected = collect_records(ingestion.snapshots_to_dashboard(spark, small_data_dir))
    assert_same_rows(read_output_panels(spark, tmp_path / "panels"), expected)


def test_first_edition_writes_panels_with_map_geometry(spark, awkward_dir, tmp_path):
    options = ["--as-of", "2020-09-30T12:00", "--output", str(tmp_path)]
    main(["dashboard", awkward_dir, "--first-edition", *options])
    actual = read_output_panels(spark, tmp_path)
    assert_same_rows(
        actual, run_sql(load_sql_definition("dashboard_first_edition"), awkward_dir)
    )
    assert all(("geometry" in row) == row["panel"].startswith("map_") for row in actual)


def test_refresh_with_table_patterns_matches_dashboard_at_same_timestamp(
    spark, awkward_dir, tmp_path
):
    options = [awkward_dir, "--pattern", "stations=station_status*", "--output"]
    main(
        [
            "refresh",
            *options,
            f"{tmp_path}/live",
            "--warehouse",
            f"{tmp_path}/own",
            "--once",
        ]
    )
    refresh_rows = collect_records(spark.read.parquet(f"{tmp_path}/live"))
    main(
        [
            "dashboard",
            *options,
            f"{tmp_path}/fixed",
            "--as-of",
            refresh_rows[0]["as_of"].isoformat(),
        ]
    )
    columns = [
        "panel",
        "item",
        "amount",
        "band",
        "label",
        "colour",
        "shade",
        "coordinates",
    ]
    dashboard_rows = read_output_panels(spark, tmp_path / "fixed")
    assert_same_rows(
        refresh_rows,
        [{name: row.get(name) for name in columns} for row in dashboard_rows],
    )


def test_ingests_json_lines_into_custom_table(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "racks.json").write_text(
        f"{json.dumps(VALID_DOCUMENTS['parking'])}\r\n" * 3
    )
    options = ["--json-lines", "--table", "racks", "--warehouse", f"{tmp_path}/own"]
    main(["ingest", f"parking={tmp_path}/lines", *options])
    racks_df = spark.read.parquet(f"{tmp_path}/own/tables/racks")
    assert sorted(row.seq for row in racks_df.collect()) == [1, 2, 3]


def test_plan_runs_on_backfilled_table(spark, small_data_dir, tmp_path):
    snapshots_path = f"{small_data_dir}/station_snapshots.parquet"
    main(
        [
            "backfill",
            snapshots_path,
            "--last",
            "2020-10-02",
            "--warehouse",
            str(tmp_path),
        ]
    )
    options = ["--as-of", "2020-10-04", "--output", f"{tmp_path}/latest"]
    main(["run", "latest_station_status", f"{tmp_path}/tables", *options])
    assert {
        row["ts"].day
        for row in collect_records(spark.read.parquet(f"{tmp_path}/latest"))
    } == {2}


def test_streaming_job_stays_in_sync_with_table_after_ingest_and_replay(
    spark, small_data_dir, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    tables_dir = f"{tmp_path}/tables"
    topic_path = f"{small_data_dir}/station_messages.parquet"
    counts = []
    for command in (
        ["ingest", f"stations={topic_path}", "--no-log-records"],
        ["replay", "stations"],
    ):
        main([*command, *warehouse_args])
        output_dir = f"{tmp_path}/after-{command[0]}"
        main(
            [
                "run",
                "stream_gauge_totals",
                tables_dir,
                *warehouse_args,
                "--output",
                output_dir,
            ]
        )
        counts.append(
            sum(
                row["observations"]
                for row in collect_records(spark.read.parquet(output_dir))
            )
        )
        assert counts[-1] == spark.read.parquet(f"{tables_dir}/station_status").count()
    assert 0 < counts[0] < counts[1]


def test_tap_prints_all_decoded_records(spark, small_data_dir, capsys):
    main(["tap", f"stations={small_data_dir}/station_messages.parquet"])
    printed_seqs = [
        json.loads(line)["seq"] for line in capsys.readouterr().out.split("\n")[:-1]
    ]
    valid_rows, _ = split_valid_and_rejected(
        "stations", read_table(small_data_dir, "station_messages")
    )
    assert sorted(printed_seqs) == sorted(row["seq"] for row in valid_rows)


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "station_name_totals", "anywhere", "--as-of", "2020-10-04"],
        ["ingest", "trams=anywhere", "--warehouse", "anywhere"],
        ["dashboard", "anywhere", "--span", "7 weeks"],
    ],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code
