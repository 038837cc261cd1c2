"""Tests that the corpus CLI commands write the output of their underlying functions."""

from kerbside.llm.__main__ import main
from kerbside.llm.archive_files import read_archive_files
from kerbside.llm.plans import shard_placement
from kerbside.llm.warc import read_warc
from tests.compare import assert_same_rows, collect_records
from tests.llm.test_archives import make_crawl_records


def test_report_command_writes_parquet(spark, small_data_dir, tmp_path):
    main(["shard_placement", small_data_dir, f"{tmp_path}/out"])
    expected = collect_records(shard_placement(spark, small_data_dir))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_convert_arc_command_writes_warc(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(b"".join(make_crawl_records(2)))
    main(["convert_arc", f"{tmp_path}/*.arc", f"{tmp_path}/out"])
    assert read_warc(read_archive_files(spark, f"{tmp_path}/out")).count() == len(
        make_crawl_records(2)
    )
