"""Run a corpus report over a folder of tables, or convert legacy web archives."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.llm import plans
from kerbside.llm.archive_files import read_archive_files
from kerbside.llm.warc import convert_arc
from kerbside.session import build_session

REPORTS = (
    plans.toxicity_scores,
    plans.quality_grades,
    plans.licence_labels,
    plans.benchmark_leaks,
    plans.exact_duplicate_groups,
    plans.near_duplicate_classes,
    plans.line_deduplication,
    plans.source_mix,
    plans.shard_placement,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    parser = argparse.ArgumentParser(prog="python -m kerbside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).splitlines()[0]
        )
        subparser.add_argument("tables", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the report, as Parquet")
        subparser.set_defaults(report=report)
    subparser = subparsers.add_parser(
        "convert_arc", help="Convert ARC files to deduplicated WARC."
    )
    subparser.add_argument("archives", help="a folder of ARC files, or a pattern")
    subparser.add_argument("output", help="a new folder for the WARC files")
    subparser.set_defaults(report=None)

    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.report:
        args.report(spark, args.tables).write.parquet(args.output)
    else:
        convert_arc(read_archive_files(spark, args.archives), args.output)


if __name__ == "__main__":
    main()
