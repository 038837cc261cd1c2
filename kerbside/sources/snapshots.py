"""Read and parse snapshots: full responses from a polled feed, each with an array of entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbside.functions import documents
from kerbside.functions.clock import seconds_between
from kerbside.operators.frames import with_columns_evaluated_once
from kerbside.operators.timeline import Timeline
from kerbside.session import (
    configure,
    broadcast_if_small,
    materialize,
    ensure_parallelism,
    using_settings,
)
from kerbside.sources.folders import rate_limited_reader
from kerbside.sources.topics import message_seq

STATION_ARRAY_PATH = "network.stations"
SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, fetched_at timestamp, feed_url string, body string"
)
# Spark's default batch size of 4,096 rows would load gigabytes of response bodies at once.
LARGE_ROW_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


def scan_archived(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a Parquet table of snapshots, in batch or as a stream."""
    return (
        _get_reader(spark, streaming)
        .schema(SNAPSHOT_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
    )


def scan_landed(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Recursively read a landing folder as one snapshot per file, in batch or as a stream.

    `origin` is the file path, `fetched_at` its modification time and `feed_url` its parent folder.
    """
    file_path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return (
        _get_reader(spark, streaming)
        .text(folder, wholetext=True, recursiveFileLookup=True)
        .select(
            F.xxhash64(file_path, modified_at).alias("snapshot_id"),
            modified_at.alias("fetched_at"),
            F.regexp_replace(file_path, "/[^/]*$", "").alias("feed_url"),
            F.col("value").alias("body"),
            file_path.alias("origin"),
        )
    )


def deduplicate_snapshots(
    snapshots_df: DataFrame, ids_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by `snapshot_id`, shuffling response bodies only for duplicated IDs.

    If given, `ids_df` must list the ID of every input row. It may also include already processed
    IDs flagged as `done`, which are excluded from the result.
    """
    if ids_df is None:
        ids_df = snapshots_df.withColumn("done", F.lit(False))
    id_counts_df = ids_df.groupBy("snapshot_id").agg(
        F.max("done").alias("done"), F.expr("count(*) n")
    )
    duplicate_ids_df = broadcast_if_small(id_counts_df.filter("n > 1"))
    duplicates_df = snapshots_df.join(
        duplicate_ids_df.filter("not done"), "snapshot_id", "left_semi"
    )
    unique_df = snapshots_df.join(duplicate_ids_df, "snapshot_id", "left_anti")
    return unique_df.unionByName(duplicates_df.dropDuplicates(["snapshot_id"]))


def split_snapshots(
    snapshots_df: DataFrame, array_path: str = STATION_ARRAY_PATH
) -> DataFrame:
    """Explode snapshots into one message per array element.

    `pos` is the array index, and `seq` increases by snapshot and position. Null elements get an
    empty payload. An invalid snapshot yields one row with a `reason` and its body as the payload.
    """
    is_valid = F.col("outcome") == "ok"
    variant = F.col("element.variants")
    elements = F.arrays_zip(
        "texts", F.coalesce("variants", F.array()).alias("variants")
    )
    # Keep the original JSON for objects: a variant would serialize 3.0 as 3 and mask a type error.
    payload = (
        F.when(~is_valid, F.col("body"))
        .when(
            variant.isNull() | documents.is_object(variant),
            F.coalesce("element.texts", F.lit("")),
        )
        .when(F.is_variant_null(variant), "")
        .otherwise(F.to_json(variant))
    )
    return (
        _parse_snapshot_bodies(snapshots_df, array_path)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .select(
            "*", F.posexplode_outer(F.when(is_valid, elements)).alias("pos", "element")
        )
        .filter(~is_valid | F.col("pos").isNotNull())
        .select(
            message_seq(F.col("snapshot_id"), F.col("pos")).alias("seq"),
            "snapshot_id",
            "pos",
            F.col("fetched_at").alias("received_at"),
            payload.alias("payload"),
            F.when(~is_valid, F.col("outcome")).alias("reason"),
        )
    )


def audit_snapshots(
    snapshots_df: DataFrame, array_path: str = STATION_ARRAY_PATH
) -> DataFrame:
    """Return each distinct snapshot's parse outcome, size and time since the feed's previous poll.

    Bodies are reduced to summary statistics before deduplication to avoid sorting them.
    """
    poll_cols = [
        "feed_url",
        F.col("fetched_at").alias("ts"),
        F.col("snapshot_id").alias("seq"),
    ]
    polls_df = snapshots_df.select(*poll_cols).distinct()
    gaps_df = Timeline(polls_df, "feed_url").with_previous(polls_df, "ts")
    stats_df = _parse_snapshot_bodies(
        ensure_parallelism(snapshots_df), array_path
    ).select(
        F.col("snapshot_id").alias("seq"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("body_bytes"),
        "outcome",
        F.array_size("texts").alias("elements"),
        F.array_size(F.filter("texts", F.isnull)).alias("null_elements"),
    )
    with using_settings(snapshots_df.sparkSession, LARGE_ROW_SETTINGS):
        stats_df = materialize(stats_df.distinct())
    return gaps_df.join(stats_df, "seq").select(
        F.col("seq").alias("snapshot_id"),
        "feed_url",
        F.col("ts").alias("fetched_at"),
        *stats_df.columns[1:],
        seconds_between("previous_ts", "ts").alias("gap_seconds"),
    )


def _get_reader(
    spark: SparkSession, streaming: bool
) -> DataFrameReader | DataStreamReader:
    configure(spark)
    return rate_limited_reader(spark) if streaming else spark.read


def _parse_snapshot_bodies(snapshots_df: DataFrame, array_path: str) -> DataFrame:
    """Extract the array at `array_path` into `texts` and record the parse status in `outcome`.

    Bodies that may contain anything other than an array of objects are reparsed into `variants`.
    """
    body = F.col("body")
    texts = F.col(f"typed.{array_path}")
    is_plain = F.col("is_plain")
    # Once unquoted, a string that starts with a brace would be mistaken for an object.
    only_objects = F.forall(texts, lambda text: text.isNull() | text.startswith("{"))
    only_objects &= ~body.contains('"{') & ~body.contains('"\\u007')
    is_parsed = documents.is_valid_parse(F.col("typed"), body)
    df = with_columns_evaluated_once(
        snapshots_df, typed=documents.parse_typed(body, {array_path: "array<string>"})
    )
    df = df.withColumn("is_plain", is_parsed & texts.isNotNull() & only_objects)
    outcome = (
        F.when(is_plain | F.col("variants").isNotNull(), "ok")
        .when(F.coalesce(body, F.lit("")) == "", "empty")
        .when(F.col("document").isNull(), "malformed")
        .otherwise("no_stations")
    )
    return (
        with_columns_evaluated_once(
            df, document=F.when(~is_plain, documents.parse_object(body))
        )
        .withColumn(
            "variants",
            documents.array_elements(documents.get_path("document", array_path)),
        )
        .withColumn("outcome", outcome)
        .withColumn("texts", F.when(F.col("outcome") == "ok", texts))
    )
