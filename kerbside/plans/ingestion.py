"""Plans that ingest snapshots and messages into tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.dashboard.board import flatten
from kerbside.feeds import builtin
from kerbside.feeds.builtin import FEED_TOPICS
from kerbside.feeds.custom import STATION_COUNTS
from kerbside.feeds.decoding import Feed
from kerbside.functions import documents
from kerbside.functions.clock import utc_date
from kerbside.operators.frames import union_with_label, total, union_all
from kerbside.plans.defaults import REPLAY_FROM, SNAPSHOT_REPORT_TIME
from kerbside.sources.catalog import Catalog
from kerbside.sources.maintenance import backfill
from kerbside.sources.snapshots import audit_snapshots
from kerbside.sources.topics import Topic
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.application import refresh_from_snapshots
from kerbside.streaming.ingest import (
    reconcile_message_counts,
    ingest_feeds,
    start_ingest,
    start_quarantine_replay,
)
from kerbside.streaming.publishing import start_relay, start_snapshot_split
from kerbside.streaming.runner import await_all, await_results

_STATION_COLUMNS = (
    "id uid name empty_slots free_bikes address banking bonus status".split()
)


def snapshot_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls and the station count of each successful poll.

    Returns one row per snapshot. `outcome` is `empty`, `malformed`, `no_stations` or `ok`. A large
    `gap_seconds` since the feed's previous snapshot indicates missed polls.
    """
    return audit_snapshots(Catalog(spark, data_dir)["station_snapshots"])


def snapshot_split_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the landed snapshots into one message per station and return the topic.

    Duplicate snapshots are published once. Elements are not validated here; a null element
    becomes an empty message, which is quarantined during ingestion.
    """
    snapshots = Catalog(spark, data_dir).stream("station_snapshots")
    published = start_snapshot_split(
        snapshots, Warehouse(spark, root), "stations"
    ).result()
    station_id = documents.get_path(F.try_parse_json("payload"), "id")
    return published.withColumn("id", station_id).select(
        "snapshot_id",
        "pos",
        F.col("received_at").alias("fetched_at"),
        F.col("payload").alias("message"),
        (F.col("payload") == "").alias("is_blank"),
        documents.as_string(F.col("id")).alias("station_id"),
    )


def snapshot_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill all archived snapshots, then reload the latest date in case it was incomplete.

    Returns the station table, with one row per valid element. Reloading a date overwrites its
    whole partition, so no duplicates are created.
    """
    snapshots = Catalog(spark, data_dir)["station_snapshots"]
    warehouse = Warehouse(spark, root)
    backfill(snapshots, warehouse)
    latest_date = snapshots.select(utc_date(F.max("fetched_at"))).first()[0]
    stations = backfill(snapshots, warehouse, latest_date, latest_date).read()
    columns = [
        "pos",
        "obs_date",
        "ts",
        "modified",
        "id",
        "name",
        "empty_slots",
        "free_bikes",
    ]
    return stations.select("snapshot_id", *columns, *_station_position())


def snapshots_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = SNAPSHOT_REPORT_TIME,
) -> DataFrame:
    """Run the station pipeline end to end, from landed snapshots to dashboard panels.

    Splits snapshots into a topic, ingests the topic and computes the panels from the resulting
    table. Returns one row per panel and item.
    """
    snapshots = Catalog(spark, data_dir).stream("station_snapshots")
    return flatten(refresh_from_snapshots(snapshots, Warehouse(spark, root), as_of))


def ingest_stations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the station messages with ingestion time as `ts` and return the table.

    The source event time is kept as `modified`. Invalid messages are quarantined, and every
    written row is also logged and audited.
    """
    stations = _ingest(spark, data_dir, root, builtin.STATIONS, "station_messages")
    return stations.select(
        "seq", "ts", "modified", *_STATION_COLUMNS, *_station_position()
    )


def ingest_stations_source_time(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the station messages with source event time as `ts` and return the table.

    This is the legacy schema: late messages are stored under their event time, and `ts` may be
    null.
    """
    stations = _ingest(
        spark, data_dir, root, builtin.STATIONS_SOURCE_TIME, "station_messages"
    )
    return stations.select("seq", "ts", *_STATION_COLUMNS, *_station_position())


def ingest_bike_counters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the bike-counter messages and return the table.

    A blank flow is stored as 0. UTM coordinates are kept as strings and also reprojected to
    longitude and latitude.
    """
    counters = _ingest(spark, data_dir, root, builtin.COUNTERS, "counter_messages")
    columns = ["modified", "punto_medida", "intensidad", "angulo", "ycoord", "xcoord"]
    return counters.select("seq", "ts", *columns, *_point_position())


def ingest_bike_parking(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the bike-parking messages and return the table.

    Each map feature is flattened to one rack row, with its UTM coordinates reprojected to
    longitude and latitude.
    """
    racks = _ingest(spark, data_dir, root, builtin.PARKING, "parking_messages")
    return racks.select("seq", "ts", "id", "plazas", "tipo", *_point_position())


def ingest_traffic_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the road-traffic messages and return the table.

    The vertex string is parsed into a longitude/latitude line. A blank id or state is stored as 0.
    """
    traffic = _ingest(spark, data_dir, root, builtin.TRAFFIC, "traffic_messages")
    geometry = [F.col("location.type").alias("geometry_type"), "location.coordinates"]
    return traffic.select(
        "seq", "ts", "modified", "idtramo", "denominacion", "estado", *geometry
    )


def custom_feed_transform(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest a feed with a custom Python transform, returning one row per station count.

    Shows how to add a feed without changing the ingestion code. If the transform raises an
    exception, the message is quarantined.
    """
    station_counts = _ingest(spark, data_dir, root, STATION_COUNTS, "station_messages")
    return station_counts.select("seq", "metric", "ts", "station_id", "amount")


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the four feeds concurrently and reconcile their message counts.

    Returns one row per feed, where `received` must equal `stored` plus `rejected`. A feed failure
    is reported after the other feeds have finished.
    """
    topics = _feed_topics(spark, data_dir)
    warehouse = Warehouse(spark, root)
    subscriptions = {feed: topic.subscribe() for feed, topic in topics.items()}
    jobs = ingest_feeds(subscriptions, warehouse, log_records=False)
    counts_by_feed = {
        feed.name: reconcile_message_counts(
            feed,
            topic.read(),
            jobs[feed.name].read(),
            warehouse.quarantine(feed.table).read(),
        )
        for feed, topic in topics.items()
    }
    return union_with_label(counts_by_feed, "feed")


def quarantine_invalid_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest all feeds and return the quarantined messages.

    Raw payloads are preserved so that they can be repaired and replayed.
    """
    topics = _feed_topics(spark, data_dir)
    warehouse = Warehouse(spark, root)
    subscriptions = {feed: topic.subscribe() for feed, topic in topics.items()}
    ingest_feeds(subscriptions, warehouse, log_records=False)
    quarantined = {
        feed.name: warehouse.quarantine(feed.table).read() for feed in topics
    }
    return union_with_label(quarantined, "feed").select(
        "feed", "seq", "received_at", "reason", "payload"
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest all feeds, repair and replay quarantined messages, and count those recovered.

    Returns one row per feed and original rejection reason. A message is `recovered` if all of its
    records are now in the feed's table.
    """
    warehouse = Warehouse(spark, root)
    quarantined = quarantine_invalid_messages(spark, data_dir, warehouse.root)
    replays = {
        feed.name: start_quarantine_replay(feed, warehouse) for feed in FEED_TOPICS
    }
    unrepaired = (
        union_with_label(await_results(spark, replays), "feed")
        .groupBy("feed", "seq")
        .count()
    )
    return (
        quarantined.join(unrepaired, ["feed", "seq"], "left")
        .groupBy("feed", "reason")
        .agg(
            F.count("*").alias("quarantined"),
            F.count_if(F.isnull("count")).alias("recovered"),
        )
    )


def topic_subscriptions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = REPLAY_FROM,
) -> DataFrame:
    """Publish each feed and summarize delivery to a live and a replay subscription.

    The live subscription consumes the backlog before `since`, stops, and resumes once the
    remaining messages are published.
    """
    warehouse = Warehouse(spark, root)
    topics = {feed.name: topic for feed, topic in _feed_topics(spark, data_dir).items()}

    def publish(publisher: str, condition: Column) -> None:
        jobs = {
            name: start_relay(
                source.subscribe().filter(condition), warehouse, name, None, publisher
            )
            for name, source in topics.items()
        }
        await_all(spark, jobs)

    def consume(subscription: str, start: datetime | None = None) -> DataFrame:
        streams = {name: warehouse.topic(name).subscribe(start) for name in topics}
        jobs = {
            n: start_relay(s, warehouse, f"{n}-{subscription}")
            for n, s in streams.items()
        }
        summaries = {
            name: _summarize_delivery(messages, subscription)
            for name, messages in await_results(spark, jobs).items()
        }
        return union_with_label(summaries, "topic")

    publish("backlog", F.col("received_at") < since)
    consume("live")
    publish("recent", F.col("received_at") >= since)
    return union_all([consume("live"), consume("replay", since)])


def _summarize_delivery(messages: DataFrame, subscription: str) -> DataFrame:
    return messages.agg(
        F.lit(subscription).alias("subscription"),
        F.count("*").alias("messages"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.count_if(F.col("payload") == "").alias("empty_payloads"),
        total(F.octet_length("payload")).alias("payload_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _feed_topics(spark: SparkSession, data_dir: str) -> dict[Feed, Topic]:
    catalog = Catalog(spark, data_dir)
    return {
        feed: Topic(spark, catalog.path(name)) for feed, name in FEED_TOPICS.items()
    }


def _ingest(
    spark: SparkSession, data_dir: str, root: str | None, feed: Feed, topic: str
) -> DataFrame:
    subscription = Topic(spark, Catalog(spark, data_dir).path(topic)).subscribe()
    return start_ingest(feed, subscription, Warehouse(spark, root)).result()


def _station_position() -> list[Column]:
    return [F.col("longitude").alias("lon"), F.col("latitude").alias("lat")]


def _point_position() -> list[Column]:
    return [F.col("location")[0].alias("lon"), F.col("location")[1].alias("lat")]
