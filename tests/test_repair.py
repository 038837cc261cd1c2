"""Check that quarantine replay restores the original content of messages with known errors."""

import json
from collections import Counter

import pytest

from kerbside.feeds.builtin import FEED_TOPICS
from kerbside.plans.ingestion import quarantine_replay
from kerbside.streaming.ingest import start_quarantine_replay, store_batch
from tests import plain_feeds as plain
from tests.awkward_messages import VALID_DOCUMENTS, with_raw_value
from tests.compare import assert_same_rows, read_table, collect_records, utc

# Synthetic test data: alternative representations of the values in the valid messages.
REPAIRABLE_ERRORS = {
    "stations": [(("free_bikes",), '"4"'), (("longitude",), '"-0.0005"')],
    "counters": [],
    "parking": [
        (("geometry", "coordinates"), "[4372500.5, 725500]"),
        (("geometry", "coordinates"), '["4372500.5", "725500"]'),
    ],
    "traffic": [],
}


def make_messages(payloads: list) -> list[dict]:
    return [
        {"seq": seq, "received_at": utc("2020-10-01"), "payload": p}
        for seq, p in payloads
    ]


@pytest.mark.parametrize("feed", FEED_TOPICS, ids=lambda feed: feed.name)
def test_replay_stores_repaired_messages_once_and_leaves_others_unchanged(
    spark, warehouse, feed
):
    valid_json = json.dumps(VALID_DOCUMENTS[feed.name] | {"note": "}{"})
    single_quoted = valid_json.replace('\\"', "@").replace('"', "'").replace("@", '"')
    repairs = {
        f"[{valid_json}]": [valid_json],
        f"{valid_json}\n{valid_json}": [valid_json, valid_json],
        single_quoted: [valid_json],
    }
    repairs |= {
        with_raw_value(VALID_DOCUMENTS[feed.name], *error): [valid_json]
        for error in REPAIRABLE_ERRORS[feed.name]
    }
    if feed.name == "counters":
        repairs[valid_json.replace("725000", "725000,5")] = [
            valid_json.replace("725000", "725000.5")
        ]
    unrepairable = [
        None,
        "",
        "[]",
        "null",
        "{}",
        "<html>503</html>",
        valid_json[:-1],
        valid_json + valid_json[:-9],
    ]
    received = make_messages(enumerate([*repairs, *unrepairable]))
    store_batch(feed, warehouse, spark.createDataFrame(received), "first")
    start_quarantine_replay(feed, warehouse).result()
    assert_same_rows(
        start_quarantine_replay(feed, warehouse).result(), received[len(repairs) :]
    )
    originals = make_messages(
        (seq, payload)
        for seq, payloads in enumerate(repairs.values())
        for payload in payloads
    )
    expected, rejected = plain.split_valid_and_rejected(feed.name, originals)
    stored_df = warehouse.catalog()[feed.table]
    columns = [name for name in stored_df.columns if name in expected[0]]
    assert not rejected
    assert_same_rows(
        stored_df, [{name: row[name] for name in columns} for row in expected]
    )
    assert stored_df.select("location").distinct().count() == len(
        {m["payload"] for m in originals}
    )


def test_replay_report_matches_stored_tables(spark, small_data_dir, warehouse):
    report = collect_records(quarantine_replay(spark, small_data_dir, warehouse.root))
    expected = []
    for feed, topic in FEED_TOPICS.items():
        _, rejected = plain.split_valid_and_rejected(
            feed.name, read_table(small_data_dir, topic)
        )
        stored_seqs = {
            row.seq for row in warehouse.catalog()[feed.table].select("seq").collect()
        }
        recovered = Counter(
            message["reason"] for message in rejected if message["seq"] in stored_seqs
        )
        expected += [
            {
                "feed": feed.name,
                "reason": reason,
                "quarantined": n,
                "recovered": recovered[reason],
            }
            for reason, n in Counter(message["reason"] for message in rejected).items()
        ]
    assert sum(row["recovered"] for row in expected) > 0
    assert_same_rows(report, expected)
