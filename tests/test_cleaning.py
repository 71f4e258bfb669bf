"""Validation, deduplication and the stream score on hand-written feed messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitlake.operators import dedup, feed
from tests.builders import activity_record, feed_frame


def _ts(n: int) -> str:
    return f"2024-03-04T23:00:{n:02d}.000000"


# The eleven arrivals of the cleaning table: n, record, expected outcome.
CASES = [
    (1, activity_record("u1", "3/4/2024", "10000", "2000", "960"), None),
    (2, activity_record("u1", "03/04/2024", "1", "1", "0"), None),
    (3, activity_record("u2", "3/4/2024", "-5", "1800", "1440"), "bad_steps"),
    (4, activity_record("u2", "3/4/2024", "0", "0", "1440"), None),
    (5, activity_record("u3", "3/4/2024", "n/a", "1500", "900"), "bad_steps"),
    (6, activity_record("u3", "2/30/2024", "100", "1500", "900"), "bad_date"),
    (7, activity_record("u3", "3/5/2024", "12.5", "1500", "900"), "bad_steps"),
    (8, activity_record("u3", "3/6/2024", "100", "NaN", "900"), "bad_calories"),
    (9, activity_record(None, "3/4/2024", "100", "1500", "900"), "missing_id"),
    (10, activity_record("u4", "3/4/2024", "20000", "3000", "0"), None),
    (11, activity_record("u5", "3/4/2024", "5000", "1900", None), None),
]


@pytest.fixture()
def feed_rows(spark):
    payloads = [dict(record, ingestion_timestamp=_ts(n)) for n, record, _ in CASES]
    return feed_frame(spark, payloads)


def test_every_message_is_valid_or_rejected_once(feed_rows):
    valid = feed.valid_rows(feed_rows).count()
    rejected = {(r.offset, r.reason) for r in feed.rejected_rows(feed_rows).collect()}
    expected = {(n - 1, reason) for n, _, reason in CASES if reason}
    assert rejected == expected
    assert valid + len(rejected) == len(CASES)


def test_dedup_is_idempotent(feed_rows):
    clean = dedup.dedup_user_day(feed.valid_rows(feed_rows))
    again = dedup.dedup_user_day(clean)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, again.collect()))


def test_unreadable_producer_time_loses(spark):
    early_unreadable = dict(activity_record("u1", "3/4/2024", "1"), ingestion_timestamp="garbage")
    later = dict(activity_record("u1", "3/4/2024", "2"), ingestion_timestamp="2024-03-05T01:00:00")
    no_fraction = dict(activity_record("u1", "3/4/2024", "3"), ingestion_timestamp="2024-03-05T01:00:00.5")
    rows = feed_frame(spark, [early_unreadable, no_fraction, later])
    clean = dedup.dedup_user_day(feed.valid_rows(rows)).collect()
    assert [r.TotalSteps for r in clean] == [2]


def test_ties_on_producer_time_go_to_earliest_broker_time(spark):
    first = dict(activity_record("u1", "3/4/2024", "7"), ingestion_timestamp="2024-03-05T01:00:00")
    second = dict(activity_record("u1", "3/4/2024", "5"), ingestion_timestamp="2024-03-05T01:00:00.000000")
    rows = feed_frame(spark, [first, second])
    assert [r.TotalSteps for r in dedup.dedup_user_day(feed.valid_rows(rows)).collect()] == [7]


def test_id_is_exact_text(spark):
    padded = dict(activity_record(" 7", "3/4/2024", "1"), ingestion_timestamp=_ts(1))
    plain = dict(activity_record("7", "3/4/2024", "2"), ingestion_timestamp=_ts(2))
    clean = dedup.dedup_user_day(feed.valid_rows(feed_frame(spark, [padded, plain])))
    assert sorted(r.Id for r in clean.collect()) == [" 7", "7"]


def test_bad_payloads_are_rejected_as_bad_json(spark):
    # Made-up broken payloads: cut off, not an object, empty, and no value at all.
    rows = feed_frame(spark, ['{"Id": "u1", "Activ', "[1, 2]", "", None, '"text"'])
    reasons = [r.reason for r in feed.rejected_rows(rows).collect()]
    assert reasons == ["bad_json"] * 5
    decoded = feed.decode_messages(rows).collect()
    assert all(r.Id is None and r.TotalSteps is None for r in decoded)


def test_json_numbers_keep_their_text_and_extra_fields_are_ignored(spark):
    rows = feed_frame(spark, ['{"TotalSteps": 9100, "Extra": 2, "Id": null}'])
    decoded = feed.decode_messages(rows).collect()[0]
    assert decoded.TotalSteps == "9100"
    assert decoded.Id is None and decoded.ActivityDate is None
    assert "Extra" not in decoded.asDict()


def test_invalid_utf8_is_replaced_in_the_payload(spark):
    raw = bytearray(b'{"Id": "u\xff1", "ActivityDate": "3/4/2024"}')
    df = spark.createDataFrame(
        [(None, raw, "t", 0, 0, dt.datetime(2024, 3, 5), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    row = feed.rejected_rows(df).collect()[0]
    assert row.payload == '{"Id": "u�1", "ActivityDate": "3/4/2024"}'
    assert row.reason == "bad_steps"
    assert row.Id == "u�1"


def test_infinite_calories_and_exponent_steps(spark):
    rows = feed_frame(
        spark,
        [
            dict(activity_record("u1", "3/4/2024", "1e3"), ingestion_timestamp=_ts(1)),
            dict(activity_record("u2", "3/4/2024", "10", calories="Infinity"), ingestion_timestamp=_ts(2)),
            dict(activity_record("u3", "3/4/2024", "10", calories="-0"), ingestion_timestamp=_ts(3)),
        ],
    )
    reasons = {r.Id: r.reason for r in feed.rejected_rows(rows).collect()}
    assert reasons == {"u1": "bad_steps", "u2": "bad_calories"}
    assert [r.Id for r in feed.valid_rows(rows).where(F.col("Id") == "u3").collect()] == ["u3"]
