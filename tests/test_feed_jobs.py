"""Strict decoding, published messages, complete results only, KPI history, daily loads, compaction and health counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fitlake.operators import feed, feed_quality
from fitlake.operators.history import kpi_versions
from fitlake.plans import loads
from fitlake.streaming import compaction
from tests.builders import activity_frame, activity_record, feed_frame, sleep_frame

DAY = dt.date(2024, 3, 4)
START = dt.datetime(2024, 3, 5, 12, 0, 0)


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    ("payload", "steps"),
    [
        ('{"TotalSteps":7.10}', "7.10"),
        ('{"TotalSteps": 1E2 }\n', "1E2"),
        ('{"x":{"a":1},"TotalSteps":-12345678901234567890}', "-12345678901234567890"),
        ('{"TotalSteps":"7.10 \\"TotalSteps\\": 5,"}', '7.10 "TotalSteps": 5,'),
    ],
)
def test_numbers_keep_their_own_text(spark, payload, steps):
    row = feed.decode_messages(feed_frame(spark, [payload])).first()
    assert row.json_ok and row.TotalSteps == steps


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize(
    "payload",
    ["{'Id':'1'}", '{"Id":"1","Calories":NaN}', '{"Id":"1"} x', '{"Id":"1"}}', '{"Id":"1"}{"Id":"2"}', '{"Id":"1",}', '{"Id":007}', "[]", "", None],
)
def test_invalid_json_gives_nulls(spark, payload):
    row = feed.decode_messages(feed_frame(spark, [payload])).first()
    assert not row.json_ok and row.Id is None and row.Calories is None


def test_empty_objects_are_valid(spark):
    assert [r.json_ok for r in feed.decode_messages(feed_frame(spark, ["{}", " { } \n"])).collect()] == [True, True]


def _made_up_lake(spark, folder) -> str:
    lines = [activity_record(f"u{i % 7}", f"3/{i % 9 + 1}/2024", str(i * 500)) for i in range(40)] + [activity_record("u1", "bad day", "5")]
    activity_frame(spark, lines).write.parquet(f"{folder}/daily_activity.parquet")
    sleep_frame(spark, [("u1", "3/2/2024", "1", "480", "500"), ("u9", "3/2/2024", "1", "60", "60")]).write.parquet(f"{folder}/sleep_day.parquet")
    return folder


def _versions(messages: list[tuple]) -> list[tuple]:
    found, before = [], object()
    for at, _, _, steps in sorted(messages, key=lambda m: m[:3]):
        if steps != before:
            found.append([len(found) + 1, steps, at, None])
            if len(found) > 1:
                found[-2][3] = at
        before = steps
    return [tuple(f) for f in found]


def test_history_of_a_busy_user_day(spark):
    pick = random.Random(4)
    # Few distinct values and times, so that versions return, slices repeat values and times tie.
    messages = [(START + dt.timedelta(seconds=15 * pick.randrange(200)), pick.randrange(3), n, pick.randrange(3)) for n in range(900)]
    rows = [("u", DAY, at, part, n, steps, 2000.0, None, 600) for at, part, n, steps in messages]
    valid = spark.createDataFrame(rows, "Id string, ActivityDate date, kafka_timestamp timestamp, partition int, offset long, TotalSteps int, Calories double, VeryActiveMinutes int, SedentaryMinutes int")
    found = kpi_versions(valid).orderBy("version").select("version", "total_steps", "valid_from", "valid_to")
    assert [tuple(r) for r in found.collect()] == _versions(messages)


def test_loading_days_again_or_after_a_failure_changes_nothing(spark, scratch):
    payloads = [activity_record(f"u{i % 11}", f"3/{i % 5 + 1}/2024", str(i)) for i in range(200)] + ["{"]
    whole = feed_frame(spark, payloads).withColumn("timestamp", F.col("timestamp") + F.expr("make_interval(0, 0, 0, offset % 4)"))
    at_once, daily = f"{scratch}/once", f"{scratch}/daily"
    expected = _bag(loads.load_broker_days(spark, whole, at_once))
    for day in range(5, 9):
        spark.createDataFrame([("u1",)], "Id string").write.parquet(f"{daily}/clean/run=abandoned-{day}/load_date=2024-03-0{day}")  # of a run without a record
        loads.load_broker_days(spark, whole.where(F.dayofmonth("timestamp") <= day), daily)
    assert _bag(loads.load_record(spark, daily)) == expected
    clean = _bag(loads.loaded_clean_rows(spark, daily))
    assert clean == _bag(loads.loaded_clean_rows(spark, at_once)) and len(clean) == 55
    loads.load_broker_days(spark, whole, daily)
    assert _bag(loads.load_record(spark, daily)) == expected and _bag(loads.loaded_clean_rows(spark, daily)) == clean
    assert loads.loaded_kpis(spark, daily).count() == 55


def test_latency_per_processing_day(spark):
    rows = [(START, START + dt.timedelta(days=i % 2, seconds=i)) for i in range(1000)]
    clean = spark.createDataFrame(rows, "kafka_timestamp timestamp, processing_timestamp timestamp")
    first, second = feed_quality.clean_latency(clean).orderBy("processing_date").collect()
    assert (first.rows, first.min_seconds, first.mean_seconds, first.max_seconds) == (500, 0, 499, 998)
    assert abs(first.p50_seconds - 499) <= 10 and abs(first.p95_seconds - 948) <= 10
    assert second.min_seconds == 86401
    assert feed_quality.clean_latency(clean.limit(0)).count() == 0


def test_differences_with_repeated_lines_and_nulls(spark):
    def sent(id_, steps, n, **more):
        return dict(activity_record(id_, "3/4/2024", steps, **more), ingestion_timestamp=f"2024-03-05T00:00:{n:02d}")

    valid = feed.valid_rows(feed_frame(spark, [
        sent("same", "5", 1, VeryActiveMinutes=None), sent("later", "1", 1), sent("later", "5", 2), sent("other", "1", 1), sent("feed", "1", 1),
    ]))
    line = "Id string, ActivityDate date, TotalSteps int, Calories double, VeryActiveMinutes int, SedentaryMinutes int"
    export = spark.createDataFrame(
        [("same", DAY, 5, 2000.0, None, 0)] * 2 + [("later", DAY, 5, 2000.0, 0, 0), ("other", DAY, None, 2000.0, 0, 0), ("export", DAY, 7, None, 0, 0), ("same", None, 5, 1.0, 1, 1)], line
    )
    found = {r.Id: tuple(r)[2:] for r in feed_quality.export_differences(valid, export).collect()}
    assert found == {
        "later": ("different", 1, 1, 5, True), "other": ("different", 1, 1, None, False),
        "feed": ("missing_in_export", 1, 0, None, False), "export": ("missing_in_feed", None, 1, 7, False),
    }
