"""Star schema: calendar attributes, key checks, the load, and the reporting laws."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from fitlake.plans import exports, feed
from fitlake.plans.inputs import activity_typed


def test_layer_counts_reconcile(spark, lake_small):
    rows = {r.layer: r.rows for r in feed.layer_reconciliation(spark, lake_small).collect()}
    assert rows["raw"] == rows["feed"]
    assert rows["valid"] + rows["rejected"] == rows["raw"]
    assert rows["kpi"] == rows["clean"] <= rows["valid"]


def test_produced_events_round_trip(spark, lake_small):
    started = dt.datetime.now()
    messages = feed.produce_activity_events(spark, lake_small)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    decoded = [json.loads(bytes(r.value).decode("utf-8")) for r in messages.collect()]
    stamps = {d.pop("ingestion_timestamp") for d in decoded}
    assert all(dt.datetime.fromisoformat(s) >= started.replace(microsecond=0) - dt.timedelta(seconds=1) for s in stamps)
    lines = spark.read.parquet(f"{lake_small}/daily_activity.parquet").collect()
    assert Counter(tuple(sorted(d.items())) for d in decoded) == Counter(tuple(sorted(r.asDict().items())) for r in lines)


def test_mart_rows_equal_activity_lines(spark, lake_odd):
    assert exports.wellness_mart(spark, lake_odd).count() == activity_typed(spark, lake_odd).count()


def test_unknown_fields_and_lateness(spark, lake_small):
    fields = {r.field: r for r in feed.feed_unknown_fields(spark, lake_small).collect()}
    assert fields and not set(fields) & {"Id", "ActivityDate", "ingestion_timestamp"}
    shares = feed.feed_lateness_profile(spark, lake_small).agg(F.sum("share")).collect()[0][0]
    assert abs(shares - 1.0) < 1e-9


def test_unknown_fields_match_brute_force(spark, lake_small):
    known = {"Id", "ActivityDate", "TotalSteps", "TotalDistance", "TrackerDistance", "LoggedActivitiesDistance",
             "VeryActiveDistance", "ModeratelyActiveDistance", "LightActiveDistance", "SedentaryActiveDistance",
             "VeryActiveMinutes", "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories",
             "ingestion_timestamp"}
    expected: dict[str, list] = {}
    for r in spark.read.parquet(f"{lake_small}/activity_feed.parquet").select("value", "timestamp").collect():
        try:
            payload = json.loads(bytes(r.value).decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(payload, dict):
            continue
        for name, value in payload.items():
            if name in known:
                continue
            entry = expected.setdefault(name, [0, r.timestamp, r.timestamp, None])
            entry[0] += 1
            entry[1], entry[2] = min(entry[1], r.timestamp), max(entry[2], r.timestamp)
            if isinstance(value, str):
                entry[3] = max(entry[3] or 0, len(value))
    got = {r.field: [r.messages, r.first_seen, r.last_seen, r.max_chars] for r in feed.feed_unknown_fields(spark, lake_small).collect()}
    assert got == expected
