"""The registered streaming jobs over whole lakes, checked against the batch layers' laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from fitlake.plans import feed as feed_jobs
from fitlake.plans import inputs
from fitlake.streaming import jobs

LAKES = ["lake_small", "lake_odd"]


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("lake_name", LAKES)
def test_goal_alerts_follow_valid_rows(spark, request, lake_name):
    lake = request.getfixturevalue(lake_name)
    alerts = jobs.daily_goal_alerts(spark, lake)
    keys = [(r.Id, r.ActivityDate) for r in alerts.collect()]
    assert len(keys) == len(set(keys))
    per_key = inputs.valid_feed_rows(spark, lake).groupBy("Id", "ActivityDate").agg(
        F.min("TotalSteps").alias("low"), F.max("TotalSteps").alias("high")
    )
    must = {(r.Id, r.ActivityDate) for r in per_key.where(F.col("low") >= 10000).collect()}
    never = {(r.Id, r.ActivityDate) for r in per_key.where(F.col("high") < 10000).collect()}
    assert must <= set(keys)
    assert not (never & set(keys))


@pytest.mark.parametrize("lake_name", LAKES)
def test_quarantine_stream_equals_batch(spark, request, lake_name):
    lake = request.getfixturevalue(lake_name)
    assert _bag(jobs.stream_rejects(spark, lake)) == _bag(feed_jobs.rejected_activity_rows(spark, lake))


def test_medallion_and_store_and_append_agree(spark, lake_odd):
    medallion = _bag(jobs.medallion_streams(spark, lake_odd))
    store = jobs.gold_parquet_store(spark, lake_odd)
    appended = jobs.kpi_append_stream(spark, lake_odd)
    assert sum(medallion.values()) == store.count() == appended.count()
    assert len({(r.Id, r.ActivityDate) for r in store.collect()}) == store.count()


def test_watermarked_clean_layer_is_unique_and_valid(spark, lake_odd):
    silver = jobs.silver_watermarked(spark, lake_odd)
    keys = [(r.Id, r.ActivityDate) for r in silver.collect()]
    assert len(keys) == len(set(keys))
    valid = inputs.valid_feed_rows(spark, lake_odd)
    assert silver.select(*valid.columns).exceptAll(valid).count() == 0


def test_streams_read_a_feed_of_several_files(spark, lake_small, scratch):
    spark.read.parquet(f"{lake_small}/activity_feed.parquet").repartition(3).write.parquet(f"{scratch}/activity_feed.parquet")
    raw = lambda lake: _bag(jobs.stream_bronze(spark, lake))
    assert raw(scratch) == raw(lake_small)
    assert _bag(jobs.daily_goal_alerts(spark, scratch))


def test_backfill_replaces_and_empties_only_the_days_of_its_range(spark, lake_small, scratch):
    days = lambda rows: {str(r.ActivityDate) for r in rows.select("ActivityDate").distinct().collect()}
    run = lambda lake, first, last: feed_jobs.backfill_clean_and_kpis(
        spark, lake, f"{scratch}/clean", f"{scratch}/kpi", first, last
    )
    first = _bag(run(lake_small, "2024-02-01", "2024-02-05"))
    assert _bag(run(lake_small, "2024-02-01", "2024-02-05")) == first
    # The same feed without a day of the range and without one outside it.
    feed = spark.read.parquet(f"{lake_small}/activity_feed.parquet")
    gone = F.col("value").cast("string").rlike('"0?2/0?[25]/2024"')
    feed.where(~gone).write.parquet(f"{scratch}/later/activity_feed.parquet")
    assert days(run(f"{scratch}/later", "2024-02-01", "2024-02-03")) == {"2024-02-01", "2024-02-03"}
    assert days(spark.read.parquet(f"{scratch}/kpi")) == {f"2024-02-0{d}" for d in (1, 3, 4, 5)}
