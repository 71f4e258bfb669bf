"""Typed inputs shared by the jobs, each built from the lake folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitlake.operators import dedup, exports, feed
from fitlake.sources import exports as export_sources
from fitlake.sources.feed import feed_batch


def activity_typed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return exports.type_activity(export_sources.activity_export(spark, lake_dir))


def sleep_typed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return exports.type_sleep(export_sources.sleep_export(spark, lake_dir, optional=True))


def sleep_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return exports.sleep_daily_totals(sleep_typed(spark, lake_dir))


def valid_feed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return feed.valid_rows(feed_batch(spark, lake_dir))


def clean_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dedup.dedup_user_day(valid_feed_rows(spark, lake_dir))
