"""Reporting jobs over sleep totals, the KPI layer and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitlake.operators import habits, kpis, mart, reports
from fitlake.plans import feed, inputs


def sleep_efficiency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Overall correlation of time in bed and asleep, and the share of bed time asleep."""
    return reports.sleep_efficiency(inputs.sleep_totals(spark, lake_dir))


def sleep_efficiency_by_user(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-user correlation of time in bed and asleep, and the share of bed time asleep."""
    return reports.sleep_efficiency(inputs.sleep_totals(spark, lake_dir), by=["Id"])


def sleep_orphans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sleep user-days that the mart drops for want of an activity line."""
    return reports.sleep_orphans(inputs.sleep_totals(spark, lake_dir), inputs.activity_typed(spark, lake_dir))


def daily_overview(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day across users: users, steps, mean stream score and users at the step goal."""
    return reports.daily_overview(kpis.daily_kpis(inputs.clean_rows(spark, lake_dir)))


def segment_daily_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day and step segment: users, rows, mean steps and mean mart score."""
    activity = inputs.activity_typed(spark, lake_dir)
    return reports.segment_daily_trend(mart.wellness_mart(activity, inputs.sleep_totals(spark, lake_dir)))


def user_goal_streaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per user: clean days at 10,000 steps or more, runs of consecutive such days, longest and latest run."""
    return reports.goal_streaks(inputs.clean_rows(spark, lake_dir))


def sleep_next_day_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per user: nights with a next clean day, correlation of minutes asleep with next-day steps, and means."""
    return reports.sleep_next_day_activity(inputs.sleep_totals(spark, lake_dir), inputs.clean_rows(spark, lake_dir))


def weekly_user_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per user and ISO week of clean rows: days, mean steps and the change from the week before."""
    return reports.weekly_user_trend(inputs.clean_rows(spark, lake_dir))


def segment_transitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users whose monthly step segment changes from one calendar month to the next."""
    return reports.segment_transitions(inputs.clean_rows(spark, lake_dir))


def user_retention_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users by first-seen week of clean rows, and the share of each cohort active in each later week."""
    return reports.retention_cohorts(inputs.clean_rows(spark, lake_dir))


def tracking_adherence(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How steadily each user wears the device: worn, unworn and missing days, longest break, days silent."""
    return habits.tracking_adherence(feed.dedup_user_day(spark, lake_dir))


def unusual_activity_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Days on which a user moved far more or far less than in the four weeks before."""
    return habits.unusual_days(inputs.clean_rows(spark, lake_dir))
