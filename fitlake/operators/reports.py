"""Reporting aggregates over the mart, the KPI layer, the star schema and sleep totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions.correlation import pearson
from fitlake.functions.labels import HIGH_STEPS, step_segment


def sleep_efficiency(sleep_totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Days, bed-time/asleep correlation and the share of bed time asleep, overall or per group."""
    aggs = [
        F.count(F.lit(1)).alias("days"),
        pearson("TotalTimeInBed", "TotalMinutesAsleep").alias("correlation"),
        F.try_divide(F.sum("TotalMinutesAsleep"), F.sum("TotalTimeInBed")).cast("double").alias("efficiency"),
    ]
    if by:
        return sleep_totals.groupBy(*by).agg(*aggs)
    return sleep_totals.agg(*aggs)


def sleep_orphans(sleep_totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Sleep user-days without an activity line that day, flagged when the user has any activity."""
    days = activity.select("Id", "ActivityDate").where(F.col("ActivityDate").isNotNull())
    orphans = sleep_totals.join(days, ["Id", "ActivityDate"], "left_anti")
    users = activity.select("Id").distinct().withColumn("user_has_activity", F.lit(True))
    return orphans.join(users, "Id", "left").select(
        "Id",
        "ActivityDate",
        "TotalSleepRecords",
        "TotalMinutesAsleep",
        "TotalTimeInBed",
        F.coalesce(F.col("user_has_activity"), F.lit(False)).alias("user_has_activity"),
    )


def weekday_profile(dated_facts: DataFrame) -> DataFrame:
    """Per ISO weekday: fact rows, distinct users and mean steps, very active and sedentary minutes."""
    return (
        dated_facts.where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week", "day_name")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.countDistinct("user_id").alias("users"),
            F.avg("total_steps").alias("mean_steps"),
            F.avg("very_active_minutes").alias("mean_very_active_minutes"),
            F.avg("sedentary_minutes").alias("mean_sedentary_minutes"),
        )
    )


def weekend_weekday_by_user(dated_facts: DataFrame) -> DataFrame:
    """Per user: weekday and weekend day counts and mean steps."""
    weekend = F.col("is_weekend")
    return dated_facts.groupBy("user_id").agg(
        F.count(F.when(~weekend, F.lit(1))).alias("weekday_days"),
        F.avg(F.when(~weekend, F.col("total_steps"))).alias("weekday_mean_steps"),
        F.count(F.when(weekend, F.lit(1))).alias("weekend_days"),
        F.avg(F.when(weekend, F.col("total_steps"))).alias("weekend_mean_steps"),
    )


def monthly_user_summary(scored_days: DataFrame) -> DataFrame:
    """Per user and calendar month: days, total and mean steps, mean warehouse score, highly active days."""
    return scored_days.groupBy("user_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_steps").alias("total_steps"),
        F.avg("total_steps").alias("mean_steps"),
        F.avg("wellness_score").alias("mean_wellness_score"),
        F.count(F.when(F.col("activity_level") == "Highly Active", F.lit(1))).alias("highly_active_days"),
    )


def activity_level_daily_counts(dated_kpis: DataFrame) -> DataFrame:
    """Per day and activity level: users and their share of the day's rows.

    The share divides by a window over each date's grouped rows (at most three levels).
    """
    counted = dated_kpis.groupBy("full_date", "activity_level").agg(F.count(F.lit(1)).alias("users"))
    day_total = F.sum("users").over(Window.partitionBy("full_date"))
    return counted.withColumn("share", F.col("users") / day_total)


def new_users_per_day(user_dim: DataFrame) -> DataFrame:
    """Users first seen per day and the running total.

    The running total is a window over the grouped result, one row per calendar day, so
    it is bounded by the data's calendar span, not its volume.
    """
    per_day = user_dim.groupBy("first_seen_date").agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("first_seen_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(running))


def daily_overview(kpis: DataFrame, goal: int = HIGH_STEPS) -> DataFrame:
    """Per day: users, total and mean steps, mean stream score and users reaching the step goal."""
    return kpis.groupBy("ActivityDate").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_steps").alias("total_steps"),
        F.avg("total_steps").alias("mean_steps"),
        F.avg("wellness_score").alias("mean_wellness_score"),
        F.count(F.when(F.col("total_steps") >= goal, F.lit(1))).alias("goal_users"),
    )


def segment_daily_trend(mart: DataFrame) -> DataFrame:
    """Per day and user segment: distinct users, rows, mean steps and mean mart score."""
    return (
        mart.where(F.col("ActivityDate").isNotNull() & F.col("UserSegment").isNotNull())
        .groupBy("ActivityDate", "UserSegment")
        .agg(
            F.countDistinct("Id").alias("users"),
            F.count(F.lit(1)).alias("rows"),
            F.avg("TotalSteps").alias("mean_steps"),
            F.avg("WellnessScore").alias("mean_wellness_score"),
        )
    )


def goal_streaks(clean: DataFrame, goal: int = HIGH_STEPS) -> DataFrame:
    """Per user: days reaching the step goal, their runs of consecutive days, the longest and the latest run.

    Consecutive goal days share `day - rank` (gaps and islands); a user's other days form one
    group without a run, so that users without a goal day keep their row, with zero counts
    and null run dates. The rank is a window per user over at most one row per calendar day,
    so a window holds the user's calendar span, not the user's message volume.
    """
    reached = F.col("TotalSteps") >= goal
    rank = F.count(F.when(reached, F.lit(1))).over(Window.partitionBy("Id").orderBy("ActivityDate")).cast("int")
    islands = clean.select("Id", "ActivityDate", F.when(reached, F.date_sub("ActivityDate", rank)).alias("_island"))
    in_run = F.col("_island").isNotNull()
    runs = islands.groupBy("Id", "_island").agg(
        F.count(F.when(in_run, F.lit(1))).alias("_length"), F.max(F.when(in_run, F.col("ActivityDate"))).alias("_end")
    )
    per_user = runs.groupBy("Id").agg(
        F.sum("_length").alias("goal_days"),
        F.count("_end").alias("streaks"),
        F.max("_length").alias("longest_streak"),
        F.max(F.when(in_run, F.struct("_end", "_length"))).alias("_latest"),
    )
    return per_user.select(
        "Id",
        "goal_days",
        "streaks",
        "longest_streak",
        F.coalesce(F.col("_latest._length"), F.lit(0).cast("bigint")).alias("latest_streak"),
        F.col("_latest._end").alias("latest_streak_end"),
    )


def sleep_next_day_activity(sleep_totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Per user: nights followed by a clean day, and how minutes asleep relate to the next day's steps.

    A night is the sleep total of day d; it pairs with the clean row of day d + 1. Both
    inputs are unique on user and day, so the equi-join pairs each night once.

    The join sorts and merges: both sides grow with the users' days, and their files are so
    much smaller than their rows that a side taken for small could fill a task's memory.
    """
    nights = sleep_totals.select("Id", F.date_add(F.col("ActivityDate"), 1).alias("ActivityDate"), "TotalMinutesAsleep")
    days = clean.select("Id", "ActivityDate", "TotalSteps")
    pairs = days.join(nights.hint("merge"), ["Id", "ActivityDate"])
    return pairs.groupBy("Id").agg(
        F.count(F.lit(1)).alias("nights"),
        pearson("TotalMinutesAsleep", "TotalSteps").alias("correlation"),
        F.avg("TotalMinutesAsleep").alias("mean_minutes_asleep"),
        F.avg("TotalSteps").alias("mean_next_day_steps"),
    )


def weekly_user_trend(clean: DataFrame) -> DataFrame:
    """Per user and ISO week (starting Monday): days, mean steps, and the change from the week before.

    The previous week is the calendar week just before; its figures are null when the user
    has no rows in it. The window holds one row per week of a user.
    """
    week = F.date_trunc("week", F.col("ActivityDate")).cast("date")
    weekly = clean.groupBy("Id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("TotalSteps").alias("mean_steps")
    )
    before = F.lag(F.struct("week_start", "mean_steps")).over(Window.partitionBy("Id").orderBy("week_start"))
    adjoins = F.date_add("_before.week_start", 7) == F.col("week_start")
    paired = weekly.withColumn("_before", before)
    return paired.withColumn("previous_mean_steps", F.when(adjoins, F.col("_before.mean_steps"))).select(
        "Id",
        "week_start",
        "days",
        "mean_steps",
        "previous_mean_steps",
        (F.col("mean_steps") - F.col("previous_mean_steps")).alias("change"),
    )


def segment_transitions(clean: DataFrame) -> DataFrame:
    """Users whose monthly step segment differs from the calendar month before, with both segments.

    A month's segment applies the user-segment thresholds to the mean daily steps of the
    user's rows in that month. The window holds one row per month of a user.
    """
    month = F.trunc(F.col("ActivityDate"), "month")
    monthly = clean.groupBy("Id", month.alias("month")).agg(F.avg("TotalSteps").alias("mean_steps"))
    monthly = monthly.withColumn("segment", step_segment(F.col("mean_steps")))
    before = F.lag(F.struct("month", "segment", "mean_steps")).over(Window.partitionBy("Id").orderBy("month"))
    return (
        monthly.withColumn("_before", before)
        .where(F.add_months("_before.month", 1) == F.col("month"))
        .where(~F.col("segment").eqNullSafe(F.col("_before.segment")))
        .select(
            "Id",
            "month",
            F.col("_before.segment").alias("previous_segment"),
            "segment",
            F.col("_before.mean_steps").alias("previous_mean_steps"),
            "mean_steps",
        )
    )


def retention_cohorts(clean: DataFrame) -> DataFrame:
    """Users by first-seen ISO week, and how many of each cohort are active in each later week.

    A user's cohort is the week of their first clean day; week_offset counts weeks since
    it (0 is the cohort week); share = active users / cohort size. Each user-week counts
    once, so repeated days in a week do not weigh. All of a cohort is active in its own week,
    so that week's count is the cohort's size.
    """
    user_weeks = clean.select("Id", F.date_trunc("week", F.col("ActivityDate")).cast("date").alias("week")).distinct()
    active = (
        user_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("Id")))
        .groupBy("cohort_week", (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )
