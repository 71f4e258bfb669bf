"""Per-user profiles: the step segment and the engagement level.

Both come from one aggregation per user, which combines map-side, so a user with a large
share of the lines costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.functions.labels import engagement_level, step_segment


def user_activity_profile(activity: DataFrame) -> DataFrame:
    """Per Id: lines with steps and their mean, lines with active minutes and their mean.

    A line's active minutes are very plus fairly active minutes, null if either is null.
    """
    active = F.col("VeryActiveMinutes").cast("bigint") + F.col("FairlyActiveMinutes")
    return activity.groupBy("Id").agg(
        F.count("TotalSteps").alias("step_days"),
        F.avg("TotalSteps").alias("mean_steps"),
        F.count(active).alias("active_days"),
        F.avg(active).alias("mean_active_minutes"),
    )


def user_segments(activity: DataFrame) -> DataFrame:
    """Per Id: days with steps, mean steps and the segment (null without any steps)."""
    return user_activity_profile(activity).select(
        "Id", F.col("step_days").alias("days"), "mean_steps", step_segment(F.col("mean_steps")).alias("UserSegment")
    )


def engagement_segments(activity: DataFrame) -> DataFrame:
    """Per Id: days with active minutes, their mean and the engagement level."""
    return user_activity_profile(activity).select(
        "Id",
        F.col("active_days").alias("days"),
        "mean_active_minutes",
        engagement_level(F.col("mean_active_minutes")).alias("engagement"),
    )


def segment_engagement_crosstab(activity: DataFrame) -> DataFrame:
    """Users per (UserSegment, engagement) pair; a null label is its own value."""
    profile = user_activity_profile(activity)
    labelled = profile.select(
        step_segment(F.col("mean_steps")).alias("UserSegment"),
        engagement_level(F.col("mean_active_minutes")).alias("engagement"),
    )
    return labelled.groupBy("UserSegment", "engagement").agg(F.count(F.lit(1)).alias("users"))
