"""The daily wellness mart: activity lines with daily sleep, the user's segment and a score.

Sleep is summed per user and day before the join, so naps cannot duplicate activity rows.
The plan shuffles activity once on (Id, ActivityDate) for the sleep join, where a heavy
user spreads over its days, and once on Id for the segment join; adaptive execution turns
that join into a broadcast when the per-user table measures small, and splits a skewed
user's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.functions.scores import capped, mart_wellness_score, stream_wellness_score, warehouse_wellness_score
from fitlake.operators.profiles import user_segments
from fitlake.schemas import MART_COLUMNS

KEY = ["Id", "ActivityDate"]


def select_available(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project `columns` in order, skipping any the table lacks."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def attach_sleep(activity: DataFrame, sleep_totals: DataFrame | None) -> DataFrame:
    """Each activity line with the day's minutes asleep and time in bed, else 0."""
    if sleep_totals is None:
        return activity.withColumns(
            {"TotalMinutesAsleep": F.lit(0).cast("bigint"), "TotalTimeInBed": F.lit(0).cast("bigint")}
        )
    sleep = sleep_totals.select(*KEY, "TotalMinutesAsleep", "TotalTimeInBed")
    joined = activity.join(sleep, KEY, "left")
    return joined.fillna(0, subset=["TotalMinutesAsleep", "TotalTimeInBed"])


def wellness_mart(activity: DataFrame, sleep_totals: DataFrame | None = None, cap: float | None = None) -> DataFrame:
    """One row per activity line, repeats and null dates included, with sleep, segment and score.

    `activity` is typed activity (the export, or clean feed rows); `sleep_totals` is one
    row per user and day, or None when there is no sleep export. The segment is taken
    from the mean steps of the same activity rows. With `cap`, the score is capped.
    """
    segments = user_segments(activity).select("Id", "UserSegment")
    with_sleep = attach_sleep(activity, sleep_totals)
    mart = with_sleep.join(segments, "Id", "left")
    score = mart_wellness_score(F.col("TotalSteps"), F.col("VeryActiveMinutes"), F.col("TotalMinutesAsleep"))
    if cap is not None:
        score = capped(score, cap)
    return select_available(mart.withColumn("WellnessScore", score), MART_COLUMNS)


def wellness_score_variants(mart: DataFrame) -> DataFrame:
    """The stream, mart and warehouse scores side by side for every mart row."""
    return mart.select(
        "Id",
        "ActivityDate",
        "TotalSteps",
        stream_wellness_score(F.col("TotalSteps"), F.col("SedentaryMinutes")).alias("stream_score"),
        F.col("WellnessScore").alias("mart_score"),
        warehouse_wellness_score(F.col("TotalSteps"), F.col("TotalMinutesAsleep")).alias("warehouse_score"),
    )
