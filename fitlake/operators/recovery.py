"""Owners of messages without a user id, found through the activity export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.operators.dedup import KEY, dedup_user_day
from fitlake.operators.feed import classify_messages, rejection_reason
from fitlake.schemas import FEED_TYPED, MEASURES


def unnamed_messages(feed: DataFrame) -> DataFrame:
    """Typed messages that lack only their user id, with partition and offset."""
    unnamed = classify_messages(feed).where(F.col("reason") == "missing_id").withColumn("Id", F.lit(""))
    rest = [c for c in FEED_TYPED.fieldNames() if c != "Id"]
    return unnamed.where(rejection_reason().isNull()).select("partition", "offset", *rest)


def with_owners(unnamed: DataFrame, activity: DataFrame, clean: DataFrame) -> DataFrame:
    """Each message with `candidates`, `Id` and `adds_day`.

    Candidates are the users with an export line of the same day and the same 13 measures (null equals
    null, NaN equals NaN); a single one is the owner. adds_day tells whether the clean layer lacks the
    owner's day. The lines of a day and its measures become one row before the join, so common values,
    as on days without any movement, don't multiply rows.
    """
    same = ["ActivityDate", *MEASURES]
    per_user = activity.where(F.col("ActivityDate").isNotNull()).groupBy(*same, "Id").agg(F.lit(1).alias("_one"))
    lines = per_user.groupBy(*same).agg(F.count(F.lit(1)).alias("_users"), F.min("Id").alias("_user")).alias("line")
    message = unnamed.alias("message")
    equal = [F.col(f"message.{c}").eqNullSafe(F.col(f"line.{c}")) for c in same]
    found = message.join(lines, equal, "left").select(
        "message.*",
        F.coalesce("_users", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_users") == 1, F.col("_user")).alias("Id"),
    )
    known = clean.select(*KEY, F.lit(True).alias("_known"))
    lacking = F.col("Id").isNotNull() & F.col("_known").isNull()
    return found.join(known, KEY, "left").withColumn("adds_day", lacking).drop("_known")


def recovered_days(owned: DataFrame) -> DataFrame:
    """The clean rows that the recovered messages add: one for each user and day that was lacking."""
    return dedup_user_day(owned.where("adds_day"))
