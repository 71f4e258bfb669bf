"""Users whose device has stopped syncing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.operators.feed import decode_messages

HOURS = 72  # without a message are usual; a silence is longer


def sync_days(feed: DataFrame) -> DataFrame:
    """First and last message of each user (null: no readable id) and UTC day of broker time.

    Works on batches and streams. The result does not depend on the order of the messages.
    """
    day = F.floor(F.unix_seconds("kafka_timestamp") / 86400).alias("day")
    return decode_messages(feed).groupBy(F.trim("Id").alias("Id"), day).agg(
        F.min("kafka_timestamp").alias("first_message"), F.max("kafka_timestamp").alias("last_message")
    )


def silences(days: DataFrame) -> DataFrame:
    """Stretches of over 72 hours without a message of a user, from the user's `sync_days`.

    A silence that still lasts has no end; its hours run to the latest message of anybody. No silence
    fits into one day, so only the first and last messages of days count. The window holds a user's
    days. `days` is read twice.
    """
    latest = days.agg(F.max("last_message")).scalar()
    following = F.lead("first_message").over(Window.partitionBy("Id").orderBy("day"))
    spans = days.where(F.col("Id").isNotNull()).select("Id", F.col("last_message").alias("silent_from"), following.alias("silent_until"))
    length = F.unix_micros(F.coalesce(F.col("silent_until"), latest)) - F.unix_micros("silent_from")
    return spans.withColumn("hours", length / 3_600_000_000).where(F.col("hours") > HOURS)
