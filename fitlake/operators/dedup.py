"""Keyed deduplication of clean rows: one row per user and day, with a defined winner.

The winner is the row with the earliest producer time (an unreadable or missing time loses
to any time), then the earliest broker time; remaining ties go to the smallest row, so the
result is deterministic. It is computed as a `min` over an ordering struct: the aggregate
combines map-side, so a key that holds a large share of the feed (a device syncing all
day) shrinks to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.functions.parsing import parse_ingestion_time
from fitlake.schemas import FEED_TYPED, MEASURES

KEY = ["Id", "ActivityDate"]
_PAYLOAD = [c for c in FEED_TYPED.fieldNames() if c not in KEY]


def winner_order() -> list[Column]:
    """Ordering fields: earliest readable producer time first, then earliest broker time."""
    produced = parse_ingestion_time(F.col("ingestion_timestamp"))
    return [produced.isNull().alias("_late"), produced.alias("_produced"), F.col("kafka_timestamp").alias("_broker")]


def ordered_row() -> Column:
    """The row behind the ordering fields, as one struct; `min` of it picks the winner."""
    tie_break = [F.col("ingestion_timestamp"), *[F.col(m) for m in MEASURES]]
    return F.struct(*winner_order(), *tie_break)


def dedup_user_day(valid: DataFrame) -> DataFrame:
    """One valid row per (Id, ActivityDate): the winner's columns, unchanged."""
    return row_of_winner(valid.groupBy(*KEY).agg(F.min(ordered_row()).alias("_w")))


def row_of_winner(best: DataFrame, *others: str) -> DataFrame:
    """The clean rows of keys with their least `ordered_row` in column _w, and other columns to keep."""
    return best.select(
        *KEY,
        *[F.col(f"_w.{c}").alias(c) for c in MEASURES],
        F.col("_w.ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("_w._broker").alias("kafka_timestamp"),
        *others,
    ).select(*FEED_TYPED.fieldNames(), *others)
