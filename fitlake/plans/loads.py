"""Scheduled daily loads of the clean layer, one for each broker day, with a record of every load.

A load holds the messages of one UTC date of broker time and adds the user-days that the store lacks.
The store has three folders: `clean` and `kpis`, split by run and load date, and `loads`, the
record. A run writes its rows first and its record last, and readers take only recorded runs. So a run
that fails midway leaves nothing visible, and loading a recorded day again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitlake.functions.parsing import utc_date
from fitlake.operators.dedup import KEY, ordered_row, row_of_winner
from fitlake.operators.feed import classify_messages
from fitlake.operators.kpis import kpis_of_unique_rows
from fitlake.schemas import FEED_TYPED, GOLD
from fitlake.session import work_folder
from fitlake.sources.feed import feed_batch
from fitlake.sources.files import stored
from fitlake.sources.lake import read_folder

COUNTS = ["messages", "rejected", "new_user_days", "repeats", "touched_days", "clean_rows"]
RECORD = T.StructType(
    [T.StructField("load_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("run", T.StringType())]
)
_PLACE = [T.StructField("run", T.StringType()), T.StructField("load_date", T.DateType())]


def load_record(spark: SparkSession, store: str) -> DataFrame:
    """What each load did, one row for each load date."""
    return read_folder(spark, f"{store}/loads", RECORD).drop("run")


def _recorded(spark: SparkSession, store: str, layer: str, schema: T.StructType) -> DataFrame:
    runs = read_folder(spark, f"{store}/loads", RECORD).select("run").distinct()  # one for each time that days were loaded
    rows = read_folder(spark, f"{store}/{layer}", T.StructType([*schema.fields, *_PLACE]))
    return rows.join(runs, "run", "left_semi").drop("run")


def loaded_clean_rows(spark: SparkSession, store: str) -> DataFrame:
    """The clean layer: one row for each user and day, with the load date that brought it."""
    return _recorded(spark, store, "clean", FEED_TYPED)


def loaded_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The daily KPIs of the clean layer, with the load date."""
    return _recorded(spark, store, "kpis", GOLD)


def load_broker_days(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Load every broker day of `feed` that the store has no record of; returns the whole record.

    Days count as loaded in date order, as if each ran on its own, but all are computed together: a
    user-day belongs to its first load, and its clean row is the winner among that load's messages.
    """
    done = read_folder(spark, f"{store}/loads", RECORD)
    classified = classify_messages(feed).withColumn("load_date", utc_date(F.col("kafka_timestamp")))
    valid = F.col("reason").isNull()
    # Rejected messages share one group for each load, with neither user nor day.
    grouped = (
        classified.join(done.select("load_date"), "load_date", "left_anti")
        .groupBy("load_date", *[F.when(valid, F.col(c)).alias(c) for c in KEY])
        .agg(F.count(F.lit(1)).alias("messages"), F.min(F.when(valid, ordered_row())).alias("_w"))
    )
    loads = stored(grouped, "broker-day-loads")
    known = loaded_clean_rows(spark, store).select(*KEY)
    first = loads.where("Id IS NOT NULL").groupBy(*KEY).agg(F.min(F.struct("load_date", "_w")).alias("_first"))
    new = first.join(known, KEY, "left_anti").select(*KEY, "_first.*")

    run = uuid.uuid4().hex
    place = f"{store}/clean/run={run}"
    by_day = row_of_winner(new, "load_date").hint("rebalance", "load_date")
    by_day.write.partitionBy("load_date").parquet(place)
    clean = read_folder(spark, place, T.StructType([*FEED_TYPED.fields, _PLACE[1]]))
    kpis = kpis_of_unique_rows(clean, "load_date").hint("rebalance", "load_date")
    kpis.write.partitionBy("load_date").parquet(f"{store}/kpis/run={run}")

    sent = loads.groupBy("load_date").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("Id").isNull(), F.col("messages"))), F.lit(0)).alias("rejected"),
    )
    added = (
        clean.groupBy("load_date", "ActivityDate").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("load_date").agg(F.sum("rows").alias("new_user_days"), F.count(F.lit(1)).alias("touched_days"))
    )
    before = done.agg(F.coalesce(F.max("clean_rows"), F.lit(0))).first()[0]
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each day
    record = (
        sent.join(added, "load_date", "left").na.fill(0)
        .withColumn("repeats", F.col("messages") - F.col("rejected") - F.col("new_user_days"))
        .withColumn("clean_rows", F.sum("new_user_days").over(so_far) + before)
        .withColumn("run", F.lit(run))
    )
    record.select(*RECORD.fieldNames()).coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return load_record(spark, store)


def broker_day_loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load every broker day of the feed into a new store; per load: messages, rejections, new user-days, repeats."""
    return load_broker_days(spark, feed_batch(spark, lake_dir), work_folder(spark, "broker-days"))
