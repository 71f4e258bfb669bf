"""Batch jobs over the event feed: validation, quarantine, the clean layer and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitlake.functions.messages import json_message, send_time_text
from fitlake.operators import dedup, feed, feed_quality, history, kpis, recovery
from fitlake.plans import inputs
from fitlake.schemas import ACTIVITY_FIELDS, FEED_TYPED, GOLD, REJECTS
from fitlake.session import work_folder
from fitlake.sources import exports as export_sources
from fitlake.sources.feed import feed_batch
from fitlake.sources.lake import read_folder
from fitlake.sources.sinks import publish_messages


def valid_activity_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed feed rows that pass validation, before deduplication."""
    return inputs.valid_feed_rows(spark, lake_dir)


def write_quarantine(spark: SparkSession, lake_dir: str, layers_root: str) -> DataFrame:
    """Write the quarantine of invalid messages to `<layers_root>/quarantine`, beside the clean layer."""
    target = f"{layers_root}/quarantine"
    feed.rejected_rows(feed_batch(spark, lake_dir)).write.mode("overwrite").parquet(target)
    return spark.read.schema(REJECTS).parquet(target)


def write_clean_layer(spark: SparkSession, lake_dir: str, layers_root: str) -> DataFrame:
    """Write the batch clean layer, one winner per user and day, to `<layers_root>/clean`."""
    target = f"{layers_root}/clean"
    inputs.clean_rows(spark, lake_dir).write.mode("overwrite").parquet(target)
    return spark.read.schema(FEED_TYPED).parquet(target)


def rejected_activity_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The quarantine of invalid feed messages, with the first failed check and the payload."""
    return write_quarantine(spark, lake_dir, work_folder(spark, "batch-layers"))


def dedup_user_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The batch clean layer: one valid row per user and day, the earliest message winning."""
    return write_clean_layer(spark, lake_dir, work_folder(spark, "batch-layers"))


def recover_into_clean_layer(spark: SparkSession, lake_dir: str, layers_root: str) -> DataFrame:
    """Add the days of messages without a user id to the clean layer in `<layers_root>/clean`, where it lacks them.

    Returns one row per such message with the owner found, if any. The layer's other rows stay as they
    are, and another run adds nothing.
    """
    target, report = f"{layers_root}/clean", work_folder(spark, "recovered-messages")
    clean = read_folder(spark, target, FEED_TYPED)
    unnamed = recovery.unnamed_messages(feed_batch(spark, lake_dir))
    recovery.with_owners(unnamed, inputs.activity_typed(spark, lake_dir), clean).write.parquet(f"{report}/messages")
    owned = spark.read.parquet(f"{report}/messages")
    recovery.recovered_days(owned).write.mode("append").parquet(target)
    return owned.select("partition", "offset", "ActivityDate", "candidates", "Id", "adds_day")


def recover_unnamed_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Owners of quarantined messages that lack a user id, whose days join a fresh clean layer."""
    root = work_folder(spark, "batch-layers")
    write_clean_layer(spark, lake_dir, root)
    return recover_into_clean_layer(spark, lake_dir, root)


def daily_kpis_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily KPIs with the stream wellness score, computed in batch from the clean rows."""
    return kpis.daily_kpis(inputs.clean_rows(spark, lake_dir))


def feed_resend_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per user-day: valid messages, distinct measure versions, and when they arrived."""
    return feed_quality.resend_report(inputs.valid_feed_rows(spark, lake_dir))


def dropped_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User-days whose later or other messages disagree with the row the clean layer keeps."""
    return feed_quality.dropped_corrections(inputs.valid_feed_rows(spark, lake_dir))


def kpi_change_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every version of each user-day's KPIs with its period of validity, for reports as of any past time."""
    return history.kpi_versions(feed.valid_rows(feed_batch(spark, lake_dir), "partition", "offset"))


def feed_export_differences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """User-days on which the clean feed and the activity export disagree, and whether the exported values arrived."""
    return feed_quality.export_differences(inputs.valid_feed_rows(spark, lake_dir), inputs.activity_typed(spark, lake_dir))


def feed_lateness_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages by days between activity day and broker day, to size a streaming lateness bound."""
    return feed_quality.lateness_profile(feed_batch(spark, lake_dir))


def feed_unknown_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Payload members outside the known fields: how often, when, and how long."""
    return feed_quality.unknown_fields(feed_batch(spark, lake_dir))


def layer_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Row counts of the feed, raw, valid, rejected, clean and KPI layers.

    The first four come from one pass over the decoded, classified messages (the raw layer
    holds each message of the feed), the clean and KPI counts from one over the clean layer.
    """
    classified = feed.classify_messages(feed_batch(spark, lake_dir))
    valid = F.col("reason").isNull()
    decoded = classified.agg(
        F.count("offset").alias("feed"),
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(~valid, F.lit(1))).alias("rejected"),
    )
    per_kpi = inputs.clean_rows(spark, lake_dir).groupBy(*kpis.KEY).agg(F.count(F.lit(1)).alias("_rows"))
    kept = per_kpi.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("clean"), F.count(F.lit(1)).alias("kpi"))

    def layers(counts: DataFrame) -> DataFrame:
        each = F.array(*[F.struct(F.lit(n).alias("layer"), F.col(n).alias("rows")) for n in counts.columns])
        return counts.select(F.inline(each))

    return layers(decoded).unionByName(layers(kept))


def backfill_clean_and_kpis(
    spark: SparkSession, lake_dir: str, clean_dir: str, kpi_dir: str, first_day: str, last_day: str
) -> DataFrame:
    """Rebuild the clean and KPI layers for [first_day, last_day] and replace only those days.

    Both layers are partitioned by ActivityDate. The clean rows of the range are computed once,
    into a work folder of this run, and the KPIs come from them alone. Days with rows replace
    their partitions; days of the range that no longer have any are emptied; other days stay as
    they were, and a rerun gives the same content. Returns the KPI rows written.
    """
    in_range = F.col("ActivityDate").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    staged = work_folder(spark, "backfill-rows")
    dedup.dedup_user_day(inputs.valid_feed_rows(spark, lake_dir).where(in_range)).write.parquet(staged)
    clean = spark.read.schema(FEED_TYPED).parquet(staged)
    days = lambda df: {r["ActivityDate"] for r in df.select("ActivityDate").distinct().collect()}  # a row for each day
    new = days(clean)

    def replace_days(df: DataFrame, target: str, schema: StructType) -> None:
        for day in days(read_folder(spark, target, schema).where(in_range)) - new:
            nothing = spark.createDataFrame([], schema).drop("ActivityDate")
            nothing.write.mode("overwrite").parquet(f"{target}/ActivityDate={day}")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ActivityDate")
            .parquet(target)
        )

    replace_days(clean, clean_dir, FEED_TYPED)
    replace_days(kpis.daily_kpis(clean), kpi_dir, GOLD)
    written = spark.read.schema(GOLD).parquet(kpi_dir).where(in_range)
    return written.select(*GOLD.fieldNames())


def backfill_date_range(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Backfill February 2024 into fresh clean and KPI folders of this run."""
    root = work_folder(spark, "backfill")
    return backfill_clean_and_kpis(spark, lake_dir, f"{root}/clean", f"{root}/kpi", "2024-02-01", "2024-02-29")


def activity_messages(lines: DataFrame) -> DataFrame:
    """Export lines as keyless JSON messages that carry their send time."""
    stamped = lines.withColumn("ingestion_timestamp", send_time_text())
    return stamped.select(
        F.lit(None).cast("binary").alias("key"), json_message([*ACTIVITY_FIELDS, "ingestion_timestamp"]).alias("value")
    )


def produce_activity_events(
    spark: SparkSession,
    lake_dir: str,
    target: str | None = None,
    topic: str = "activity",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Replay the activity export as keyless JSON messages, one per line, stamped with the send time.

    Each message holds the 15 export columns as text (null stays null) plus
    `ingestion_timestamp`. Without a broker, the messages go to an envelope folder, which
    is returned; the write returns once every message is stored.
    """
    messages = activity_messages(export_sources.activity_export(spark, lake_dir))
    folder = target or work_folder(spark, "activity-events")
    publish_messages(messages, folder, topic=topic, bootstrap_servers=bootstrap_servers)
    if bootstrap_servers:
        return messages
    return spark.read.parquet(folder).select("key", "value")
