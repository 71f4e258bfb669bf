"""Streaming jobs over a lake folder: each runs its streams over the whole archived feed.

The archived feed is read as a file stream from its start; on a live deployment the same
layers take `fitlake.sources.feed.kafka_stream` instead. Each job runs in a fresh folder
under the session's checkpoint root and returns the content its sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fitlake.operators import feed_quality
from fitlake.schemas import BRONZE, FEED_HEALTH, GOLD, REJECTS, SILENCES, SILVER
from fitlake.session import work_folder
from fitlake.sources.lake import read_folder
from fitlake.sources.feed import envelope_stream, feed_batch, lake_feed_stream, write_in_broker_order
from fitlake.sources.snapshots import SnapshotStore
from fitlake.streaming import layers
from fitlake.streaming.compaction import compact
from fitlake.streaming.medallion import MedallionPaths, await_all, current_kpis, run_medallion_once, run_medallion_together

TRIGGERS = 6  # of a replay in broker order


def _bronze(spark: SparkSession, lake_dir: str, paths: MedallionPaths) -> None:
    await_all(spark, [layers.start_bronze(lake_feed_stream(spark, lake_dir), paths.bronze, paths.checkpoint("bronze"))])


def _silver(spark: SparkSession, paths: MedallionPaths, lateness: str | None = None) -> None:
    bronze = layers.read_layer(spark, paths.bronze, BRONZE)
    await_all(spark, [layers.start_silver(bronze, paths.silver, paths.checkpoint("silver"), lateness=lateness)])


def stream_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw layer after streaming the whole feed."""
    paths = MedallionPaths(work_folder(spark, "stream-bronze"))
    _bronze(spark, lake_dir, paths)
    return read_folder(spark, paths.bronze, BRONZE)


def stream_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The clean layer after streaming the whole feed through the raw layer."""
    paths = MedallionPaths(work_folder(spark, "stream-silver"))
    _bronze(spark, lake_dir, paths)
    _silver(spark, paths)
    return read_folder(spark, paths.silver, SILVER)


def _clean_in_triggers(spark: SparkSession, lake_dir: str, purpose: str, lateness: str | None = None) -> MedallionPaths:
    """The clean layer after a fresh run that took the feed in several triggers, in broker order.

    The archive may be a single file, which a stream takes in one trigger; so it is laid out anew first.
    """
    paths = MedallionPaths(work_folder(spark, purpose))
    files = spark.sparkContext.defaultParallelism
    write_in_broker_order(feed_batch(spark, lake_dir), f"{paths.root}/feed", TRIGGERS, files)
    feed = envelope_stream(spark, f"{paths.root}/feed", max_files_per_trigger=files)
    clean = layers.start_silver(layers.bronze_stream(feed), paths.silver, paths.checkpoint("silver"), lateness=lateness)
    await_all(spark, [clean])
    return paths


def silver_watermarked(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The clean layer with a two-day lateness bound on the activity day, over the feed in broker order.

    Between two triggers the bound moves up to the latest day seen; days that come later are dropped.
    """
    paths = _clean_in_triggers(spark, lake_dir, "stream-silver-watermarked", lateness="2 days")
    return read_folder(spark, paths.silver, SILVER)


def compact_clean_layer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compact the clean layer that several triggers wrote; per day, its rows and the files that now hold them."""
    paths = _clean_in_triggers(spark, lake_dir, "compact-clean")
    return compact(spark, paths.silver, f"{paths.root}/compacted")


def clean_layer_latency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per processing day, how long clean rows took from the broker to the streaming clean layer."""
    paths = _clean_in_triggers(spark, lake_dir, "clean-latency")
    return feed_quality.clean_latency(read_folder(spark, paths.silver, SILVER))


def feed_hourly_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages, rejections and payload volume per hour of broker time, kept current as a stream."""
    root = work_folder(spark, "feed-health")
    query = layers.start_hourly_health(lake_feed_stream(spark, lake_dir), f"{root}/hours", f"{root}/_checkpoint")
    await_all(spark, [query])
    return SnapshotStore(spark, f"{root}/hours").read(FEED_HEALTH)


def sync_silences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users whose device did not sync for over three days, and since when, kept current as a stream."""
    root = work_folder(spark, "sync-silences")
    query = layers.start_sync_silences(lake_feed_stream(spark, lake_dir), f"{root}/silences", f"{root}/_checkpoint")
    await_all(spark, [query])
    return SnapshotStore(spark, f"{root}/silences").read(SILENCES)


def stream_gold(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The last complete KPI snapshot after streaming the whole feed through all layers.

    Each snapshot is shown on the console (first 20 rows) and kept in a snapshot folder,
    which is returned.
    """
    paths = run_medallion_once(
        spark, lake_feed_stream(spark, lake_dir), work_folder(spark, "stream-gold"), display_rows=20
    )
    return current_kpis(spark, paths)


def gold_parquet_store(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The KPI store, whose current result is replaced by the complete one on every trigger."""
    return current_kpis(spark, run_medallion_once(spark, lake_feed_stream(spark, lake_dir), work_folder(spark, "gold-store")))


def medallion_streams(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the three chained layers together over the feed, then once more (resuming, with nothing new)."""
    root = work_folder(spark, "medallion")
    run_medallion_together(spark, lake_feed_stream(spark, lake_dir), root)
    return current_kpis(spark, run_medallion_together(spark, lake_feed_stream(spark, lake_dir), root))


def stream_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The quarantine after streaming the whole feed."""
    paths = MedallionPaths(work_folder(spark, "stream-rejects"))
    query = layers.start_rejects(lake_feed_stream(spark, lake_dir), paths.quarantine, paths.checkpoint("rejects"))
    await_all(spark, [query])
    return read_folder(spark, paths.quarantine, REJECTS)


def daily_goal_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Alerts for clean user-days reaching 10,000 steps, read back from the published messages."""
    paths = MedallionPaths(work_folder(spark, "goal-alerts"))
    _bronze(spark, lake_dir, paths)
    _silver(spark, paths)
    silver = layers.read_layer(spark, paths.silver, SILVER)
    await_all(spark, [layers.start_goal_alerts(silver, paths.checkpoint("alerts"), path=paths.alerts)])
    messages = read_folder(spark, paths.alerts, StructType([StructField("value", BinaryType())]))
    alert = F.from_json(F.col("value").cast("string"), "Id string, ActivityDate date, TotalSteps int")
    return messages.select(alert.alias("a")).select("a.*")


def kpi_append_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """KPIs appended from the clean layer without aggregation state, after streaming the whole feed."""
    paths = MedallionPaths(work_folder(spark, "kpi-append"))
    _bronze(spark, lake_dir, paths)
    _silver(spark, paths)
    silver = layers.read_layer(spark, paths.silver, SILVER)
    await_all(spark, [layers.start_gold_append(silver, paths.gold, paths.checkpoint("gold"))])
    return read_folder(spark, paths.gold, GOLD)
