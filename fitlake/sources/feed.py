"""The activity event feed, as batch or stream, from a broker topic or an envelope folder.

An envelope folder holds the messages with the broker's columns (key, value, topic,
partition, offset, timestamp, timestampType) as Parquet files; it stands in for the topic
where no broker is reachable, and is how the feed is archived in a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.schemas import FEED_ENVELOPE
from fitlake.sources import lake


def feed_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The archived feed of a lake folder."""
    return lake.read_table(spark, lake_dir, lake.FEED_TABLE, FEED_ENVELOPE)


def envelope_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the envelope files of a folder, with the declared envelope schema.

    The schema is declared, so an empty folder starts a stream that waits for files.
    """
    reader = spark.readStream.schema(FEED_ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def lake_feed_stream(spark: SparkSession, lake_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archived feed of a lake folder, read as a stream from its start.

    The archive may be one file or a folder of files, as the archive of a running topic is.
    `max_files_per_trigger` bounds each micro-batch of a replay.
    """
    path = lake.table_path(lake_dir, lake.FEED_TABLE)
    files = lake.read_table(spark, lake_dir, lake.FEED_TABLE, FEED_ENVELOPE).inputFiles()
    if any(file.endswith(f"/{lake.FEED_TABLE}.parquet") for file in files):
        return envelope_stream(spark, lake_dir.rstrip("/"), f"{lake.FEED_TABLE}.parquet", max_files_per_trigger)
    return envelope_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def write_in_broker_order(feed: DataFrame, folder: str, steps: int, files_per_step: int) -> None:
    """Lay an archived feed out anew so that a stream takes it in `steps` micro-batches, oldest first.

    A file stream takes whole files in the order in which they were written. So equal spans of
    broker time are appended one after the other, each as `files_per_step` files (the value for
    `max_files_per_trigger`). Messages are not changed.
    """
    micros = F.unix_micros("timestamp")
    first, last = feed.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        feed.write.mode("append").parquet(folder)
        return
    span = (last - first) // steps + 1
    for step in range(steps):
        due = feed.where(micros.between(first + step * span, first + (step + 1) * span - 1))
        due.repartition(files_per_step).write.mode("append").parquet(folder)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A broker topic read as a stream; needs the Spark Kafka connector on the classpath.

    `max_offsets_per_trigger` bounds a micro-batch (a replay from the earliest offset then
    runs as many bounded batches, not one huge one); `min_partitions` splits large topic
    partitions into more tasks, so decoding is spread without a shuffle.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()
