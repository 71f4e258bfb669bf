"""Feed quality reports: resends, discarded corrections, lateness and schema drift.

Per-key reports aggregate in two levels, first per (key, measure version) and then per
key, so that a user-day with many messages (a device syncing running totals all day) is
combined map-side at both levels instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions.parsing import SEAL, decoded_text, parse_activity_date, parse_ingestion_time, sealed_object, utc_date
from fitlake.operators.dedup import KEY, ordered_row
from fitlake.operators.feed import decode_messages
from fitlake.operators.history import WATCHED
from fitlake.schemas import FEED_FIELDS, MEASURES


def _with_produced(valid: DataFrame) -> DataFrame:
    return valid.withColumn("_produced", parse_ingestion_time(F.col("ingestion_timestamp")))


def resend_report(valid: DataFrame) -> DataFrame:
    """Per user-day: messages, distinct measure versions, first and last producer and broker times.

    Producer times are compared as times and shown as the original text; null if none.
    """
    rows = _with_produced(valid)
    stamp = F.when(F.col("_produced").isNotNull(), F.struct(F.col("_produced"), F.col("ingestion_timestamp")))
    per_version = rows.groupBy(*KEY, *MEASURES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(stamp).alias("_first"),
        F.max(stamp).alias("_last"),
        F.min("kafka_timestamp").alias("_first_broker"),
        F.max("kafka_timestamp").alias("_last_broker"),
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.min("_first_broker").alias("first_broker"),
        F.max("_last_broker").alias("last_broker"),
    )
    return per_key.select(
        *KEY,
        "messages",
        "versions",
        F.col("_first.ingestion_timestamp").alias("first_ingestion"),
        F.col("_last.ingestion_timestamp").alias("last_ingestion"),
        "first_broker",
        "last_broker",
    )


def dropped_corrections(valid: DataFrame) -> DataFrame:
    """User-days whose valid messages carry measures other than the kept winner's.

    kept_steps is the winner's steps (the same winner as the clean layer), latest_steps
    the steps of the latest message (producer time, then broker time), versions the
    distinct measure combinations and discarded the messages whose measures differ from
    the winner's.
    """
    rows = _with_produced(valid)
    latest = F.struct(
        F.col("_produced").isNotNull().alias("_readable"),
        F.col("_produced"),
        F.col("kafka_timestamp"),
        F.col("TotalSteps"),
    )
    per_version = rows.groupBy(*KEY, *MEASURES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ordered_row()).alias("_best"),
        F.max(latest).alias("_latest"),
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.min(F.struct(F.col("_best"), F.col("_n"))).alias("_winner"),
        F.max("_latest").alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("_messages"),
    )
    return per_key.select(
        *KEY,
        F.col("_winner._best.TotalSteps").alias("kept_steps"),
        F.col("_latest.TotalSteps").alias("latest_steps"),
        "versions",
        (F.col("_messages") - F.col("_winner._n")).alias("discarded"),
    ).where(F.col("discarded") > 0)


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Messages by days between the activity day and the broker's UTC day, with shares.

    Every message with a parseable day counts, valid or not. The share divides by the total
    over a window on the grouped result, which holds one row per lateness value only.
    """
    decoded = decode_messages(feed)
    day = parse_activity_date(F.col("ActivityDate"))
    lateness = F.datediff(utc_date(F.col("kafka_timestamp")), day)
    counted = (
        decoded.where(day.isNotNull())
        .groupBy(lateness.cast("int").alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    total = F.sum("messages").over(Window.partitionBy(F.lit(0)))
    return counted.withColumn("share", F.col("messages") / total)


def unknown_fields(feed: DataFrame) -> DataFrame:
    """Top-level payload members outside the 16 known fields: messages, first and last seen, longest text.

    Only payloads that are valid JSON objects count; names compare exactly. max_chars is
    the length in characters of the longest string value, null when no value is a string.
    """
    # One parse per message: a payload that is not a JSON object gives no member map.
    members = feed.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.try_parse_json(sealed_object(decoded_text(F.col("value")))).try_cast("map<string,variant>").alias("_members"),
    ).where(F.map_contains_key("_members", F.lit(SEAL)))
    known = F.array(*[F.lit(f) for f in [*FEED_FIELDS, SEAL]])
    extra = F.map_filter("_members", lambda name, _: ~F.array_contains(known, name))
    unknown = members.select("kafka_timestamp", F.explode(extra).alias("field", "_value"))
    is_text = F.schema_of_variant(F.col("_value")) == F.lit("STRING")
    chars = F.when(is_text, F.char_length(F.variant_get(F.col("_value"), "$", "string")))
    return unknown.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
        F.max(chars).cast("int").alias("max_chars"),
    )


def export_differences(valid: DataFrame, typed_export: DataFrame) -> DataFrame:
    """User-days whose clean row and export lines disagree, or that only one of the two has.

    Rows of both sources are grouped by key and values, then by key, without a join: a user-day with
    any number of messages or lines shrinks before each shuffle. A key agrees if its clean
    row has the values of one of its lines; `arrived` tells whether any valid message had them.
    """
    nothing = valid.select(ordered_row().alias("_row")).schema["_row"].dataType
    sent = valid.select(*KEY, *WATCHED, ordered_row().alias("_row"), F.lit(0).alias("_line"))
    lines = typed_export.where("ActivityDate IS NOT NULL").select(
        *KEY, *WATCHED, F.lit(None).cast(nothing).alias("_row"), F.lit(1).alias("_line")
    )
    per_values = sent.unionByName(lines).groupBy(*KEY, *WATCHED).agg(F.min("_row").alias("_row"), F.sum("_line").alias("_lines"))
    exported = F.col("_lines") > 0
    per_key = per_values.groupBy(*KEY).agg(
        F.min(F.when(F.col("_row").isNotNull(), F.struct("_row", "TotalSteps", exported.alias("agrees")))).alias("_clean"),
        F.sum("_lines").alias("export_lines"),
        F.max(F.when(exported, F.col("TotalSteps"))).alias("export_steps"),
        F.max(exported & F.col("_row").isNotNull()).alias("arrived"),
    )
    status = (
        F.when(F.col("_clean").isNull(), "missing_in_feed")
        .when(F.col("export_lines") == 0, "missing_in_export")
        .when(~F.col("_clean.agrees"), "different")
    )
    return per_key.select(
        *KEY, status.alias("status"), F.col("_clean.TotalSteps").alias("feed_steps"), "export_lines", "export_steps", "arrived"
    ).where("status IS NOT NULL")


def clean_latency(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC processing day: rows, and least, mean, median, 95th percentile and longest seconds since the broker.

    The two percentiles come from a quantile sketch whose rank is off by at most 1 / accuracy of the
    rows; sketches of all tasks merge, so no day is sorted.
    """
    seconds = (F.unix_micros("processing_timestamp") - F.unix_micros("kafka_timestamp")) / 1_000_000
    timed = clean.select(utc_date(F.col("processing_timestamp")).alias("processing_date"), seconds.alias("_s"))
    sketched = timed.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_s").alias("min_seconds"),
        F.avg("_s").alias("mean_seconds"),
        F.percentile_approx("_s", [0.5, 0.95], accuracy).alias("_p"),
        F.max("_s").alias("max_seconds"),
    )
    return sketched.select(
        "processing_date", "rows", "min_seconds", "mean_seconds",
        F.col("_p")[0].alias("p50_seconds"), F.col("_p")[1].alias("p95_seconds"), "max_seconds",
    )
