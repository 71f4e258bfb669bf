"""Versions of a user-day's KPIs, each with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitlake.functions.scores import stream_wellness_score
from fitlake.operators.dedup import KEY
from fitlake.sources.files import stored

WATCHED = ["TotalSteps", "Calories", "VeryActiveMinutes", "SedentaryMinutes"]
ORDER = ["kafka_timestamp", "partition", "offset"]
SLICE_SECONDS = 60


def kpi_versions(valid: DataFrame) -> DataFrame:
    """One row for each version of each (Id, ActivityDate), from valid messages with partition and offset.

    Messages are ordered by broker time, partition and offset. A version begins at the first one and
    wherever a watched value differs from the message before; a return to earlier values is a new one.

    A shared device can send any number of messages for one user-day, so no task gets all of
    them: changes are found within slices of a minute of broker time, and only one row for each slice,
    with its first and last values and the number of its changes, is ordered over the whole user-day.
    """
    of_slice = [*KEY, "_slice"]
    in_slice = Window.partitionBy(*of_slice).orderBy(*ORDER)
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    now = F.struct(*WATCHED)
    sliced = valid.select(*KEY, *ORDER, now.alias("_now"), F.floor(F.unix_seconds("kafka_timestamp") / SLICE_SECONDS).alias("_slice"))
    compared = sliced.select(
        "*",
        F.lag("_now").over(in_slice).alias("_before"),
        (F.row_number().over(in_slice) == 1).alias("_opens"),
        F.last("_now").over(whole_slice).alias("_last"),
    )
    changes = stored(compared.where(F.col("_opens") | ~F.col("_now").eqNullSafe(F.col("_before"))), "kpi-changes")

    # What a slice has without its opening message, which may repeat the slice before.
    inner = F.when(~F.col("_opens"), F.col("kafka_timestamp"))
    slices = changes.groupBy(*of_slice).agg(
        F.count(inner).alias("_inner"),
        F.min(inner).alias("_inner_from"),
        F.min(F.when(F.col("_opens"), F.col("kafka_timestamp"))).alias("_opened"),
        F.first(F.when(F.col("_opens"), F.struct("_now", "_last")), ignorenulls=True).alias("_ends"),
    )
    by_time = Window.partitionBy(*KEY).orderBy("_slice")
    opens_version = F.coalesce(~F.col("_ends._now").eqNullSafe(F.col("_previous")), F.lit(True)) | F.col("_is_first")
    placed = (
        slices.select("*", F.lag("_ends._last").over(by_time).alias("_previous"), (F.row_number().over(by_time) == 1).alias("_is_first"))
        .withColumn("_opens_version", opens_version)
        .withColumn("_found", F.col("_inner") + F.col("_opens_version").cast("int"))
        .withColumn("_from", F.when(F.col("_opens_version"), F.col("_opened")).otherwise(F.col("_inner_from")))
        .select(
            *of_slice,
            "_opens_version",
            (F.sum("_found").over(by_time) - F.col("_found")).alias("_earlier"),
            F.first("_from", ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("_next_slice"),
        )
    )
    starts = changes.join(placed, of_slice).where(~F.col("_opens") | F.col("_opens_version"))
    kpis = starts.select(
        *KEY,
        (F.col("_earlier") + F.row_number().over(in_slice)).cast("int").alias("version"),
        F.col("_now.TotalSteps").cast("bigint").alias("total_steps"),
        F.col("_now.Calories").alias("total_calories"),
        F.col("_now.VeryActiveMinutes").cast("bigint").alias("very_active_minutes"),
        F.col("_now.SedentaryMinutes").cast("bigint").alias("sedentary_minutes"),
        F.col("kafka_timestamp").alias("valid_from"),
        F.coalesce(F.lead("kafka_timestamp").over(in_slice), F.col("_next_slice")).alias("valid_to"),
    )
    score = stream_wellness_score(F.col("total_steps"), F.col("sedentary_minutes"))
    return kpis.select(*kpis.columns[:-2], score.alias("wellness_score"), "valid_from", "valid_to")
