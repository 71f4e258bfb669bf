"""Jobs over the daily exports: typed reads, sleep totals, segments and the wellness mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fitlake.operators import exports, mart, profiles
from fitlake.plans import inputs
from fitlake.schemas import ACTIVITY_TYPED, MART
from fitlake.session import work_folder
from fitlake.sources import exports as export_sources
from fitlake.sources.lake import ACTIVITY_TABLE, SLEEP_TABLE
from fitlake.sources.sinks import export_csv, read_exported_csv

log = logging.getLogger(__name__)


def activity_typed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The activity export with a parsed date and typed measures, every line kept."""
    return inputs.activity_typed(spark, lake_dir)


def sleep_typed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The sleep export with parsed stamps, the day each line belongs to, and typed minutes."""
    return inputs.sleep_typed(spark, lake_dir)


def sleep_daily_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sleep summed per user and day, naps and split records included."""
    return inputs.sleep_totals(spark, lake_dir)


def activity_key_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys of the activity export that repeat or have no valid day."""
    return exports.activity_key_violations(export_sources.activity_export(spark, lake_dir))


def export_quality_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Missing, unreadable, negative and non-finite values in every column of both raw exports."""
    return exports.quality_profile(
        {
            ACTIVITY_TABLE: export_sources.activity_export(spark, lake_dir),
            SLEEP_TABLE: export_sources.sleep_export(spark, lake_dir),
        }
    )


def user_segments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's step segment from mean daily steps."""
    return profiles.user_segments(inputs.activity_typed(spark, lake_dir))


def engagement_segments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each user's engagement level from mean daily active minutes."""
    return profiles.engagement_segments(inputs.activity_typed(spark, lake_dir))


def segment_engagement_crosstab(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users per step segment and engagement level."""
    return profiles.segment_engagement_crosstab(inputs.activity_typed(spark, lake_dir))


def build_wellness_mart(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    with_sleep: bool = True,
    cap: float | None = None,
) -> DataFrame:
    """Build the mart from the exports, write it as CSV with a header, and return what was written.

    A missing activity export fails the job; a missing sleep export counts as empty.
    Earlier output in `output_dir` is replaced and the rows written are logged. The
    returned table reads the export back, so the mart is computed once.
    """
    activity = inputs.activity_typed(spark, lake_dir)
    sleep = inputs.sleep_totals(spark, lake_dir) if with_sleep else None
    result = mart.wellness_mart(activity, sleep, cap=cap)
    target = output_dir or work_folder(spark, "wellness-mart")
    rows = export_csv(result, target)
    log.info("wellness mart: %d rows written to %s", rows, target)
    return read_exported_csv(spark, target, MART)


def wellness_mart(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The daily wellness mart: activity, daily sleep, segment and mart score, exported as CSV."""
    return build_wellness_mart(spark, lake_dir)


def wellness_mart_without_sleep(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The mart when no sleep export exists: sleep columns are 0 and the score has no sleep term."""
    return build_wellness_mart(spark, lake_dir, with_sleep=False)


def wellness_mart_capped(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The mart with the score capped at 100."""
    return build_wellness_mart(spark, lake_dir, cap=100)


def wellness_mart_from_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The mart built from the clean feed rows instead of the raw export."""
    clean = inputs.clean_rows(spark, lake_dir).select(*ACTIVITY_TYPED.fieldNames())
    result = mart.wellness_mart(clean, inputs.sleep_totals(spark, lake_dir))
    target = work_folder(spark, "wellness-mart-clean")
    rows = export_csv(result, target)
    log.info("wellness mart from clean rows: %d rows written to %s", rows, target)
    return read_exported_csv(spark, target, MART)


def wellness_score_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The stream, mart and warehouse scores side by side for every mart row."""
    activity = inputs.activity_typed(spark, lake_dir)
    return mart.wellness_score_variants(mart.wellness_mart(activity, inputs.sleep_totals(spark, lake_dir)))


def build_wellness_mart_from_csv(
    spark: SparkSession,
    activity_csv: str,
    output_dir: str,
    sleep_csv: str | None = None,
    cap: float | None = None,
) -> DataFrame:
    """The mart from the daily exports as CSV files (or folders of them), written as CSV.

    Columns bind by header name; a missing activity export fails the job, and a missing
    or unnamed sleep export counts as empty. Returns the rows written.
    """
    activity = exports.type_activity(export_sources.activity_export_csv(spark, activity_csv))
    sleep_text = export_sources.sleep_export_csv(spark, sleep_csv)
    sleep = exports.sleep_daily_totals(exports.type_sleep(sleep_text))
    result = mart.wellness_mart(activity, sleep, cap=cap)
    rows = export_csv(result, output_dir)
    log.info("wellness mart: %d rows written to %s", rows, output_dir)
    return read_exported_csv(spark, output_dir, MART)
