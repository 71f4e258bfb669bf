"""A lake folder holds one Parquet table per input: activity_feed, daily_activity, sleep_day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FEED_TABLE = "activity_feed"
ACTIVITY_TABLE = "daily_activity"
SLEEP_TABLE = "sleep_day"


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_table(spark: SparkSession, lake_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A required table; a missing one raises FileNotFoundError."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    path = table_path(lake_dir, name)
    try:
        df = reader.parquet(path)
        if schema is None:
            return df
        return df.select(*schema.fieldNames())
    except AnalysisException as error:
        if _is_missing_path(error):
            raise FileNotFoundError(f"required input {name} not found at {path}") from error
        raise


def read_optional_table(spark: SparkSession, lake_dir: str, name: str, schema: StructType) -> DataFrame:
    """An optional table: a missing one reads as an empty table of the schema."""
    try:
        return read_table(spark, lake_dir, name, schema)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A layer folder read as a batch with its declared schema; a folder not yet written is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
