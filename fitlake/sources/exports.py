"""Readers for the daily activity and sleep exports.

The exports arrive as CSV with a header. Columns are bound by header name, never by
position, and every value is read as text so that a bad value cannot fail the scan;
typing happens in the operators. The same exports stored as Parquet text tables read
through the lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitlake.schemas import ACTIVITY_FIELDS, ACTIVITY_TEXT, SLEEP_FIELDS, SLEEP_TEXT
from fitlake.sources import lake


def _tables_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """The CSV files at a path, one table for each order of columns found among them.

    Spark binds the columns of every file by the first file's header. So the first line of each
    file is looked up in one pass over the text; files that share it are read together.
    """
    files = spark.read.text(path)
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    if len(files.inputFiles()) < 2:
        return [reader.csv(path)]
    lines = files.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()  # names of files only
    if len(groups) < 2:
        return [reader.csv(path)]
    return [reader.csv(sorted(row["files"])) for row in groups]


def read_csv_by_name(spark: SparkSession, path: str, columns: list[str], required: bool = True) -> DataFrame | None:
    """A CSV file or folder with headers, projected to `columns` by name, all text.

    Each file's columns are bound by its own header, so files may order them differently. Absent
    columns read as null, extra ones are dropped, and an empty field is null. A missing path
    raises FileNotFoundError, or gives None when `required` is false.
    """
    try:
        tables = _tables_by_header(spark, path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            if required:
                raise FileNotFoundError(f"required export not found at {path}") from error
            return None
        raise
    by_name = [
        raw.select(*[(F.col(f"`{c}`") if c in raw.columns else F.lit(None)).cast("string").alias(c) for c in columns])
        for raw in tables
    ]
    return reduce(DataFrame.unionByName, by_name)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header, typed.

    With a schema, columns are bound by header name and cast with `try_cast`, so a value
    that does not fit its type is null instead of failing the job; without one, types are
    inferred from the data (an extra pass, meant for exploration).
    """
    if schema is None:
        return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    text = read_csv_by_name(spark, path, schema.fieldNames(), required=True)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def activity_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily activity export as CSV text; a missing file is an error."""
    return read_csv_by_name(spark, path, ACTIVITY_FIELDS, required=True)


def sleep_export_csv(spark: SparkSession, path: str | None) -> DataFrame:
    """The sleep export as CSV text; a missing (or unnamed) file reads as an empty table."""
    df = read_csv_by_name(spark, path, SLEEP_FIELDS, required=False) if path else None
    return df if df is not None else spark.createDataFrame([], SLEEP_TEXT)


def activity_export(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The daily activity export from a lake folder; a missing table is an error."""
    return lake.read_table(spark, lake_dir, lake.ACTIVITY_TABLE, ACTIVITY_TEXT)


def sleep_export(spark: SparkSession, lake_dir: str, optional: bool = True) -> DataFrame:
    """The sleep export from a lake folder; a missing table is empty when optional."""
    if optional:
        table = lake.read_optional_table(spark, lake_dir, lake.SLEEP_TABLE, SLEEP_TEXT)
    else:
        table = lake.read_table(spark, lake_dir, lake.SLEEP_TABLE, SLEEP_TEXT)
    return table
