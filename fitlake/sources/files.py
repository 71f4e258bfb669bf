"""Folders on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitlake.session import work_folder


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds a path, and the path in its own form."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can start on it while it is empty."""
    fs, hadoop_path = file_system(spark, path)
    fs.mkdirs(hadoop_path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written once to a fresh work folder and read back, for plans that use it several times."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
