"""Compaction of the streaming clean layer: the many small files of its triggers become a few for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.schemas import SILVER
from fitlake.sources.lake import read_folder
from fitlake.sources.snapshots import SnapshotStore

ROWS_PER_FILE = 500_000  # on average at most
MOST_ROWS_PER_FILE = 1_000_000


def _checksums(clean: DataFrame) -> DataFrame:
    """Per day the number of rows and an order-free checksum over all their columns."""
    row = F.xxhash64(*SILVER.fieldNames()).cast("decimal(38,0)")
    return clean.groupBy("ActivityDate").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("checksum"))


def compact(spark: SparkSession, layer: str, target: str) -> DataFrame:
    """Write the clean layer in folder `layer` anew, split by day; returns the rows and files of each day.

    A day of n rows gets at most n / ROWS_PER_FILE + 1 files. The result is compared with the layer
    and becomes the current one of the `SnapshotStore` at `target` only if every row is there unchanged.
    The layer's folder is only read, so its stream can go on.
    """
    clean = read_folder(spark, layer, SILVER)
    before = _checksums(clean)
    files = before.select("ActivityDate", F.floor(F.col("rows") / ROWS_PER_FILE + 1).alias("_files"))  # a row for each day
    part = F.pmod(F.xxhash64("Id"), "_files")
    dealt = clean.join(files, "ActivityDate").withColumn("_part", part).repartition("ActivityDate", "_part").drop("_files", "_part")

    def write(folder: str) -> None:
        dealt.write.option("maxRecordsPerFile", MOST_ROWS_PER_FILE).partitionBy("ActivityDate").parquet(folder)
        after = _checksums(read_folder(spark, folder, SILVER))
        changed = before.exceptAll(after).unionByName(after.exceptAll(before)).select("ActivityDate").first()
        if changed:
            raise ValueError(f"the compacted rows of {changed[0]} differ from those of the clean layer")

    store = SnapshotStore(spark, target)
    store.replace(write)
    per_file = store.read(SILVER).groupBy("ActivityDate", "_metadata.file_path").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy("ActivityDate").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"))
