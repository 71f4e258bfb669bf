"""From raw documents to token ids: toxic texts, near-duplicates and leaked benchmark items go first.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as Parquet and read again as
the next stage's docs, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm import bpe, decontamination, simhash, toxicity
from fitlake.llm.common import read
from fitlake.llm.queries import TOXIC
from fitlake.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score as clean; the network learns from the labels of this folder."""
    net = toxicity.train(docs, read(spark, folder, "labels"), "doc_id", "text", "toxic")
    return docs.filter(toxicity.toxicity(F.col("text"), net) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, "doc_id", "text")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, "text", read(spark, folder, "benchmark"), "item_id", "text")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the text they decode to."""
    return bpe.encode_and_decode(docs, "doc_id", "text", bpe.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each returned stays in the run's work folder."""
    docs, work = read(spark, folder, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
