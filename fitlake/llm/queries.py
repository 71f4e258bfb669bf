"""The corpus operators as jobs over a folder of tables.

Each takes (spark, folder). The folder holds documents (doc_id, text, lang, source, n_chars), embeddings
(vec_id, embedding), pages (page_id, url, html), benchmark (item_id, text) and labels (doc_id, toxic),
each as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm import alignment, bpe, collisions, decontamination, html_tree, minhash, ngram_trie, sharding, simhash, toxicity, url_filter
from fitlake.llm.common import read

TOXIC = 0.3  # score from which a text counts as toxic
SHARDS = 16
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: a checksum of its id, so that it never depends on the other rows."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector the 20 others of largest inner product."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return collisions.nearest(vectors, "vec_id", "embedding", vectors.filter("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), "doc_id", "text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(read(spark, folder, "documents"), "doc_id", "text", bpe.vocabulary_file())
    return coded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, by near-equal bytes, and its place in it."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    placed = sharding.shard_by_size(sizes, F.col("group"), F.col("size"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs, benchmark = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    return decontamination.leaked_items(docs, "doc_id", "text", benchmark, "item_id", "text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read(spark, folder, "pages"), "page_id", "url", URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of them is held out from training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = fold("doc_id", 4) == 2
    net = toxicity.train(docs, labels.filter(~held_out), "doc_id", "text", "toxic")
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), net).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_tree.extract_pages(read(spark, folder, "pages"), "page_id", "url", "html")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document; a tenth of them is held out from training."""
    held_out = fold("doc_id", 10) == 0
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = ngram_trie.score_texts(docs, "doc_id", "text", ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share four fifths of their word shingles, and the one of each that stays."""
    return minhash.near_duplicates(read(spark, folder, "documents"), "doc_id", "text")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common those overlaps are."""
    docs = read(spark, folder, "documents")
    return alignment.align_tokenizers(docs, "doc_id", "text", alignment.tokenizer_files())
