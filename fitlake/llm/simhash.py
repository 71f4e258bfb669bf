"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

A fingerprint bit is set if it is set in more than half of the text's shingle hashes. Two
fingerprints that differ in at most two bits agree on one of two halves but for at most one
bit. So each half is indexed under its 32 variants with one bit left open, and fingerprints
that share a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import saved
from fitlake.llm.components import components

SHINGLE = 3  # words
MAX_BITS = 2  # differing bits at which fingerprints link
HALF = 32  # bits of one segment
#: Variants shared by more fingerprints than this link them without comparing every pair.
CROWDED = 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without any word.

    Words are separated by ASCII white space, A-Z count as a-z; a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):  # a long text's bits need not lie in memory at once
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """id, fp for every row."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    column = F.pandas_udf(of_texts, "bigint")
    return docs.select(F.col(id_col).alias("id"), column(F.col(text_col)).alias("fp"))


def _variants(fps: DataFrame) -> DataFrame:
    """fp, key: 64 keys for each fingerprint, of a half with one bit cleared and that bit's place."""
    bit = F.col("bit")
    half = F.when(bit < HALF, F.col("fp").bitwiseAND((1 << HALF) - 1)).otherwise(F.shiftrightunsigned("fp", HALF))
    cleared = half.bitwiseAND(F.expr(f"~shiftleft(1L, cast(bit % {HALF} as int))"))
    return fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(2 * HALF - 1))).alias("bit")).select(
        "fp", (bit.cast("bigint") * (1 << HALF) + cleared).alias("key")
    )


def _crowded_links(fps: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded variants, in proportion to their number.

    All fingerprints that agree but for the same two places are within two bits of each other,
    so each of those groups is linked through its smallest member.
    """
    places = F.expr("flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j -> struct(i, j))))")
    open_bits = F.expr("shiftleft(1L, pair.i) | shiftleft(1L, pair.j)")
    spread = fps.select("fp", F.explode(places).alias("pair")).select(
        "fp", "pair", F.col("fp").bitwiseAND(F.bitwise_not(open_bits)).alias("rest")
    )
    least = spread.groupBy("pair", "rest").agg(F.min("fp").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return spread.join(least, ["pair", "rest"]).filter("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def links(fps: DataFrame) -> DataFrame:
    """a, b: pairs of distinct fingerprints (column fp) that connect all those within MAX_BITS bits."""
    buckets = _variants(fps).groupBy("key").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
    shared = saved(buckets.filter("n > 1"))
    near = F.bit_count(F.expr("a ^ b")) <= MAX_BITS
    couples = shared.filter("n = 2").select("a", "b").filter(near)
    members = saved(_variants(fps).join(shared.filter("n > 2").select("key", "n"), "key"))
    small = members.filter(F.col("n") <= CROWDED)
    several = (
        small.select("key", F.col("fp").alias("a"))
        .join(small.select("key", F.col("fp").alias("b")), "key")
        .filter("a < b").filter(near).select("a", "b")
    )
    crowded = members.filter(F.col("n") > CROWDED).select("fp").distinct()
    return couples.union(several).union(_crowded_links(crowded)).distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """The id of every row with fingerprint (16 hex digits) and component_id, the smallest id of its group.

    Groups are the components of links at up to MAX_BITS differing bits; equal fingerprints
    always link, those of null or empty texts (all zero) too. Equal fingerprints are one node, so
    thousands of copies cost as much as one. A group without any id has a null component_id.
    """
    rows = saved(fingerprints(docs, id_col, text_col, shingle))
    nodes = saved(rows.groupBy("fp").agg(F.min("id").alias("least")))
    roots = components(links(nodes.select("fp")))
    rooted = nodes.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.select("fp", "root").join(groups, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """The rows of `docs`, all columns as they are, that have the smallest id of their near-duplicate group.

    Repeated rows of the same id and text count as one. Rows without an id can't be told apart and stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle).select(F.col(id_col).alias("id"), "component_id")
    kept = saved(groups.filter("id = component_id").groupBy("id").agg(F.count("*").alias("rows")))
    found = docs.join(kept.select("id"), docs[id_col] == kept["id"], "left_semi")
    if kept.filter("rows > 1").limit(1).count():
        found = found.dropDuplicates([id_col, text_col])
    return found.unionByName(docs.filter(F.col(id_col).isNull()))
