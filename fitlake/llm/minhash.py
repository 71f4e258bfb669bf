"""Near-duplicate texts by MinHash with sequential Bayesian verification.

A text's set holds its distinct word shingles; texts link if their sets' Jaccard similarity is at least
SIMILARITY. Texts that agree on all hashes of some band are candidates. Their signatures are compared
batch by batch, and a pair goes as soon as its posterior probability of being similar enough is below
MISS. The sets of the survivors are compared in full.

Equal sets are one node, so thousands of copies cost as much as one. Within a band's bucket, every
node is first compared with the one that has the most company, usually the text that the others were
made from. Only nodes that this leaves in different groups are then compared with each other, in
blocks of bounded size within a task, which hand on one link for each two groups that they join.
So the rows made are never more than a few for each node and band, however large a family of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import saved
from fitlake.llm.components import components

SHINGLE = 4  # words
SIMILARITY = 0.8
BANDS, ROWS = 32, 6  # two texts at SIMILARITY share no band in 6 of 100,000 cases
BATCH = 32  # hashes of the signature compared at a time
MISS = 1e-5  # probability at which a pair is given up
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000  # nodes and shingles of a bucket that are compared in one task

_pick = np.random.default_rng(7)
FACTORS = _pick.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
PLACES = _pick.integers(0, 2**63, max(SHINGLE, ROWS), dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: list[str | None], shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles, as 64-bit hashes; none without words.

    Words are separated by ASCII white space, A-Z count as a-z; a text of fewer words than a
    shingle is one shingle.
    """
    known: dict[bytes, int] = {}
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(words) < shingle:
            yield np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
            continue
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        count = len(words) - shingle + 1
        yield np.unique(_mixed(sum(hashes[i : i + count] * PLACES[i] for i in range(shingle))))
        if len(known) > 1_000_000:
            known.clear()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for part in np.array_split(shingles, -(-len(shingles) // 2048)) if len(shingles) else ():
        np.minimum(least, (part[None, :] * FACTORS[:, None]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band; equal bands at the same place have equal keys."""
    rows = _mixed(least).reshape(BANDS, ROWS)
    return _mixed((rows * PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(compared: int, similarity: float = SIMILARITY, miss: float = MISS) -> int:
    """Matches among the hashes compared from which a pair stays.

    With m matches of n and any similarity equally likely before, the similarity is at least s with the
    probability that n + 1 draws with chance s give at most m hits.
    """
    n, reached = compared + 1, 0.0
    for hits in range(n + 1):
        reached += comb(n, hits) * similarity**hits * (1 - similarity) ** (n - hits)
        if reached >= miss:
            return hits
    return n


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of signatures (rows) survive all batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for end in range(BATCH, a.shape[1] + 1, BATCH):
        matches = matches + (a[alive, end - BATCH : end] == b[alive, end - BATCH : end]).sum(axis=1)
        stays = matches >= least_matches(end)
        alive, matches = alive[stays], matches[stays]
    found = np.zeros(len(a), dtype=bool)
    found[alive] = True
    return found


def similar(one: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets reach SIMILARITY with one set, in whole numbers."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    every = np.concatenate(sets)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    shared = np.add.reduceat((one[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= round(100 * SIMILARITY) * (sizes + len(one) - shared)


def links_between_groups(bucket: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all groups of a bucket's nodes between which there is a similar pair.

    Columns: key, node, root (the node's group so far), signature, bands and members. A pair is compared
    in the first bucket that it shares.
    """
    nodes, bands = bucket["node"].to_numpy(), np.array(bucket["bands"].tolist())
    roots, group = np.unique(bucket["root"].to_numpy(), return_inverse=True)
    signatures = np.frombuffer(b"".join(bucket["signature"]), dtype=np.uint8).reshape(len(bucket), -1)
    sets = [np.frombuffer(m, dtype=np.uint64) for m in bucket["members"]]
    here = int(np.flatnonzero(bands[0] == bucket["key"].iloc[0])[0])
    found = []
    for i in np.flatnonzero(group != np.bincount(group).argmax()):  # of two groups, one isn't the largest
        others = np.flatnonzero(group != group[i])
        others = others[~(bands[others, :here] == bands[i, :here]).any(axis=1)]
        others = others[may_be_similar(signatures[others], np.broadcast_to(signatures[i], (len(others), signatures.shape[1])))]
        if not len(others):
            continue
        for j in others[similar(sets[i], [sets[j] for j in others])]:
            if group[i] != group[j]:
                found.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _signed(docs: DataFrame) -> DataFrame:
    """Each row's id with its set's size and digest, one byte of each hash's least value, and the band keys."""

    @F.pandas_udf("n_shingles bigint, digest binary, signature binary, bands array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for shingles in shingle_sets(texts.tolist()):
                least = signature(shingles)
                digest = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                rows.append((len(shingles), digest, _mixed(least).astype(np.uint8).tobytes(), band_keys(least)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bands"])

    return docs.select("id", sign("text").alias("signed")).select("id", "signed.*")


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, members: the whole set of each node (columns node, least, digest)."""

    @F.pandas_udf("members binary, digest binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [s.tobytes() for s in shingle_sets(texts.tolist())]
            yield pd.DataFrame({"members": sets, "digest": [xxhash.xxh3_128_digest(s) for s in sets]})

    found = nodes.join(docs, nodes["least"] == docs["id"]).select("node", nodes["digest"], whole("text").alias("set"))
    return found.where("set.digest = digest").dropDuplicates(["node"]).select("node", "set.members")


def _verified(pairs: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (columns a, b) whose sets are similar enough."""

    @F.pandas_udf("boolean")
    def by_signature(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(side), dtype=np.uint8).reshape(len(side), -1) for side in (a, b)]
        return pd.Series(may_be_similar(*rows))

    @F.pandas_udf("boolean")
    def by_set(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), [np.frombuffer(y, np.uint64)])[0] for x, y in zip(a, b)])

    def beside(rows: DataFrame, values: DataFrame, name: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(values.select(F.col("node").alias(side), F.col(name).alias(f"{name}_{side}")), side)
        return rows

    close = beside(pairs, signatures, "signature").where(by_signature("signature_a", "signature_b")).select("a", "b")
    return beside(saved(close), sets, "members").where(by_set("members_a", "members_b")).select("a", "b")


def _links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that connect all similar nodes."""
    placed = nodes.select("node", F.explode("bands").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = saved(placed.join(shared, "key"))
    company = entries.groupBy("node").agg(F.sum("n").alias("company"))
    placed_together = saved(nodes.join(company, "node"))  # the others link with nothing
    sets = saved(_sets(docs, placed_together))
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]

    met = entries.join(placed_together.select("node", "company"), "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("most"))
    first = entries.join(met, "key").select("node", F.col("most.node").alias("other")).where("node != other").select(*pair).distinct()
    links = saved(_verified(first, placed_together, sets))

    # Buckets whose nodes are still in different groups, the large ones in blocks: each two blocks meet once.
    # Only their nodes get their signatures and sets beside them.
    grouped = entries.join(components(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    sized = grouped.join(placed_together.select("node", "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    apart = sized.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), blocks).where("low != high")
    undecided = grouped.join(apart.select("key", "blocks"), "key")
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    dealt = (
        undecided.join(placed_together.select("node", "signature", "bands").join(sets, "node"), "node")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "node", "root", "signature", "bands", "members", F.least("own", other).alias("one"), F.greatest("own", other).alias("two"))
        .groupBy("key", "one", "two")
    )
    return saved(links.union(dealt.applyInPandas(links_between_groups, "a bigint, b bigint")))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row's id with n_shingles, component_id and kept.

    component_id is the smallest id that links reach, the row's own included; a row is kept if that is
    its own. Null and empty texts have no shingles and link with nothing. Repeated rows share their
    group. Rows without an id link with nothing and have neither group nor decision.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(_signed(texts))
    sets = rows.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    )
    nodes = saved(sets.withColumn("node", F.monotonically_increasing_id()))
    rooted = nodes.join(components(_links(texts, nodes)), "node", "left").select(
        "digest", "least", F.coalesce("root", "node").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(smallest, "root").select("digest", "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
