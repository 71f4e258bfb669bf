"""Even shards by sampled splitters: weighted key samples, quantile boundaries, range partitioning.

Rows are laid out in one global order (by a hash of their group, so that equal texts are
neighbours) and cut into shards of near-equal bytes. The order is never built in one place:

1. A sample, drawn with a probability in proportion to each row's size, gives splitters
   that cut the order into ranges of about equal bytes.
2. Ranges that came out overfull (one group may hold a third of all rows) are subdivided.
3. One small aggregate gives the bytes and rows before each range, so that each range can
   place its own rows on the global scale, independently of the others.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.common import saved

#: A group of equal keys stays in one shard if it holds no more than this share of a shard.
WHOLE_GROUP = 0.01
RANGES, RANGE_ROWS = 256, 1_000_000  # least number of ranges; mean rows of a range in larger tables
RANGE_SAMPLE = 64  # keys drawn for each range


def _draw(seed: int, *cols: str) -> Column:
    """A repeatable uniform number from 0 to 1 for each row."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / float(1 << 30)


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries between ranges of about equal bytes, from about RANGE_SAMPLE drawn keys for each."""
    drawn = rows.filter(_draw(1, "key", "tie") < F.col("size") * (RANGE_SAMPLE * ranges / total))
    cuts = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 10 * ranges).alias("cuts")).first()["cuts"]
    return sorted(set(found or []))


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending boundaries are at most `key`, found in two steps of about their root each."""
    width = isqrt(len(cuts)) + 1
    blocks = [F.array(*map(F.lit, cuts[at : at + width])) for at in range(0, len(cuts), width)]
    if not blocks:
        return F.lit(0)
    upto = lambda array: F.size(F.filter(array, lambda cut: cut <= key))
    block = upto(F.array(*map(F.lit, cuts[::width]))) - 1
    return F.when(block < 0, 0).otherwise(block * width + upto(F.get(F.array(*blocks), block)))


def shard_by_size(rows: DataFrame, group: Column, size: Column, shards: int = 16) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    Shards hold near-equal sums of `size`, apart by no more than about one row and
    WHOLE_GROUP of a shard. Rows of an equal `group` share a shard unless the group is larger
    than that. Null groups count as one group, null sizes as 1. An empty table gives no rows.
    Columns of the input named shard or slot are replaced. The whole row travels through two
    shuffles, so pass ids and sizes, not texts, and see `write_shards` for the texts.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = saved(
        rows.select(
            F.struct(*kept).alias("row"),
            F.xxhash64(group).alias("key"),
            F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("bigint").alias("size"),
        ).withColumn("tie", F.xxhash64("row"))
    )
    total, count = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = _splitters(keyed, max(total, 1), max(RANGES, count // RANGE_ROWS))
    ranged = keyed.withColumn("range", _range_of(F.col("key"), cuts))

    # A range that came out overfull is divided by group, a group that is overfull itself by row.
    # Both lists are short: each entry stands for more than four mean ranges of rows.
    mean = max(1, count // (len(cuts) + 1))
    overfull = lambda by: {
        r[by]: -(-r["count"] // mean) for r in ranged.groupBy(by).count().filter(F.col("count") > 4 * mean).collect()
    }
    hot, ways, group_ways = F.lit(0), F.lit(1), F.lit(1)
    for number, n in overfull("range").items():
        ways = F.when(F.col("range") == number, F.lit(n)).otherwise(ways)
    for nth, (key, n) in enumerate(overfull("key").items(), 1):
        hot = F.when(F.col("key") == key, F.lit(nth)).otherwise(hot)
        group_ways = F.when(F.col("key") == key, F.lit(n)).otherwise(group_ways)
    by_group, by_row = F.pmod(F.xxhash64("key", F.lit(2)), ways), F.pmod(F.xxhash64("tie", F.lit(2)), group_ways)
    cells = ranged.withColumn("hot", hot).withColumn("part", F.when(F.col("hot") > 0, by_row).otherwise(by_group))

    before = Window.orderBy("range", "hot", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cells.groupBy("range", "hot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            "range", "hot", "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    cell = Window.partitionBy("range", "hot", "part").orderBy("key", "tie")
    to_peers = Window.partitionBy("range", "hot", "part").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    placed = cells.select(
        "row", "range", "hot", "part", "size",
        F.row_number().over(cell).alias("nth"),
        F.sum("size").over(cell.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("size").over(to_peers).alias("group_end"),
        F.sum("size").over(Window.partitionBy("range", "hot", "part", "key")).alias("group_size"),
    ).join(offsets, ["range", "hot", "part"])
    whole = F.col("group_size") <= WHOLE_GROUP * total / shards
    middle = F.when(whole, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("upto") - F.col("size") / 2)
    share = (F.col("bytes_before") + middle) * (shards / max(total, 1))
    placed = placed.select(
        "row",
        F.least(F.floor(share), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth")).alias("nth"),
    )
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        "row.*", "shard", (F.col("nth") - F.col("first")).cast("bigint").alias("slot")
    )


def write_shards(rows: DataFrame, placement: DataFrame, id_col: str, path: str) -> None:
    """Write the full rows under one folder for each shard, by a placement of their ids."""
    slots = placement.select(F.col(id_col), "shard", "slot")
    rows.drop("shard", "slot").join(slots, id_col).write.partitionBy("shard").parquet(path)
