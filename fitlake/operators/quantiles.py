"""Exact quantiles of several columns in one Spark plan, in bounded memory.

Equal values are counted first. Splitters from a quantile sketch cut each column into ranges of
about equal weight; the ranges' totals tell which range holds a wanted rank, and only those
ranges are ranked value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 512


def melted(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, x: every value present, as a double."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull())


def exact_quantiles(values: DataFrame, probabilities: list[float], ranges: int = RANGES) -> DataFrame:
    """column_name, quantiles: for each probability p the value at p * (n - 1), interpolated between neighbours.

    `values` has column_name and x without nulls; a column without values has no row.
    """
    name = "column_name"
    counted = values.groupBy(name, "x").agg(F.count(F.lit(1)).alias("n"))
    cuts = values.groupBy(name).agg(
        F.percentile_approx("x", [i / ranges for i in range(1, ranges)], 4 * ranges).alias("cuts")
    )
    ranged = counted.join(cuts, name).select(
        name, "x", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("x"))).alias("range")
    )
    in_order = Window.partitionBy(name).orderBy("range")
    totals = ranged.groupBy(name, "range").agg(F.sum("n").alias("rows")).select(
        name, "range", "rows", (F.sum("rows").over(in_order) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy(name)).alias("total"),
    )
    places = F.array(*[
        F.struct(F.lit(i).alias("nth"), (F.lit(float(p)) * (F.col("total") - 1)).alias("place"))
        for i, p in enumerate(probabilities)
    ])
    both = F.array(F.floor("place"), F.ceil("place"))
    wanted = (
        totals.select(name, "range", "rows", "before", F.inline(places))
        .select("*", F.posexplode(both).alias("upper", "rank"))
        .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("rows")))
    )
    held = ranged.join(wanted.select(name, "range", "before").distinct(), [name, "range"]).select(
        name, "range", "x", "n",
        (F.col("before") + F.sum("n").over(Window.partitionBy(name, "range").orderBy("x"))).alias("upto"),
    )
    found = held.join(wanted.select(name, "range", "nth", "place", "upper", "rank"), [name, "range"]).where(
        (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n"))
    )
    ends = found.groupBy(name, "nth", "place").agg(F.min_by("x", "upper").alias("low"), F.max_by("x", "upper").alias("high"))
    part = F.col("place") - F.floor("place")
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        F.col("low") + (F.col("high") - F.col("low")) * part
    )
    return ends.groupBy(name).agg(F.sort_array(F.collect_list(F.struct("nth", value.alias("value")))).alias("q")).select(
        name, F.col("q.value").alias("quantiles")
    )
