"""Groups of users with similar behaviour, found in the data by k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.sources.files import stored

FEATURES = {
    "mean_steps": "TotalSteps",
    "mean_very_active_minutes": "VeryActiveMinutes",
    "mean_sedentary_minutes": "SedentaryMinutes",
}
ROUNDS = 100  # at most; the groups usually settle within 30
SETTLED = 0.001  # share of users that may still change groups in the last round


def _distance(centre: list[float]) -> Column:
    """Squared distance of the column `at` to a centre."""
    return sum((F.col("at")[i] - F.lit(c)) * (F.col("at")[i] - F.lit(c)) for i, c in enumerate(centre))


def _nearest(centres: list[list[float]]) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    return F.array_position(F.array(*map(_distance, centres)), F.least(*map(_distance, centres), F.lit(float("inf")))) - 1


def _first_centres(points: DataFrame, k: int) -> list[list[float]]:
    """Up to k distinct points far from each other: the farthest from the middle, then each the farthest from all before."""
    centres: list[list[float]] = []
    for _ in range(k):
        away = F.least(*map(_distance, centres), F.lit(float("inf"))) if centres else _distance([0.0] * len(FEATURES))
        far = points.agg(F.max(F.struct(away.alias("away"), "at")).alias("far")).first()["far"]
        if far is None or (centres and far["away"] == 0):
            break
        centres.append(far["at"])
    return centres


def _settle(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Move each centre to the average of its users until hardly any user changes groups.

    A round is one aggregation that returns a row for each centre.
    """
    before = centres
    for _ in range(ROUNDS):
        placed = points.select("at", "users", _nearest(centres).alias("centre"), _nearest(before).alias("old"))
        rows = placed.groupBy("centre").agg(
            F.sum("users").alias("users"),
            F.sum(F.when(F.col("centre") != F.col("old"), F.col("users")).otherwise(0)).alias("moved"),
            F.array(*[F.sum(F.col("at")[i] * F.col("users")) / F.sum("users") for i in range(len(FEATURES))]).alias("average"),
            F.max(F.struct(F.element_at(F.array(*map(_distance, centres)), F.col("centre").cast("int") + 1), "at")).alias("far"),
        ).collect()
        found = {r["centre"]: r["average"] for r in rows}
        empty = [i for i in range(len(centres)) if i not in found]
        if empty:  # begin again from the point that is worst served
            found[empty[0]] = max(rows, key=lambda r: r["far"][0])["far"]["at"]
        if not empty and centres is not before and sum(r["moved"] for r in rows) <= SETTLED * sum(r["users"] for r in rows):
            return centres
        before, centres = centres, [found.get(i, c) for i, c in enumerate(centres)]
    return centres


def behaviour_clusters(clean: DataFrame, k: int = 3) -> DataFrame:
    """Each user's mean steps, very active and sedentary minutes, and one of k groups of similar users.

    Means are standardised over the users who have all three; the others get a null cluster. Clusters
    are numbered by ascending mean steps. Users with equal means share one, and with fewer than k
    distinct users each is a cluster of its own.
    """
    names = list(FEATURES)
    users = stored(clean.groupBy("Id").agg(*[F.avg(column).alias(name) for name, column in FEATURES.items()]), "user-means")
    whole = users.na.drop(subset=names)
    spread = whole.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_samp)]).first()

    def standard(name: str) -> Column:
        centre, width = spread[f"avg_{name}"], spread[f"stddev_samp_{name}"]
        return (F.col(name) - F.lit(centre)) / F.lit(width) if width else F.when(F.col(name).isNotNull(), F.lit(0.0))

    at = F.array(*map(standard, names))
    points = stored(whole.groupBy(at.alias("at")).agg(F.count(F.lit(1)).alias("users"), F.sum("mean_steps").alias("steps")), "user-points")
    centres = _first_centres(points, k)
    if not centres:
        return users.withColumn("cluster", F.lit(None).cast("int"))
    centres = _settle(points, centres)
    steps = points.groupBy(_nearest(centres).alias("centre")).agg((F.sum("steps") / F.sum("users")).alias("steps")).collect()
    order = [r["centre"] for r in sorted(steps, key=lambda r: (r["steps"], r["centre"]))]
    number = F.array_position(F.array(*[F.lit(c).cast("bigint") for c in order]), F.col("centre")) - 1
    in_all = F.when(F.greatest(*[F.col(n).isNull() for n in names]), F.lit(None)).otherwise(at)
    return users.withColumn("at", in_all).withColumn("centre", F.when(F.col("at").isNotNull(), _nearest(centres))).select(
        "Id", *names, number.cast("int").alias("cluster")
    )
