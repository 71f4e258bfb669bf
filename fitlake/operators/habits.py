"""How users wear and use their device: adherence, unusual days and expected calories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MINUTES = 1440  # sedentary minutes that the device records for a day it was not worn
BASELINE_DAYS, LEAST_BASELINE = 28, 7  # days before a day that it is compared with, and rows needed among them
UNUSUAL = 3  # times the usual steps, or their third


def worn() -> Column:
    """False for days without steps whose every minute is sedentary; unknown sedentary minutes count as worn."""
    return ~((F.col("TotalSteps") == 0) & F.col("SedentaryMinutes").eqNullSafe(DAY_MINUTES))


def tracking_adherence(clean: DataFrame) -> DataFrame:
    """Per user: worn, unworn and missing days from the first to the last day, the longest break, days silent since.

    A break is a run of unworn or missing days. It ends at the next worn day or at the user's last day.
    `clean` has one row per user and day and is read twice. The window holds a user's calendar days.
    """
    worn_day = F.when(worn(), F.col("ActivityDate"))
    days = Window.partitionBy("Id").orderBy("ActivityDate")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    # The day before the first one stands for a worn day, so that a break at the start counts whole.
    since = F.coalesce(F.last(worn_day, ignorenulls=True).over(before), F.date_sub(F.first("ActivityDate").over(days), 1))
    latest = clean.agg(F.max("ActivityDate")).scalar()
    gaps = clean.select("Id", "ActivityDate", worn_day.alias("_worn"), since.alias("_since"))
    # On an unworn day the break goes on up to that day; on a worn one it ended the day before.
    gap = F.datediff("ActivityDate", "_since") - F.when(F.col("_worn").isNotNull(), 1).otherwise(0)
    users = gaps.groupBy("Id").agg(
        F.min("ActivityDate").alias("first_day"),
        F.max("ActivityDate").alias("last_day"),
        F.count("_worn").alias("worn_days"),
        (F.count(F.lit(1)) - F.count("_worn")).alias("unworn_days"),
        F.max(gap).alias("longest_break"),
    )
    length = F.datediff("last_day", "first_day") + 1
    return users.select(
        "Id", "first_day", "last_day", "worn_days", "unworn_days",
        (length - F.col("worn_days") - F.col("unworn_days")).alias("missing_days"),
        (F.col("worn_days") / length).alias("worn_share"),
        "longest_break",
        F.datediff(latest, F.col("last_day")).alias("silent_days"),
    )


def unusual_days(clean: DataFrame) -> DataFrame:
    """Worn days with over three times, or under a third of, the median steps of the 28 days before.

    Only worn days count, and at least seven of them must lie in those 28. The window holds a user's
    calendar days.
    """
    number = F.datediff(F.col("ActivityDate"), F.lit("1970-01-01").cast("date"))
    baseline = Window.partitionBy("Id").orderBy(number).rangeBetween(-BASELINE_DAYS, -1)
    compared = clean.where(worn()).select(
        "Id", "ActivityDate", F.col("TotalSteps").alias("total_steps"),
        F.count(F.lit(1)).over(baseline).alias("baseline_days"),
        F.percentile("TotalSteps", F.lit(0.5)).over(baseline).alias("median_steps"),
    )
    steps, usual = F.col("total_steps").cast("double"), F.col("median_steps")
    unusual = (steps > UNUSUAL * usual) | (UNUSUAL * steps < usual)
    return compared.where((F.col("baseline_days") >= LEAST_BASELINE) & (usual > 0) & unusual).withColumn("ratio", steps / usual)


def expected_calories(activity: DataFrame) -> DataFrame:
    """Every activity line with the calories to expect from its steps, very active minutes and user.

    Least squares with one resting level for each user and common weights of steps and very active
    minutes, over the lines that have all three values. The weights follow from each user's moments
    around their own means, so one aggregate of the lines is enough. Null where steps, minutes or the
    user's level is unknown.
    """
    steps, active, burned = F.col("TotalSteps"), F.col("VeryActiveMinutes"), F.col("Calories")
    finite = ~F.isnan(burned) & (burned < float("inf"))
    complete = activity.where((steps >= 0) & active.isNotNull() & finite & (burned >= 0))
    pairs = {"ss": (steps, steps), "sv": (steps, active), "vv": (active, active), "sc": (steps, burned), "vc": (active, burned)}
    users = complete.groupBy("Id").agg(
        F.avg(steps).alias("_steps"), F.avg(active).alias("_active"), F.avg(burned).alias("_burned"),
        *[(F.covar_pop(x, y) * F.count(F.lit(1))).alias(name) for name, (x, y) in pairs.items()],
    )
    ss, sv, vv, sc, vc = (F.col(name) for name in pairs)
    spread = ss * vv - sv * sv
    # Steps and minutes that rise and fall together, or never change, leave one weight or none to find.
    solved = F.when(
        spread > 1e-12 * ss * vv, F.struct(((sc * vv - vc * sv) / spread).alias("step"), ((vc * ss - sc * sv) / spread).alias("minute"))
    ).when(ss > 0, F.struct((sc / ss).alias("step"), F.lit(0.0).alias("minute"))).otherwise(
        F.struct(F.lit(0.0).alias("step"), F.coalesce(F.try_divide(vc, vv), F.lit(0.0)).alias("minute"))
    )
    weights = users.agg(*[F.sum(name).alias(name) for name in pairs]).select(solved).scalar()
    moved = lambda s, v: weights["step"] * s + weights["minute"] * v
    levels = users.select("Id", (F.col("_burned") - moved(F.col("_steps"), F.col("_active"))).alias("_resting"))
    return activity.join(levels, "Id", "left").select(
        "Id", "ActivityDate", "TotalSteps", "VeryActiveMinutes", "Calories",
        (F.col("_resting") + moved(steps, active)).alias("expected_calories"),
    )
