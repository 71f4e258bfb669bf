"""Typing of the daily exports, daily sleep totals, and the export's key check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

from fitlake.functions.parsing import parse_activity_date, parse_sleep_timestamp, typed_measure, typed_measures, utc_date
from fitlake.schemas import ACTIVITY_FIELDS, ACTIVITY_TYPED, MEASURE_TYPES, SLEEP_MEASURES

KEY = ["Id", "ActivityDate"]


def type_activity(raw: DataFrame) -> DataFrame:
    """Every export line with a parsed date and typed measures; nothing is dropped.

    A bad date is not fatal: the line stays with a null date.
    """
    measures = typed_measures()
    return raw.select(
        F.col("Id"),
        parse_activity_date(F.col("ActivityDate")).alias("ActivityDate"),
        *[measures[n].alias(n) for n in measures],
    ).select(*ACTIVITY_TYPED.fieldNames())


def type_sleep(raw: DataFrame) -> DataFrame:
    """Every sleep line with its stamp parsed (UTC wall clock) and the day it belongs to."""
    stamped = raw.select(
        "Id",
        parse_sleep_timestamp(F.col("SleepDay")).alias("SleepDay"),
        *[F.col(c).try_cast("int").alias(c) for c in SLEEP_MEASURES],
    )
    return stamped.select("Id", "SleepDay", utc_date(F.col("SleepDay")).alias("ActivityDate"), *SLEEP_MEASURES)


def sleep_daily_totals(typed_sleep: DataFrame) -> DataFrame:
    """Per (Id, ActivityDate): summed records, minutes asleep and time in bed.

    Lines without a user or a day are dropped; nulls are skipped and an all-null sum is 0;
    identical lines each count.
    """
    return (
        typed_sleep.where(F.col("Id").isNotNull() & F.col("ActivityDate").isNotNull())
        .groupBy(*KEY)
        .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in SLEEP_MEASURES])
    )


def activity_key_violations(raw: DataFrame) -> DataFrame:
    """Export keys (Id, ActivityDate) that repeat or have a null day.

    rows counts the key's lines and distinct_lines its distinct lines over all 15 texts.
    Two aggregation levels keep a key with many lines from landing whole in one task.
    """
    lines = raw.select(*ACTIVITY_FIELDS).withColumn("_day", parse_activity_date(F.col("ActivityDate")))
    per_line = lines.groupBy("Id", "_day", *[c for c in ACTIVITY_FIELDS if c != "Id"]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_line.groupBy("Id", "_day").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_key.where((F.col("rows") > 1) | F.col("_day").isNull()).select(
        "Id", F.col("_day").alias("ActivityDate"), "rows", "distinct_lines"
    )


PROFILE_COUNTS = ["rows", "nulls", "empty_texts", "unreadable", "readable", "not_finite", "negative", "distinct_values"]


def quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of the raw exports: missing, empty, unreadable, non-finite, negative and distinct values.

    `tables` has the text tables by name. Each line is spread into its (column, text) pairs once, and
    equal texts are counted before anything is read from them, so that all columns' exact distinct
    counts come from the same pass. A column of an empty table has zeros.
    """
    types = dict(MEASURE_TYPES) | {c: IntegerType() for c in SLEEP_MEASURES}

    def texts(name: str, raw: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in raw.columns])
        return raw.select(F.lit(name).alias("table_name"), F.inline(pairs))

    def number(dtype: DataType) -> Column:
        """The text as a number of the type, for columns of that type."""
        of_type = F.col("column_name").isin(*[c for c, t in types.items() if t == dtype])
        return F.when(of_type, typed_measure(F.col("text"), dtype).cast("double"))

    column = F.col("column_name")
    value = F.coalesce(number(IntegerType()), number(DoubleType()))
    readable = (
        F.when(column == "Id", F.lit(True))
        .when(column == "ActivityDate", parse_activity_date(F.col("text")).isNotNull())
        .when(column == "SleepDay", parse_sleep_timestamp(F.col("text")).isNotNull())
        .otherwise(value.isNotNull())
    )
    finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
    kind = F.when(F.col("text").isNull(), "nulls").when(F.col("text") == "", "empty_texts").when(readable, "readable").otherwise("unreadable")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    spread = reduce(DataFrame.unionByName, [texts(name, raw) for name, raw in tables.items()])
    counted = spread.groupBy("table_name", "column_name", "text").agg(F.count(F.lit(1)).alias("_n"))
    found = counted.withColumns({"_kind": kind, "_value": value, "_finite": finite}).groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("rows"),
        *[total(F.col("_kind") == k).alias(k) for k in ("nulls", "empty_texts", "unreadable", "readable")],
        total((F.col("_kind") == "readable") & ~F.col("_finite")).alias("not_finite"),
        total((F.col("_kind") == "readable") & F.col("_finite") & (F.col("_value") < 0)).alias("negative"),
        F.count("text").alias("distinct_values"),
    )
    names = [(name, c) for name, raw in tables.items() for c in raw.columns]
    every = spread.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").na.fill(0, PROFILE_COUNTS).select(*every.columns, *PROFILE_COUNTS)
