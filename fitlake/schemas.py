"""Every schema of the project, declared once.

Names follow the source systems: PascalCase for the device exports and the layers built
from them, snake_case for KPI measures and the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 daily measures of an activity record, in export order, with their typed form.
MEASURE_TYPES: list[tuple[str, T.DataType]] = [
    ("TotalSteps", T.IntegerType()),
    ("TotalDistance", T.DoubleType()),
    ("TrackerDistance", T.DoubleType()),
    ("LoggedActivitiesDistance", T.DoubleType()),
    ("VeryActiveDistance", T.DoubleType()),
    ("ModeratelyActiveDistance", T.DoubleType()),
    ("LightActiveDistance", T.DoubleType()),
    ("SedentaryActiveDistance", T.DoubleType()),
    ("VeryActiveMinutes", T.IntegerType()),
    ("FairlyActiveMinutes", T.IntegerType()),
    ("LightlyActiveMinutes", T.IntegerType()),
    ("SedentaryMinutes", T.IntegerType()),
    ("Calories", T.DoubleType()),
]
MEASURES: list[str] = [name for name, _ in MEASURE_TYPES]

# The 15 columns of the daily activity export, and the 16 fields of a feed message.
ACTIVITY_FIELDS: list[str] = ["Id", "ActivityDate", *MEASURES]
FEED_FIELDS: list[str] = [*ACTIVITY_FIELDS, "ingestion_timestamp"]

# The columns of the daily sleep export that the jobs use.
SLEEP_FIELDS: list[str] = [
    "Id",
    "SleepDay",
    "TotalSleepRecords",
    "TotalMinutesAsleep",
    "TotalTimeInBed",
]
SLEEP_MEASURES: list[str] = SLEEP_FIELDS[2:]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A message as a broker source hands it over (and as an envelope folder stores it).
FEED_ENVELOPE = _struct(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("timestamp", T.TimestampType()),
        ("timestampType", T.IntegerType()),
    ]
)

# The JSON payload of a feed message: 16 text fields.
FEED_PAYLOAD = _struct([(n, T.StringType()) for n in FEED_FIELDS])

# Export tables as they arrive: every value is text.
ACTIVITY_TEXT = _struct([(n, T.StringType()) for n in ACTIVITY_FIELDS])
SLEEP_TEXT = _struct([(n, T.StringType()) for n in SLEEP_FIELDS])

# Raw layer: the 16 decoded texts plus the broker time.
BRONZE = _struct([*[(n, T.StringType()) for n in FEED_FIELDS], ("kafka_timestamp", T.TimestampType())])

# Typed activity record (the export after typing).
ACTIVITY_TYPED = _struct([("Id", T.StringType()), ("ActivityDate", T.DateType()), *MEASURE_TYPES])

# Typed feed rows: valid rows and the batch clean layer.
FEED_TYPED = _struct(
    [
        *[(f.name, f.dataType) for f in ACTIVITY_TYPED.fields],
        ("ingestion_timestamp", T.StringType()),
        ("kafka_timestamp", T.TimestampType()),
    ]
)

# Streaming clean layer: typed rows plus the processing time.
SILVER = _struct([*[(f.name, f.dataType) for f in FEED_TYPED.fields], ("processing_timestamp", T.TimestampType())])

# Daily KPI layer.
GOLD = _struct(
    [
        ("Id", T.StringType()),
        ("ActivityDate", T.DateType()),
        ("total_steps", T.LongType()),
        ("total_calories", T.DoubleType()),
        ("very_active_minutes", T.LongType()),
        ("sedentary_minutes", T.LongType()),
        ("wellness_score", T.DoubleType()),
    ]
)

# Counts of the feed per hour of broker time.
FEED_HEALTH = _struct(
    [
        ("window_start", T.TimestampType()),
        ("messages", T.LongType()),
        ("rejected", T.LongType()),
        ("bad_json", T.LongType()),
        ("reject_share", T.DoubleType()),
        ("payload_bytes", T.LongType()),
    ]
)

# Stretches without a message of a user; no end while they last.
SILENCES = _struct(
    [("Id", T.StringType()), ("silent_from", T.TimestampType()), ("silent_until", T.TimestampType()), ("hours", T.DoubleType())]
)

# Quarantine of messages that fail validation.
REJECTS = _struct(
    [
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("kafka_timestamp", T.TimestampType()),
        ("reason", T.StringType()),
        ("Id", T.StringType()),
        ("ActivityDate", T.StringType()),
        ("payload", T.StringType()),
    ]
)

# The reporting mart.
MART = _struct(
    [
        ("Id", T.StringType()),
        ("ActivityDate", T.DateType()),
        ("TotalSteps", T.IntegerType()),
        ("Calories", T.DoubleType()),
        ("VeryActiveMinutes", T.IntegerType()),
        ("LightlyActiveMinutes", T.IntegerType()),
        ("SedentaryMinutes", T.IntegerType()),
        ("TotalMinutesAsleep", T.LongType()),
        ("TotalTimeInBed", T.LongType()),
        ("UserSegment", T.StringType()),
        ("WellnessScore", T.DoubleType()),
    ]
)
MART_COLUMNS: list[str] = [f.name for f in MART.fields]

# Star schema: snake_case names of the 13 measures, in export order.
STAR_MEASURES: list[tuple[str, str]] = [
    ("TotalSteps", "total_steps"),
    ("TotalDistance", "total_distance"),
    ("TrackerDistance", "tracker_distance"),
    ("LoggedActivitiesDistance", "logged_activities_distance"),
    ("VeryActiveDistance", "very_active_distance"),
    ("ModeratelyActiveDistance", "moderately_active_distance"),
    ("LightActiveDistance", "light_active_distance"),
    ("SedentaryActiveDistance", "sedentary_active_distance"),
    ("VeryActiveMinutes", "very_active_minutes"),
    ("FairlyActiveMinutes", "fairly_active_minutes"),
    ("LightlyActiveMinutes", "lightly_active_minutes"),
    ("SedentaryMinutes", "sedentary_minutes"),
    ("Calories", "calories"),
]

# Column DDL of the five star tables, without key constraints (the session catalog rejects
# them on Parquet tables; the keys are checked by the violation queries instead).
STAR_DDL: dict[str, str] = {
    "dim_user": "user_id STRING, first_seen_date DATE",
    "dim_date": (
        "date_key INT, full_date DATE, day_name STRING, day_of_week INT, month_name STRING, "
        "month INT, year INT, is_weekend BOOLEAN"
    ),
    "fact_daily_activity": (
        "activity_id STRING, user_id STRING, date_key INT, total_steps INT, total_distance DOUBLE, "
        "tracker_distance DOUBLE, logged_activities_distance DOUBLE, very_active_distance DOUBLE, "
        "moderately_active_distance DOUBLE, light_active_distance DOUBLE, "
        "sedentary_active_distance DOUBLE, very_active_minutes INT, fairly_active_minutes INT, "
        "lightly_active_minutes INT, sedentary_minutes INT, calories DOUBLE"
    ),
    "fact_sleep": (
        "sleep_id STRING, user_id STRING, date_key INT, total_sleep_records INT, "
        "total_minutes_asleep INT, total_time_in_bed INT"
    ),
    "fact_wellness_kpi": "user_id STRING, date_key INT, wellness_score DOUBLE, activity_level STRING",
}
