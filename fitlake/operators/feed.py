"""Decoding, typing and validation of feed messages.

One pass decodes each message's bytes as UTF-8, parses the JSON object into the 16 known
text fields (a JSON number gives its literal text, other members are ignored), types the
measures and names the first failed check. Valid rows and the quarantine are two filters
over the same expression tree, so every message lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitlake.functions.parsing import (
    SEAL,
    STRICT_JSON,
    decoded_text,
    is_empty_object,
    parse_activity_date,
    quoted_numbers,
    sealed_object,
    typed_measures,
)
from fitlake.schemas import BRONZE, FEED_FIELDS, FEED_PAYLOAD, FEED_TYPED, REJECTS

_CORRUPT = "_corrupt_payload"
_PARSE_SCHEMA = T.StructType([*FEED_PAYLOAD.fields, *[T.StructField(n, T.StringType(), True) for n in (SEAL, _CORRUPT)]])

# Validation checks, in the order they are tried; the first that fails names the rejection.
REJECT_REASONS = ["bad_json", "missing_id", "bad_date", "bad_steps", "bad_calories"]


def decode_messages(feed: DataFrame, *others: str) -> DataFrame:
    """Envelope rows → partition, offset, kafka_timestamp, payload, json_ok, the 16 texts and other columns to keep.

    A payload that is not one valid JSON object (cut off, empty, an array, a scalar, single
    quotes, a bare NaN, text after the object, or no value at all) has json_ok false and null in
    all 16 fields. A number keeps its own digits: 7.10 stays "7.10".
    """
    with_text = feed.select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        decoded_text(F.col("value")).alias("payload"),
        *others,
    )
    sealed = quoted_numbers(sealed_object(F.col("payload")), FEED_FIELDS)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **STRICT_JSON}
    no_members = F.from_json(F.lit("{}"), _PARSE_SCHEMA)

    def if_valid(record: Column) -> Column:
        whole = record[_CORRUPT].isNull() & record[SEAL].isNotNull()
        return F.when(whole, record).when(is_empty_object(F.col("payload")), no_members)

    # The parse runs in a generator of one element: filters on the parsed fields cannot be
    # pushed below a generator, so the JSON is parsed once per message, not once for the
    # validity filter and again for the projection.
    records = F.transform(F.array(F.from_json(sealed, _PARSE_SCHEMA, options)), if_valid)
    return with_text.select("*", F.explode(records).alias("_json")).select(
        "partition",
        "offset",
        "kafka_timestamp",
        "payload",
        F.col("_json").isNotNull().alias("json_ok"),
        *[F.col(f"_json.`{n}`").alias(n) for n in FEED_FIELDS],
        *others,
    )


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """The raw layer: the 16 decoded texts and the broker time, one row per message."""
    return decoded.select(*BRONZE.fieldNames())


def typed_rows(texts: DataFrame) -> DataFrame:
    """Type the 16 texts: a parsed date and the 13 measures; Id stays exact text."""
    measures = typed_measures()
    extra = [c for c in texts.columns if c not in FEED_FIELDS]
    return texts.select(
        "Id",
        parse_activity_date(F.col("ActivityDate")).alias("ActivityDate"),
        *[measures[n].alias(n) for n in measures],
        "ingestion_timestamp",
        *extra,
    )


def rejection_reason(json_ok: Column | None = None) -> Column:
    """The first failed check of a typed row, or null for a valid row.

    Valid means: the payload is a JSON object (when `json_ok` is given), Id and
    ActivityDate present, TotalSteps >= 0, and Calories finite and >= 0. A null fails its
    check; zero passes.
    """
    steps, cal = F.col("TotalSteps"), F.col("Calories")
    checks = [
        (F.col("Id").isNull(), "missing_id"),
        (F.col("ActivityDate").isNull(), "bad_date"),
        (steps.isNull() | (steps < 0), "bad_steps"),
        (cal.isNull() | F.isnan(cal) | (F.abs(cal) == F.lit(float("inf"))) | (cal < 0), "bad_calories"),
    ]
    if json_ok is not None:
        checks.insert(0, (~json_ok, "bad_json"))
    (first, first_reason), rest = checks[0], checks[1:]
    chain = F.when(first, F.lit(first_reason))
    for failed, reason in rest:
        chain = chain.when(failed, F.lit(reason))
    return chain


def classify_messages(feed: DataFrame, *others: str) -> DataFrame:
    """Decoded, typed messages with `reason` (null when valid); the date text stays as ActivityDateText."""
    decoded = decode_messages(feed, *others).withColumn("ActivityDateText", F.col("ActivityDate"))
    return typed_rows(decoded).withColumn("reason", rejection_reason(F.col("json_ok")))


def valid_rows(feed: DataFrame, *others: str) -> DataFrame:
    """Typed messages that pass validation, one row per message, repeats included.

    `others` may name partition and offset, to keep them too.
    """
    return classify_messages(feed).where(F.col("reason").isNull()).select(*FEED_TYPED.fieldNames(), *others)


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Quarantine: messages that fail validation, with the first failed check and payload."""
    classified = classify_messages(feed).where(F.col("reason").isNotNull())
    return classified.select(
        "partition",
        "offset",
        "kafka_timestamp",
        "reason",
        "Id",
        F.col("ActivityDateText").alias("ActivityDate"),
        "payload",
    ).select(*REJECTS.fieldNames())


def valid_from_bronze(bronze: DataFrame) -> DataFrame:
    """Typed, valid rows of the raw layer (used by the streaming clean layer)."""
    typed = typed_rows(bronze)
    return typed.where(rejection_reason().isNull()).select(*FEED_TYPED.fieldNames())
