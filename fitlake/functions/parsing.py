"""Parsing of the text fields that devices and exports send.

Everything is a built-in expression, so parsing stays inside whole-stage code generation.
Bad text never stops a job: it gives null, and validation decides what to do with the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from fitlake.schemas import MEASURE_TYPES

# Day format of the activity export and the feed: month/day/year, one- or two-digit
# month and day, four-digit year.
ACTIVITY_DATE_FORMAT = "M/d/yyyy"

# Accepted forms of a sleep stamp, tried in this order: 12-hour clock, date only, ISO.
SLEEP_TIMESTAMP_FORMATS = ["M/d/yyyy h:mm:ss a", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss"]

# Producer clock text: ISO-8601 without zone, with an optional fraction of a second.
INGESTION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def parse_activity_date(text: Column) -> Column:
    """The date of an `M/d/yyyy` text; null for any other form or an impossible day."""
    return F.when(text.rlike(r"\A\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(text, ACTIVITY_DATE_FORMAT))


def typed_measures(prefix: str = "") -> dict[str, Column]:
    """The 13 measures cast from text: ints for steps and minutes, doubles otherwise.

    `try_cast` gives null for text that is not a number of the type, so `12.5` and `1e3`
    are not ints, while `NaN` and `Infinity` are doubles. Forms of program code (`1.5d`,
    `0x1p3`) are not numbers.
    """
    return {name: typed_measure(F.col(prefix + name), dtype) for name, dtype in MEASURE_TYPES}


def typed_measure(text: Column, dtype: DataType) -> Column:
    """One measure of an activity record cast from text; see `typed_measures`."""
    number = text.try_cast(dtype)
    return F.when(~text.rlike(r"[xX]|[0-9.][dDfF]\s*\z"), number) if dtype == DoubleType() else number


def _parse_wall_clock_utc(text: Column, fmt: str) -> Column:
    # An explicit zero offset makes the result independent of the session time zone.
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " xx"))


def parse_sleep_timestamp(text: Column) -> Column:
    """A sleep stamp read as a UTC wall-clock time, by the first format that fits it."""
    return F.coalesce(*[_parse_wall_clock_utc(text, fmt) for fmt in SLEEP_TIMESTAMP_FORMATS])


def utc_date(ts: Column) -> Column:
    """The calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_ingestion_time(text: Column) -> Column:
    """The producer's clock text as a comparable time; null when it cannot be read."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(INGESTION_TIME_FORMAT + "XXX"))


def decoded_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# White space that may surround a JSON text, and a JSON number.
_JSON_SPACE = r"[ \t\n\r]"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# The member that `sealed_object` adds; its name is not one that a producer would use.
SEAL = "__end_of_object__"

# What the JSON parser accepts beyond the standard unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def sealed_object(text: Column) -> Column:
    """The text of a JSON object with members, with one more, SEAL, put before its last brace.

    A JSON parser stops at the end of the first value and ignores what follows. Text after the
    object therefore leaves the seal outside it: a parsed object without the member SEAL was
    not the whole text. Text that does not end in a brace is left as it is.
    """
    seal = f',"{SEAL}":"1"}}'
    without_brace = F.left(text, F.char_length(text) - 1)
    return F.when(text.endswith("}"), F.concat(without_brace, F.lit(seal))).otherwise(
        F.regexp_replace(text, rf"\}}{_JSON_SPACE}+\z", seal)
    )


def is_empty_object(text: Column) -> Column:
    """Whether a text is a JSON object without members."""
    return text.rlike(rf"\A{_JSON_SPACE}*\{{{_JSON_SPACE}*\}}{_JSON_SPACE}*\z")


def quoted_numbers(text: Column, members: list[str]) -> Column:
    """A JSON text in which the numbers of the named members are strings, so that their digits stay as sent.

    Read as a number, 7.10 would come back as 7.1 and 1E2 as 100.0.
    """
    names = "|".join(members)
    pattern = rf'("(?:{names})"{_JSON_SPACE}*:{_JSON_SPACE}*)({_JSON_NUMBER})(?={_JSON_SPACE}*[,}}])'
    has_numbers = text.rlike(rf'"{_JSON_SPACE}*:{_JSON_SPACE}*[-0-9]')  # most messages hold strings only
    return F.when(has_numbers, F.regexp_replace(text, pattern, r'$1"$2"')).otherwise(text)
