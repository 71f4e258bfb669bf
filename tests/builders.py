"""Small input tables built in the tests. All ids, days and measures are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fitlake.schemas import ACTIVITY_FIELDS, FEED_ENVELOPE, SLEEP_FIELDS


def activity_record(id_, day, steps, calories="2000", sedentary="0", very="0", **extra) -> dict:
    record = {f: "0" for f in ACTIVITY_FIELDS}
    record.update(
        {"Id": id_, "ActivityDate": day, "TotalSteps": steps, "Calories": calories, "SedentaryMinutes": sedentary, "VeryActiveMinutes": very}
    )
    record.update(extra)
    return record


def feed_frame(spark, payloads: list, start: dt.datetime | None = None):
    """Envelope rows for payloads (dicts become JSON, text stays as it is), one second apart."""
    start = start or dt.datetime(2024, 3, 5, 12, 0, 0)
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append((None, value, "activity", 0, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, FEED_ENVELOPE)


def activity_frame(spark, records: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in ACTIVITY_FIELDS) for r in records], ", ".join(f"{f} string" for f in ACTIVITY_FIELDS))


def sleep_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in SLEEP_FIELDS))
