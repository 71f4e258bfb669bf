"""Adherence, unusual days, expected calories, recovered messages and silences on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fitlake.operators import habits
from fitlake.operators.exports import type_activity
from fitlake.plans import feed as feed_jobs
from fitlake.schemas import FEED_TYPED
from tests.builders import activity_frame, activity_record, feed_frame, sleep_frame

FIRST = dt.date(2024, 1, 1)


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _days(spark, rows: list[tuple]):
    """(user, day number, steps, sedentary minutes)"""
    shaped = [(i, FIRST + dt.timedelta(days=d), s, m) for i, d, s, m in rows]
    return spark.createDataFrame(shaped, "Id string, ActivityDate date, TotalSteps int, SedentaryMinutes int")


def test_breaks_count_at_both_ends_and_over_gaps(spark):
    rows = [("start", 0, 0, 1440), ("start", 3, 5, 0), ("start", 4, 5, 0)]  # days 0 to 2
    rows += [("end", 0, 5, 0), ("end", 4, 0, 1440), ("end", 5, 0, 1440)]  # days 1 to 5
    rows += [("never", 2, 0, 1440), ("never", 9, 0, 1440), ("unknown", 1, 0, None)]
    found = {r.Id: r for r in habits.tracking_adherence(_days(spark, rows)).collect()}
    assert {i: r.longest_break for i, r in found.items()} == {"start": 3, "end": 5, "never": 8, "unknown": 0}
    assert {i: r.silent_days for i, r in found.items()} == {"start": 5, "end": 4, "never": 0, "unknown": 8}
    assert (found["never"].worn_days, found["never"].unworn_days, found["never"].missing_days) == (0, 2, 6)
    assert found["unknown"].worn_share == 1.0


def test_exactly_three_times_the_habit_is_usual(spark):
    habit = [("a", d, 900 + d % 2 * 200, 0) for d in range(8)]  # median 1000
    found = habits.unusual_days(_days(spark, [*habit, ("a", 20, 3000, 0), ("a", 34, 3001, 0)])).collect()
    assert found == []  # on day 34 only two of the habit's days are recent enough
    row = habits.unusual_days(_days(spark, [*habit, ("a", 20, 3001, 0)])).first()
    assert (row.baseline_days, row.median_steps, row.ratio) == (8, 1000.0, 3.001)


def test_expected_calories_recover_the_weights_and_sum_to_the_users_own(spark):
    random.seed(3)
    lines = []
    for user, resting in (("a", 1500), ("b", 1900)):
        for d in range(1, 20):
            steps, very = random.randrange(20000), random.randrange(90)
            lines.append(activity_record(user, f"1/{d}/2024", str(steps), str(resting + 0.05 * steps + 3 * very), very=str(very)))
    lines += [activity_record("a", "2/1/2024", "1000", "n/a", very="10"), activity_record("new", "2/1/2024", "1000", None)]
    found = habits.expected_calories(type_activity(activity_frame(spark, lines))).collect()
    assert len(found) == len(lines)
    for row in found:
        if row.Calories is not None:
            assert row.expected_calories == pytest.approx(row.Calories)
    missing = {r.Id: r.expected_calories for r in found if r.Calories is None}
    assert missing["a"] == pytest.approx(1500 + 50 + 30) and missing["new"] is None
    still = habits.expected_calories(type_activity(activity_frame(spark, [activity_record("a", "1/1/2024", "5", "7")] * 2)))
    assert [r.expected_calories for r in still.collect()] == [7.0, 7.0]


def test_recovered_messages_add_each_lacking_day_once(spark, scratch):
    named = activity_record("1", "3/1/2024", "10")
    lost = activity_record(None, "3/2/2024", "20", TotalDistance="7.0")
    shared, unknown = activity_record(None, "3/3/2024", "30"), activity_record(None, "3/4/2024", "40")
    feed_frame(spark, [named, {**named, "Id": None}, lost, lost, shared, unknown]).write.parquet(f"{scratch}/activity_feed.parquet")
    lines = [named, {**lost, "Id": "1", "TotalDistance": "7.00"}, {**lost, "Id": "1", "TotalDistance": "7.00"}]
    lines += [{**shared, "Id": "1"}, {**shared, "Id": "2"}]
    activity_frame(spark, lines).write.parquet(f"{scratch}/daily_activity.parquet")
    sleep_frame(spark, []).write.parquet(f"{scratch}/sleep_day.parquet")
    before = _bag(feed_jobs.write_clean_layer(spark, scratch, f"{scratch}/layers"))
    found = {r.offset: (r.candidates, r.Id, r.adds_day) for r in feed_jobs.recover_into_clean_layer(spark, scratch, f"{scratch}/layers").collect()}
    assert found == {1: (1, "1", False), 2: (1, "1", True), 3: (1, "1", True), 4: (2, None, False), 5: (0, None, False)}
    clean = lambda: _bag(spark.read.schema(FEED_TYPED).parquet(f"{scratch}/layers/clean"))
    after = clean()
    assert [(r[0], str(r[1]), r[2]) for r in (after - before).elements()] == [("1", "2024-03-02", 20)] and not before - after
    again = feed_jobs.recover_into_clean_layer(spark, scratch, f"{scratch}/layers")
    assert not again.where("adds_day").count() and clean() == after
