"""Reports checked against brute-force Python on small hand-built rows (made-up users and days)."""

from __future__ import annotations

import datetime as dt
import math
import random

from fitlake.operators import reports


def _brute_streaks(days: dict[str, dict[dt.date, int]], goal: int = 10000):
    out = {}
    for user, by_day in days.items():
        hits = sorted(d for d, steps in by_day.items() if steps is not None and steps >= goal)
        runs = []
        for d in hits:
            if runs and (d - runs[-1][1]).days == 1:
                runs[-1] = (runs[-1][0] + 1, d)
            else:
                runs.append((1, d))
        out[user] = (
            len(hits),
            len(runs),
            max((r[0] for r in runs), default=0),
            runs[-1][0] if runs else 0,
            runs[-1][1] if runs else None,
        )
    return out


def test_goal_streaks_match_brute_force(spark):
    rng = random.Random(11)
    start = dt.date(2024, 1, 1)
    days = {}
    for u in range(12):
        chosen = sorted(rng.sample(range(60), rng.randint(1, 40)))
        days[f"u{u}"] = {start + dt.timedelta(days=i): rng.choice([0, 9999, 10000, 15000, None]) for i in chosen}
    rows = [(user, d, steps) for user, by_day in days.items() for d, steps in by_day.items()]
    clean = spark.createDataFrame(rows, "Id string, ActivityDate date, TotalSteps int")
    got = {r.Id: (r.goal_days, r.streaks, r.longest_streak, r.latest_streak, r.latest_streak_end) for r in reports.goal_streaks(clean).collect()}
    assert got == _brute_streaks(days)


def test_sleep_pairs_with_next_day(spark):
    sleep = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 400), ("a", dt.date(2024, 1, 2), 300), ("a", dt.date(2024, 1, 5), 200), ("b", dt.date(2024, 1, 1), 100)],
        "Id string, ActivityDate date, TotalMinutesAsleep bigint",
    )
    clean = spark.createDataFrame(
        [("a", dt.date(2024, 1, 2), 8000), ("a", dt.date(2024, 1, 3), 6000), ("a", dt.date(2024, 1, 5), 1), ("b", dt.date(2024, 1, 2), 5)],
        "Id string, ActivityDate date, TotalSteps int",
    )
    rows = {r.Id: r for r in reports.sleep_next_day_activity(sleep, clean).collect()}
    assert rows["a"].nights == 2 and math.isclose(rows["a"].correlation, 1.0)
    assert rows["a"].mean_minutes_asleep == 350 and rows["a"].mean_next_day_steps == 7000
    assert rows["b"].nights == 1 and rows["b"].correlation is None


def test_sleep_and_next_days_are_not_held_whole_by_a_task(spark):
    sleep = spark.createDataFrame([("a", dt.date(2024, 1, 1), 400)], "Id string, ActivityDate date, TotalMinutesAsleep bigint")
    clean = spark.createDataFrame([("a", dt.date(2024, 1, 2), 8000)], "Id string, ActivityDate date, TotalSteps int")
    found = reports.sleep_next_day_activity(sleep, clean)
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "ShuffledHashJoin" not in plan


def test_weekly_trend_and_segment_transitions(spark):
    rows = [
        ("a", dt.date(2024, 1, 1), 4000),  # Monday, week of 2024-01-01
        ("a", dt.date(2024, 1, 7), 6000),  # Sunday, same week
        ("a", dt.date(2024, 1, 8), 9000),  # next week
        ("a", dt.date(2024, 1, 22), 1000),  # a week later, after a gap
        ("a", dt.date(2024, 2, 5), 12000),
        ("b", dt.date(2024, 1, 3), 7000),
        ("b", dt.date(2024, 3, 3), 2000),
    ]
    clean = spark.createDataFrame(rows, "Id string, ActivityDate date, TotalSteps int")
    weeks = {(r.Id, r.week_start): r for r in reports.weekly_user_trend(clean).collect()}
    first = weeks[("a", dt.date(2024, 1, 1))]
    assert (first.days, first.mean_steps, first.previous_mean_steps) == (2, 5000.0, None)
    second = weeks[("a", dt.date(2024, 1, 8))]
    assert (second.previous_mean_steps, second.change) == (5000.0, 4000.0)
    assert weeks[("a", dt.date(2024, 1, 22))].previous_mean_steps is None
    moves = {(r.Id, r.month): (r.previous_segment, r.segment) for r in reports.segment_transitions(clean).collect()}
    # a: January mean 5000 (Active) to February 12000 (Power User); b has no consecutive months.
    assert moves == {("a", dt.date(2024, 2, 1)): ("Active", "Power User")}


def test_retention_cohorts(spark):
    rows = [
        ("a", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 1, 2), 1), ("a", dt.date(2024, 1, 15), 1),
        ("b", dt.date(2024, 1, 3), 1), ("b", dt.date(2024, 1, 10), 1),
        ("c", dt.date(2024, 1, 9), 1),
    ]
    clean = spark.createDataFrame(rows, "Id string, ActivityDate date, TotalSteps int")
    got = {(r.cohort_week, r.week_offset): (r.cohort_users, r.active_users, r.share) for r in reports.retention_cohorts(clean).collect()}
    week1, week2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert got == {
        (week1, 0): (2, 2, 1.0),
        (week1, 1): (2, 1, 0.5),
        (week1, 2): (2, 1, 0.5),
        (week2, 0): (1, 1, 1.0),
    }
