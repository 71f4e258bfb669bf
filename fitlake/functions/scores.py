"""The three wellness scores of the project, and the optional cap.

They differ on purpose: the streaming KPI layer scores steps against sedentary time, the
mart scores steps, very active minutes and sleep, and the warehouse scores half steps and
half sleep. All are uncapped by default and null when an input is null. Targets and
weights are parameters; the defaults are the project's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stream_wellness_score(
    steps: Column,
    sedentary_minutes: Column,
    step_goal: float = 10000,
    minutes_per_day: float = 1440,
    waking_target: float = 480,
) -> Column:
    """steps / 10000 * 50 + (1440 - sedentary) / 480 * 50."""
    return steps / F.lit(step_goal) * 50 + (F.lit(float(minutes_per_day)) - sedentary_minutes) / F.lit(waking_target) * 50


def mart_wellness_score(
    steps: Column,
    very_active_minutes: Column,
    minutes_asleep: Column,
    step_goal: float = 10000,
    active_goal: float = 60,
    sleep_goal_hours: float = 7,
) -> Column:
    """steps / 10000 * 40 + very_active / 60 * 30 + asleep / 60 / 7 * 30, asleep in minutes."""
    return (
        steps / F.lit(step_goal) * 40
        + very_active_minutes / F.lit(active_goal) * 30
        + minutes_asleep / F.lit(60) / F.lit(sleep_goal_hours) * 30
    )


def warehouse_wellness_score(
    steps: Column, minutes_asleep: Column, step_goal: float = 10000, sleep_goal_hours: float = 8
) -> Column:
    """Half steps, half sleep: steps / 10000 * 50 + asleep / 60 / 8 * 50."""
    return steps / F.lit(step_goal) * 50 + minutes_asleep / F.lit(60) / F.lit(sleep_goal_hours) * 50


def capped(score: Column, cap: float = 100) -> Column:
    """The smaller of the score and the cap; a null score stays null."""
    return F.when(score > F.lit(cap), F.lit(float(cap))).otherwise(score)
