"""Labels for users and days. Thresholds are parameters; the defaults are the project's.

Each chain ends with an explicit last condition rather than `otherwise`, so a null input
gives a null label instead of the top one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step thresholds shared by the user segment and the daily activity level.
LOW_STEPS = 5000
HIGH_STEPS = 10000

# Thresholds on mean daily very plus fairly active minutes.
LOW_ACTIVE_MINUTES = 30
HIGH_ACTIVE_MINUTES = 60


def _three_way(value: Column, low: float, high: float, labels: tuple[str, str, str]) -> Column:
    return (
        F.when(value < F.lit(low), F.lit(labels[0]))
        .when(value < F.lit(high), F.lit(labels[1]))
        .when(value >= F.lit(high), F.lit(labels[2]))
    )


def step_segment(mean_steps: Column, low: float = LOW_STEPS, high: float = HIGH_STEPS) -> Column:
    """A user's segment from mean daily steps: Sedentary, Active or Power User."""
    return _three_way(mean_steps, low, high, ("Sedentary", "Active", "Power User"))


def activity_level(steps: Column, low: float = LOW_STEPS, high: float = HIGH_STEPS) -> Column:
    """A day's level from its steps: Sedentary, Active or Highly Active."""
    return _three_way(steps, low, high, ("Sedentary", "Active", "Highly Active"))


def engagement_level(
    mean_active_minutes: Column, low: float = LOW_ACTIVE_MINUTES, high: float = HIGH_ACTIVE_MINUTES
) -> Column:
    """A user's engagement from mean daily active minutes: Low, Medium or High."""
    return _three_way(mean_active_minutes, low, high, ("Low", "Medium", "High"))
