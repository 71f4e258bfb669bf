"""Behaviour clusters: each user at the nearest centre, ties together, few or odd users."""

from __future__ import annotations

import random

import numpy as np

from fitlake.operators.clusters import behaviour_clusters

CLEAN = "Id string, TotalSteps int, VeryActiveMinutes int, SedentaryMinutes int"


def _clusters(spark, rows):
    return {r.Id: r for r in behaviour_clusters(spark.createDataFrame(rows, CLEAN)).collect()}


def test_users_sit_at_the_nearest_centre(spark):
    pick = random.Random(1)
    rows = [(f"u{i}", int(pick.gauss(8000, 3000)), int(pick.expovariate(0.05)), int(pick.gauss(800, 150))) for i in range(400)]
    found = list(_clusters(spark, rows).values())
    means = np.array([[r.mean_steps, r.mean_very_active_minutes, r.mean_sedentary_minutes] for r in found])
    points = (means - means.mean(0)) / means.std(0, ddof=1)
    number = np.array([r.cluster for r in found])
    centres = np.array([points[number == c].mean(0) for c in range(3)])
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert (nearest != number).mean() <= 0.01
    steps = [means[number == c, 0].mean() for c in range(3)]
    assert steps == sorted(steps)


def test_few_and_odd_users(spark):
    found = _clusters(spark, [("a", 100, 1, 5), ("b", 100, 1, 5), ("c", 9000, 1, 5), ("d", None, 1, 5)])
    assert [found[i].cluster for i in "abcd"] == [0, 0, 1, None]
    assert [r.cluster for r in _clusters(spark, [("a", 1, None, 1)]).values()] == [None]
    assert [r.cluster for r in _clusters(spark, [("a", 1, 1, 1)] * 2).values()] == [0]
    assert _clusters(spark, []) == {}
