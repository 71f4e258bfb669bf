"""Statistics on small hand-built columns, and their laws on a real lake."""

from __future__ import annotations

import math

import pytest
from fitlake.plans.inputs import activity_typed


@pytest.fixture()
def xyz(spark):
    return spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)], "x double, y double, z double")


def test_quantiles_of_few_ranges_matches_sorting(spark):
    import random

    from fitlake.operators.quantiles import exact_quantiles, melted

    rng = random.Random(8)
    values = [float(rng.choice([rng.random() * 1e6, rng.randint(0, 9)])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(melted(df, ["x"]), [0.0, 0.1, 0.5, 0.9, 1.0], ranges=8).first()["quantiles"]
    ordered = sorted(values)
    for p, value in zip([0.0, 0.1, 0.5, 0.9, 1.0], got):
        pos = p * (len(ordered) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        expected = ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)
        assert value == pytest.approx(expected, rel=1e-12)


def test_quantiles_of_values_a_few_ulps_apart(spark):
    from fitlake.operators.quantiles import exact_quantiles, melted

    base = 1.0
    values = [base + k * math.ulp(base) for k in range(5) for _ in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(melted(df, ["x"]), [0.5, 0.9], ranges=4).first()["quantiles"]
    ordered = sorted(values)
    assert got == [ordered[int(0.5 * (len(values) - 1))] + (ordered[100] - ordered[99]) * 0.5, ordered[179] + (ordered[180] - ordered[179]) * 0.1]
