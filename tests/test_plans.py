"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from fitlake.plans import reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sleep_efficiency_reads_only_sleep_columns(spark, lake_small):
    plan = _plan(reporting.sleep_efficiency(spark, lake_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<Id:string,SleepDay:string,TotalMinutesAsleep:string,TotalTimeInBed:string>"]
