"""The wellness mart on hand-written activity and sleep lines."""

from __future__ import annotations

import math

import pytest

from fitlake.operators import exports, mart, profiles
from fitlake.sources.exports import activity_export_csv, read_csv_by_name, sleep_export_csv
from tests.builders import activity_frame, activity_record, sleep_frame

SLEEP = [
    ("u1", "3/4/2024 12:00:00 AM", "1", "300", "320"),
    ("u1", "3/4/2024 12:00:00 AM", "1", "120", "140"),
    ("u2", "3/5/2024 12:00:00 AM", "1", "210", "230"),
    ("u2", "3/5/2024 12:00:00 AM", "1", "210", "230"),
    ("u3", "3/4/2024 1:30:00 PM", "1", "140", "150"),
    ("u9", "3/4/2024 12:00:00 AM", "1", "400", "420"),
]

ACTIVITY = [
    activity_record("u1", "3/4/2024", "10000", very="60"),
    activity_record("u2", "3/4/2024", "4000", very="0"),
    activity_record("u2", "3/5/2024", "6000", very="30"),
    activity_record("u3", "3/4/2024", "4999", very="0"),
    activity_record("u4", "3/4/2024", "25000", very="120"),
    activity_record("u5", "3/4/2024", None, very="0"),
]

# Id, ActivityDate, asleep, in bed, segment, score
EXPECTED = {
    ("u1", "3/4"): (420, 460, "Power User", 100.0),
    ("u2", "3/4"): (0, 0, "Active", 16.0),
    ("u2", "3/5"): (420, 460, "Active", 69.0),
    ("u3", "3/4"): (140, 150, "Sedentary", 29.996),
    ("u4", "3/4"): (0, 0, "Power User", 160.0),
    ("u5", "3/4"): (0, 0, None, None),
}


def _by_key(rows):
    return {(r.Id, f"{r.ActivityDate.month}/{r.ActivityDate.day}"): r for r in rows}


def _check(rows, expected):
    got = _by_key(rows)
    assert set(got) == set(expected)
    for key, (asleep, bed, segment, score) in expected.items():
        r = got[key]
        assert (r.TotalMinutesAsleep, r.TotalTimeInBed, r.UserSegment) == (asleep, bed, segment), key
        if score is None:
            assert r.WellnessScore is None
        else:
            assert r.WellnessScore == pytest.approx(score, abs=1e-6), key


def test_mart_with_sleep(spark):
    activity = exports.type_activity(activity_frame(spark, ACTIVITY))
    totals = exports.sleep_daily_totals(exports.type_sleep(sleep_frame(spark, SLEEP)))
    _check(mart.wellness_mart(activity, totals).collect(), EXPECTED)


def test_mart_without_sleep(spark):
    activity = exports.type_activity(activity_frame(spark, ACTIVITY))
    expected = {}
    for key, (_, _, segment, score) in EXPECTED.items():
        if score is not None and key in {("u1", "3/4"), ("u2", "3/5"), ("u3", "3/4")}:
            score = {("u1", "3/4"): 70.0, ("u2", "3/5"): 39.0, ("u3", "3/4"): 19.996}[key]
        expected[key] = (0, 0, segment, score)
    _check(mart.wellness_mart(activity, None).collect(), expected)


def test_capped_mart_keeps_nulls(spark):
    activity = exports.type_activity(activity_frame(spark, ACTIVITY))
    totals = exports.sleep_daily_totals(exports.type_sleep(sleep_frame(spark, SLEEP)))
    rows = _by_key(mart.wellness_mart(activity, totals, cap=100).collect())
    assert rows[("u4", "3/4")].WellnessScore == 100.0
    assert rows[("u2", "3/5")].WellnessScore == pytest.approx(69.0)
    assert rows[("u5", "3/4")].WellnessScore is None


def test_repeated_lines_and_null_dates_stay(spark):
    lines = ACTIVITY + [ACTIVITY[0], activity_record("u1", "2/30/2024", "100")]
    activity = exports.type_activity(activity_frame(spark, lines))
    totals = exports.sleep_daily_totals(exports.type_sleep(sleep_frame(spark, SLEEP)))
    rows = mart.wellness_mart(activity, totals).collect()
    assert len(rows) == len(lines)
    null_day = [r for r in rows if r.ActivityDate is None]
    assert len(null_day) == 1 and null_day[0].TotalMinutesAsleep == 0


def test_segments_boundaries(spark):
    lines = [
        activity_record("a", "3/4/2024", "5000"),
        activity_record("b", "3/4/2024", "10000"),
        activity_record("c", "3/4/2024", "4999"),
        activity_record("c", "3/5/2024", None),
        activity_record("d", "3/4/2024", None),
    ]
    seg = {r.Id: (r.days, r.UserSegment) for r in profiles.user_segments(exports.type_activity(activity_frame(spark, lines))).collect()}
    assert seg == {"a": (1, "Active"), "b": (1, "Power User"), "c": (1, "Sedentary"), "d": (0, None)}


def test_engagement_levels(spark):
    lines = [
        activity_record("a", "3/4/2024", "1", very="20", FairlyActiveMinutes="10"),
        activity_record("b", "3/4/2024", "1", very="29", FairlyActiveMinutes="0"),
        activity_record("c", "3/4/2024", "1", very="60", FairlyActiveMinutes="0"),
        activity_record("d", "3/4/2024", "1", very=None, FairlyActiveMinutes="0"),
    ]
    eng = {r.Id: (r.days, r.engagement) for r in profiles.engagement_segments(exports.type_activity(activity_frame(spark, lines))).collect()}
    assert eng == {"a": (1, "Medium"), "b": (1, "Low"), "c": (1, "High"), "d": (0, None)}


def test_sleep_stamp_forms(spark):
    rows = [
        ("u1", "3/4/2024 1:30:00 PM", "1", "1", "1"),
        ("u1", "3/4/2024", "1", "1", "1"),
        ("u1", "2024-03-04 00:00:00", "1", "1", "1"),
        ("u1", "n/a", "1", "1", "1"),
        ("u1", "3/4/2024 12:00:00 AM", "x", None, "2.5"),
    ]
    typed = exports.type_sleep(sleep_frame(spark, rows)).collect()
    assert [str(r.ActivityDate) for r in typed] == ["2024-03-04", "2024-03-04", "2024-03-04", "None", "2024-03-04"]
    assert typed[0].SleepDay.hour == 13
    assert (typed[4].TotalSleepRecords, typed[4].TotalMinutesAsleep, typed[4].TotalTimeInBed) == (None, None, None)
    totals = exports.sleep_daily_totals(exports.type_sleep(sleep_frame(spark, rows))).collect()
    assert [(r.TotalSleepRecords, r.TotalMinutesAsleep, r.TotalTimeInBed) for r in totals] == [(3, 3, 3)]


def test_csv_export_reads_by_header_name(spark, scratch):
    path = f"{scratch}/activity.csv"
    with open(path, "w") as f:
        f.write("Calories,Id,ActivityDate,TotalSteps,Unused\n2000,u1,3/4/2024,10,x\n")
    row = activity_export_csv(spark, path).collect()[0]
    assert (row.Id, row.ActivityDate, row.TotalSteps, row.Calories, row.VeryActiveMinutes) == ("u1", "3/4/2024", "10", "2000", None)


def test_typed_csv_reader_and_projection(spark, scratch):
    from fitlake.operators.mart import select_available
    from fitlake.schemas import ACTIVITY_TYPED
    from fitlake.sources.exports import read_csv_typed
    from fitlake.sources.lake import read_folder

    path = f"{scratch}/a.csv"
    with open(path, "w") as f:
        f.write("Id,TotalSteps,Calories\nu1,12.5,NaN\nu2,7,10\n")
    typed = read_csv_typed(spark, path, ACTIVITY_TYPED)
    assert [(r.Id, r.TotalSteps) for r in typed.orderBy("Id").collect()] == [("u1", None), ("u2", 7)]
    assert math.isnan(typed.orderBy("Id").first().Calories)
    assert read_csv_typed(spark, path).columns == ["Id", "TotalSteps", "Calories"]
    assert select_available(typed, ["Calories", "Nope", "Id"]).columns == ["Calories", "Id"]
    assert read_folder(spark, f"{scratch}/never-written", ACTIVITY_TYPED).count() == 0


def test_mart_from_csv_exports(spark, scratch):
    from fitlake.plans.exports import build_wellness_mart_from_csv

    # Made-up export lines, columns in a different order than the mart's.
    with open(f"{scratch}/activity.csv", "w") as f:
        f.write("VeryActiveMinutes,Id,ActivityDate,TotalSteps\n60,u1,3/4/2024,10000\n0,u2,3/4/2024,4000\n")
    with open(f"{scratch}/sleep.csv", "w") as f:
        f.write("Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed\nu1,3/4/2024 12:00:00 AM,1,420,460\n")
    rows = {r.Id: r for r in build_wellness_mart_from_csv(spark, f"{scratch}/activity.csv", f"{scratch}/out", f"{scratch}/sleep.csv").collect()}
    assert rows["u1"].WellnessScore == pytest.approx(100.0) and rows["u1"].TotalTimeInBed == 460
    assert rows["u2"].TotalMinutesAsleep == 0 and rows["u2"].UserSegment == "Sedentary"
    no_sleep = build_wellness_mart_from_csv(spark, f"{scratch}/activity.csv", f"{scratch}/out2", f"{scratch}/absent.csv")
    assert no_sleep.count() == 2
    with pytest.raises(FileNotFoundError):
        build_wellness_mart_from_csv(spark, f"{scratch}/absent.csv", f"{scratch}/out3")


def test_export_files_may_order_their_columns_differently(spark, scratch):
    for name, text in {"a": "Id,TotalSteps,Calories\n1,10,20\n", "b": "Calories,Id,TotalSteps\n30,2,12\n", "c": "Id,TotalSteps,Calories\n3,1,2\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    rows = read_csv_by_name(spark, scratch, ["Id", "TotalSteps", "Calories"]).collect()
    assert sorted(map(tuple, rows)) == [("1", "10", "20"), ("2", "12", "30"), ("3", "1", "2")]


def test_profile_of_empty_exports_has_every_column(spark):
    rows = exports.quality_profile({"daily_activity": activity_frame(spark, []), "sleep_day": sleep_frame(spark, [])}).collect()
    assert len(rows) == 20 and all(sum(tuple(r)[2:]) == 0 for r in rows)
