-- uses: activity_typed, sleep_totals, user_profile
mart AS (
  SELECT a.Id, a.ActivityDate, a.TotalSteps, a.Calories, a.VeryActiveMinutes, a.LightlyActiveMinutes,
    a.SedentaryMinutes,
    CAST(COALESCE(s.TotalMinutesAsleep, 0) AS BIGINT) AS TotalMinutesAsleep,
    CAST(COALESCE(s.TotalTimeInBed, 0) AS BIGINT) AS TotalTimeInBed,
    p.UserSegment,
    a.TotalSteps / 10000 * 40 + a.VeryActiveMinutes / 60 * 30 + COALESCE(s.TotalMinutesAsleep, 0) / 60 / 7 * 30 AS WellnessScore
  FROM activity_typed a
  LEFT JOIN sleep_totals s ON a.Id = s.Id AND a.ActivityDate = s.ActivityDate
  LEFT JOIN user_profile p ON a.Id = p.Id
)
