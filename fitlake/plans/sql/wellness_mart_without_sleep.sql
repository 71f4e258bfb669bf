-- uses: activity_typed, user_profile
SELECT a.Id, a.ActivityDate, a.TotalSteps, a.Calories, a.VeryActiveMinutes, a.LightlyActiveMinutes,
  a.SedentaryMinutes, CAST(0 AS BIGINT) AS TotalMinutesAsleep, CAST(0 AS BIGINT) AS TotalTimeInBed,
  p.UserSegment, a.TotalSteps / 10000 * 40 + a.VeryActiveMinutes / 60 * 30 AS WellnessScore
FROM activity_typed a LEFT JOIN user_profile p ON a.Id = p.Id
