-- uses: clean, sleep_totals
WITH seg AS (
  SELECT Id, CASE WHEN AVG(TotalSteps) < 5000 THEN 'Sedentary' WHEN AVG(TotalSteps) < 10000 THEN 'Active'
                  WHEN AVG(TotalSteps) >= 10000 THEN 'Power User' END AS UserSegment
  FROM clean GROUP BY Id
)
SELECT c.Id, c.ActivityDate, c.TotalSteps, c.Calories, c.VeryActiveMinutes, c.LightlyActiveMinutes,
  c.SedentaryMinutes,
  CAST(COALESCE(s.TotalMinutesAsleep, 0) AS BIGINT) AS TotalMinutesAsleep,
  CAST(COALESCE(s.TotalTimeInBed, 0) AS BIGINT) AS TotalTimeInBed,
  g.UserSegment,
  c.TotalSteps / 10000 * 40 + c.VeryActiveMinutes / 60 * 30 + COALESCE(s.TotalMinutesAsleep, 0) / 60 / 7 * 30 AS WellnessScore
FROM clean c
LEFT JOIN sleep_totals s ON c.Id = s.Id AND c.ActivityDate = s.ActivityDate
LEFT JOIN seg g ON c.Id = g.Id
