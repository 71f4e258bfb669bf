-- uses: mart
SELECT Id, ActivityDate, TotalSteps,
  TotalSteps / 10000 * 50 + (1440 - SedentaryMinutes) / 480 * 50 AS stream_score,
  WellnessScore AS mart_score,
  TotalSteps / 10000 * 50 + TotalMinutesAsleep / 60 / 8 * 50 AS warehouse_score
FROM mart
