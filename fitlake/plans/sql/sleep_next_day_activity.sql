-- uses: clean, sleep_totals
WITH pairs AS (
  SELECT s.Id, s.TotalMinutesAsleep, c.TotalSteps
  FROM sleep_totals s JOIN clean c ON s.Id = c.Id AND c.ActivityDate = s.ActivityDate + INTERVAL 1 DAY
)
SELECT Id, COUNT(*) AS nights,
  regr_sxy(TotalSteps, TotalMinutesAsleep) / NULLIF(sqrt(regr_sxx(TotalSteps, TotalMinutesAsleep) * regr_syy(TotalSteps, TotalMinutesAsleep)), 0) AS correlation,
  AVG(TotalMinutesAsleep) AS mean_minutes_asleep, AVG(TotalSteps) AS mean_next_day_steps
FROM pairs GROUP BY Id
