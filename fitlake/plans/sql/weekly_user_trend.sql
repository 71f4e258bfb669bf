-- uses: clean
WITH weekly AS (
  SELECT Id, CAST(date_trunc('week', ActivityDate) AS DATE) AS week_start, COUNT(*) AS days, AVG(TotalSteps) AS mean_steps
  FROM clean GROUP BY 1, 2
)
SELECT w.Id, w.week_start, w.days, w.mean_steps, p.mean_steps AS previous_mean_steps, w.mean_steps - p.mean_steps AS change
FROM weekly w LEFT JOIN weekly p ON w.Id = p.Id AND p.week_start = w.week_start - INTERVAL 7 DAY
