-- uses: clean
WITH days AS (
  SELECT Id, ActivityDate, TotalSteps FROM clean
  WHERE NOT (TotalSteps = 0 AND SedentaryMinutes IS NOT DISTINCT FROM 1440)
),
compared AS (
  SELECT d.Id, d.ActivityDate, d.TotalSteps AS total_steps, COUNT(*) AS baseline_days, median(b.TotalSteps) AS median_steps
  FROM days d JOIN days b ON b.Id = d.Id AND b.ActivityDate BETWEEN d.ActivityDate - 28 AND d.ActivityDate - 1
  GROUP BY ALL
)
SELECT *, total_steps / median_steps AS ratio
FROM compared
WHERE baseline_days >= 7 AND median_steps > 0 AND (total_steps > 3 * median_steps OR 3.0 * total_steps < median_steps)
