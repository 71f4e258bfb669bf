-- uses: clean
WITH monthly AS (
  SELECT Id, CAST(date_trunc('month', ActivityDate) AS DATE) AS month, AVG(TotalSteps) AS mean_steps,
    CASE WHEN AVG(TotalSteps) < 5000 THEN 'Sedentary' WHEN AVG(TotalSteps) < 10000 THEN 'Active'
         WHEN AVG(TotalSteps) >= 10000 THEN 'Power User' END AS segment
  FROM clean GROUP BY 1, 2
)
SELECT m.Id, m.month, p.segment AS previous_segment, m.segment, p.mean_steps AS previous_mean_steps, m.mean_steps
FROM monthly m JOIN monthly p ON m.Id = p.Id AND p.month = m.month - INTERVAL 1 MONTH
WHERE m.segment IS DISTINCT FROM p.segment
