-- uses: activity_typed
user_profile AS (
  SELECT Id,
    COUNT(TotalSteps) AS step_days, AVG(TotalSteps) AS mean_steps,
    COUNT(VeryActiveMinutes + FairlyActiveMinutes) AS active_days,
    AVG(VeryActiveMinutes + FairlyActiveMinutes) AS mean_active_minutes,
    CASE WHEN AVG(TotalSteps) < 5000 THEN 'Sedentary' WHEN AVG(TotalSteps) < 10000 THEN 'Active'
         WHEN AVG(TotalSteps) >= 10000 THEN 'Power User' END AS UserSegment,
    CASE WHEN AVG(VeryActiveMinutes + FairlyActiveMinutes) < 30 THEN 'Low'
         WHEN AVG(VeryActiveMinutes + FairlyActiveMinutes) < 60 THEN 'Medium'
         WHEN AVG(VeryActiveMinutes + FairlyActiveMinutes) >= 60 THEN 'High' END AS engagement
  FROM activity_typed GROUP BY Id
)
