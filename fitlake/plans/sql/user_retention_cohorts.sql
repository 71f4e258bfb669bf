-- uses: clean
WITH user_weeks AS (
  SELECT DISTINCT Id, CAST(date_trunc('week', ActivityDate) AS DATE) AS week FROM clean
),
cohorts AS (SELECT Id, MIN(week) AS cohort_week FROM user_weeks GROUP BY Id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort_week),
active AS (
  SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_users
  FROM user_weeks w JOIN cohorts c ON w.Id = c.Id GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, s.cohort_users, a.active_users, a.active_users / s.cohort_users AS share
FROM active a JOIN sizes s ON a.cohort_week = s.cohort_week
