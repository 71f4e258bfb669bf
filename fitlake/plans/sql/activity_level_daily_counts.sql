-- uses: star
WITH c AS (
  SELECT d.full_date, k.activity_level, COUNT(*) AS users
  FROM fact_wellness_kpi k LEFT JOIN dim_date d ON k.date_key = d.date_key
  GROUP BY d.full_date, k.activity_level
)
SELECT full_date, activity_level, users, users / SUM(users) OVER (PARTITION BY full_date) AS share FROM c
