-- uses: star
WITH refs AS (
  SELECT 'fact_daily_activity' AS fact_table, 'user_id' AS key_column, user_id AS key_value,
         user_id IN (SELECT user_id FROM dim_user) AS ok FROM fact_daily_activity
  UNION ALL SELECT 'fact_daily_activity', 'date_key', CAST(date_key AS VARCHAR), date_key IN (SELECT date_key FROM dim_date) FROM fact_daily_activity
  UNION ALL SELECT 'fact_sleep', 'user_id', user_id, user_id IN (SELECT user_id FROM dim_user) FROM fact_sleep
  UNION ALL SELECT 'fact_sleep', 'date_key', CAST(date_key AS VARCHAR), date_key IN (SELECT date_key FROM dim_date) FROM fact_sleep
  UNION ALL SELECT 'fact_wellness_kpi', 'user_id', user_id, user_id IN (SELECT user_id FROM dim_user) FROM fact_wellness_kpi
  UNION ALL SELECT 'fact_wellness_kpi', 'date_key', CAST(date_key AS VARCHAR), date_key IN (SELECT date_key FROM dim_date) FROM fact_wellness_kpi
)
SELECT fact_table, key_column, key_value, COUNT(*) AS violations FROM refs
WHERE key_value IS NOT NULL AND NOT ok GROUP BY fact_table, key_column, key_value
