-- uses: star
SELECT * FROM (
  SELECT 'dim_user' AS table_name, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM dim_user GROUP BY 2
  UNION ALL SELECT 'dim_date', CAST(date_key AS VARCHAR), COUNT(*) FROM dim_date GROUP BY 2
  UNION ALL SELECT 'fact_daily_activity', activity_id, COUNT(*) FROM fact_daily_activity GROUP BY 2
  UNION ALL SELECT 'fact_sleep', sleep_id, COUNT(*) FROM fact_sleep GROUP BY 2
) WHERE rows > 1 OR key_value IS NULL
