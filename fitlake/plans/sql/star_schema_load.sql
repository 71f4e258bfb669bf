-- uses: star
SELECT 'fact_daily_activity' AS table_name, (SELECT COUNT(*) FROM fact_daily_activity) AS row_count
UNION ALL SELECT 'fact_sleep', (SELECT COUNT(*) FROM fact_sleep)
UNION ALL SELECT 'dim_user', (SELECT COUNT(*) FROM dim_user)
UNION ALL SELECT 'dim_date', (SELECT COUNT(*) FROM dim_date)
UNION ALL SELECT 'fact_wellness_kpi', (SELECT COUNT(*) FROM fact_wellness_kpi)
