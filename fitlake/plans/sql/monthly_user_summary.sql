-- uses: star
SELECT v.user_id, v.year, v.month, COUNT(*) AS days, SUM(v.total_steps) AS total_steps, AVG(v.total_steps) AS mean_steps,
  AVG(k.wellness_score) AS mean_wellness_score, COUNT(*) FILTER (WHERE k.activity_level = 'Highly Active') AS highly_active_days
FROM star_view v LEFT JOIN fact_wellness_kpi k ON v.user_id = k.user_id AND v.date_key = k.date_key
GROUP BY v.user_id, v.year, v.month
