-- uses: star
SELECT day_of_week, day_name, COUNT(*) AS days, COUNT(DISTINCT user_id) AS users, AVG(total_steps) AS mean_steps,
  AVG(very_active_minutes) AS mean_very_active_minutes, AVG(sedentary_minutes) AS mean_sedentary_minutes
FROM star_view WHERE day_of_week IS NOT NULL GROUP BY day_of_week, day_name
