-- uses: star
SELECT user_id, COUNT(*) FILTER (WHERE NOT is_weekend) AS weekday_days,
  AVG(total_steps) FILTER (WHERE NOT is_weekend) AS weekday_mean_steps,
  COUNT(*) FILTER (WHERE is_weekend) AS weekend_days,
  AVG(total_steps) FILTER (WHERE is_weekend) AS weekend_mean_steps
FROM star_view GROUP BY user_id
