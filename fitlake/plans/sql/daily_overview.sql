-- uses: clean
SELECT ActivityDate, COUNT(*) AS users, SUM(total_steps) AS total_steps, AVG(total_steps) AS mean_steps,
  AVG(wellness_score) AS mean_wellness_score, COUNT(*) FILTER (WHERE total_steps >= 10000) AS goal_users
FROM kpis GROUP BY ActivityDate
