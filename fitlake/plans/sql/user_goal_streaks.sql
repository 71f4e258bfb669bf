-- uses: clean
WITH goal AS (
  SELECT Id, ActivityDate, ActivityDate - CAST(row_number() OVER (PARTITION BY Id ORDER BY ActivityDate) AS INTEGER) AS island
  FROM clean WHERE TotalSteps >= 10000
),
runs AS (
  SELECT Id, island, COUNT(*) AS length, MAX(ActivityDate) AS run_end FROM goal GROUP BY Id, island
),
per_user AS (
  SELECT Id, SUM(length) AS goal_days, COUNT(*) AS streaks, MAX(length) AS longest_streak,
    arg_max(length, run_end) AS latest_streak, MAX(run_end) AS latest_streak_end
  FROM runs GROUP BY Id
)
SELECT u.Id, CAST(COALESCE(p.goal_days, 0) AS BIGINT) AS goal_days, COALESCE(p.streaks, 0) AS streaks,
  COALESCE(p.longest_streak, 0) AS longest_streak, COALESCE(p.latest_streak, 0) AS latest_streak, p.latest_streak_end
FROM (SELECT DISTINCT Id FROM clean) u LEFT JOIN per_user p ON u.Id = p.Id
