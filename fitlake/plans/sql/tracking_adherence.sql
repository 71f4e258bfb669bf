-- uses: clean
WITH days AS (
  SELECT Id, ActivityDate, NOT (TotalSteps = 0 AND SedentaryMinutes IS NOT DISTINCT FROM 1440) AS worn FROM clean
),
users AS (
  SELECT Id, MIN(ActivityDate) AS first_day, MAX(ActivityDate) AS last_day, COUNT(*) FILTER (worn) AS worn_days,
    COUNT(*) FILTER (NOT worn) AS unworn_days
  FROM days GROUP BY Id
),
calendar AS (
  SELECT Id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM users
),
idle AS (
  SELECT c.Id, c.day, c.day - CAST(row_number() OVER (PARTITION BY c.Id ORDER BY c.day) AS INTEGER) AS island
  FROM calendar c LEFT JOIN days d ON d.Id = c.Id AND d.ActivityDate = c.day AND d.worn
  WHERE d.Id IS NULL
),
breaks AS (
  SELECT Id, MAX(length) AS longest FROM (SELECT Id, island, COUNT(*) AS length FROM idle GROUP BY Id, island) GROUP BY Id
)
SELECT u.Id, first_day, last_day, worn_days, unworn_days,
  last_day - first_day + 1 - worn_days - unworn_days AS missing_days, worn_days / (last_day - first_day + 1) AS worn_share,
  COALESCE(b.longest, 0) AS longest_break, (SELECT MAX(last_day) FROM users) - last_day AS silent_days
FROM users u LEFT JOIN breaks b ON b.Id = u.Id
