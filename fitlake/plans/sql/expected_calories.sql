-- uses: activity_typed
WITH complete AS (
  SELECT * FROM activity_typed
  WHERE TotalSteps >= 0 AND VeryActiveMinutes IS NOT NULL AND Calories >= 0 AND isfinite(Calories)
),
means AS (
  SELECT Id, AVG(TotalSteps) AS s, AVG(VeryActiveMinutes) AS v, AVG(Calories) AS c FROM complete GROUP BY Id
),
moved AS (
  SELECT l.TotalSteps - s AS s, l.VeryActiveMinutes - v AS v, l.Calories - c AS c FROM complete l JOIN means m ON m.Id = l.Id
),
sums AS (
  SELECT SUM(s * s) AS ss, SUM(s * v) AS sv, SUM(v * v) AS vv, SUM(s * c) AS sc, SUM(v * c) AS vc FROM moved
),
weights AS (
  SELECT (sc * vv - vc * sv) / (ss * vv - sv * sv) AS a, (vc * ss - sc * sv) / (ss * vv - sv * sv) AS b FROM sums
)
SELECT l.Id, l.ActivityDate, l.TotalSteps, l.VeryActiveMinutes, l.Calories,
  m.c + a * (l.TotalSteps - m.s) + b * (l.VeryActiveMinutes - m.v) AS expected_calories
FROM activity_typed l LEFT JOIN means m ON m.Id = l.Id, weights
