-- uses: activity_typed
WITH t AS (
  SELECT CAST(TotalSteps AS DOUBLE) AS TotalSteps, TotalDistance, CAST(VeryActiveMinutes AS DOUBLE) AS VeryActiveMinutes,
         CAST(SedentaryMinutes AS DOUBLE) AS SedentaryMinutes, Calories
  FROM activity_typed
),
names AS (SELECT unnest(['TotalSteps', 'TotalDistance', 'VeryActiveMinutes', 'SedentaryMinutes', 'Calories']) AS c),
pairs AS (
  SELECT a.c AS column_a, b.c AS column_b FROM names a CROSS JOIN names b
),
long AS (
  SELECT p.column_a, p.column_b,
    CASE p.column_a WHEN 'TotalSteps' THEN t.TotalSteps WHEN 'TotalDistance' THEN t.TotalDistance
      WHEN 'VeryActiveMinutes' THEN t.VeryActiveMinutes WHEN 'SedentaryMinutes' THEN t.SedentaryMinutes ELSE t.Calories END AS x,
    CASE p.column_b WHEN 'TotalSteps' THEN t.TotalSteps WHEN 'TotalDistance' THEN t.TotalDistance
      WHEN 'VeryActiveMinutes' THEN t.VeryActiveMinutes WHEN 'SedentaryMinutes' THEN t.SedentaryMinutes ELSE t.Calories END AS y
  FROM pairs p CROSS JOIN t
)
SELECT column_a, column_b,
  regr_sxy(y, x) / NULLIF(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS r
FROM long GROUP BY column_a, column_b
