-- uses: activity_typed
WITH v AS (SELECT CAST(TotalSteps AS DOUBLE) AS x FROM activity_typed WHERE TotalSteps IS NOT NULL),
s AS (SELECT COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS lo, MAX(x) AS hi FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199 AS gx FROM range(200), s),
k AS (SELECT point, gx, SUM(exp(-pow((gx - x) / h, 2) / 2)) AS ksum FROM g, v, s WHERE n >= 2 AND h > 0 GROUP BY point, gx)
SELECT point, gx AS x, ksum / (n * h * sqrt(2 * pi())) AS density,
  ksum / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS scaled_density
FROM k, s
