-- uses: activity_typed
WITH v AS (SELECT CAST(TotalSteps AS DOUBLE) AS x FROM activity_typed WHERE TotalSteps IS NOT NULL),
b AS (
  SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
         CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
  FROM v
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
counted AS (
  SELECT CAST(LEAST(FLOOR((x - lo) / ((hi - lo) / 30)), 29) AS INTEGER) AS bin, COUNT(*) AS n
  FROM v, b GROUP BY 1
)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 30) AS bin_start, lo + (bins.bin + 1) * ((hi - lo) / 30) AS bin_end,
  CAST(COALESCE(n, 0) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN counted ON bins.bin = counted.bin
WHERE b.lo IS NOT NULL
