-- uses: activity_typed
WITH long AS (
  UNPIVOT (SELECT * EXCLUDE (Id, ActivityDate) REPLACE (
      CAST(TotalSteps AS DOUBLE) AS TotalSteps, CAST(VeryActiveMinutes AS DOUBLE) AS VeryActiveMinutes,
      CAST(FairlyActiveMinutes AS DOUBLE) AS FairlyActiveMinutes, CAST(LightlyActiveMinutes AS DOUBLE) AS LightlyActiveMinutes,
      CAST(SedentaryMinutes AS DOUBLE) AS SedentaryMinutes) FROM activity_typed)
  ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, MAX(x) AS max
FROM long GROUP BY column_name
