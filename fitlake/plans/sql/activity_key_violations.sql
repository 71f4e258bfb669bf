-- uses: activity_typed
WITH lines AS (
  SELECT d.*, CASE WHEN regexp_full_match(d.ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(d.ActivityDate, '%m/%d/%Y') AS DATE) END AS day
  FROM daily_activity d
)
SELECT Id, day AS ActivityDate, COUNT(*) AS rows,
  COUNT(DISTINCT (ActivityDate, TotalSteps, TotalDistance, TrackerDistance, LoggedActivitiesDistance,
    VeryActiveDistance, ModeratelyActiveDistance, LightActiveDistance, SedentaryActiveDistance,
    VeryActiveMinutes, FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories)) AS distinct_lines
FROM lines GROUP BY Id, day
HAVING COUNT(*) > 1 OR day IS NULL
