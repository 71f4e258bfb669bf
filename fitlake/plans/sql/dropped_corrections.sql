-- uses: clean
WITH joined AS (
  SELECT v.*, c.TotalSteps AS kept_steps,
    (v.TotalSteps, v.TotalDistance, v.TrackerDistance, v.LoggedActivitiesDistance, v.VeryActiveDistance,
     v.ModeratelyActiveDistance, v.LightActiveDistance, v.SedentaryActiveDistance, v.VeryActiveMinutes,
     v.FairlyActiveMinutes, v.LightlyActiveMinutes, v.SedentaryMinutes, v.Calories)
    IS DISTINCT FROM
    (c.TotalSteps, c.TotalDistance, c.TrackerDistance, c.LoggedActivitiesDistance, c.VeryActiveDistance,
     c.ModeratelyActiveDistance, c.LightActiveDistance, c.SedentaryActiveDistance, c.VeryActiveMinutes,
     c.FairlyActiveMinutes, c.LightlyActiveMinutes, c.SedentaryMinutes, c.Calories) AS differs
  FROM valid_rows v JOIN clean c ON v.Id = c.Id AND v.ActivityDate = c.ActivityDate
),
versions AS (
  SELECT Id, ActivityDate, COUNT(*) AS versions FROM (
    SELECT DISTINCT Id, ActivityDate, TotalSteps, TotalDistance, TrackerDistance, LoggedActivitiesDistance,
      VeryActiveDistance, ModeratelyActiveDistance, LightActiveDistance, SedentaryActiveDistance, VeryActiveMinutes,
      FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories FROM valid_rows)
  GROUP BY Id, ActivityDate
)
SELECT j.Id, j.ActivityDate, ANY_VALUE(kept_steps) AS kept_steps,
  arg_max(TotalSteps, (produced IS NOT NULL, produced, kafka_timestamp)) AS latest_steps,
  ANY_VALUE(n.versions) AS versions, COUNT(*) FILTER (WHERE differs) AS discarded
FROM joined j JOIN versions n ON j.Id = n.Id AND j.ActivityDate = n.ActivityDate
GROUP BY j.Id, j.ActivityDate
HAVING COUNT(*) FILTER (WHERE differs) > 0
