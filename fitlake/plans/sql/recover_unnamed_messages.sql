-- uses: clean, activity_typed
WITH owners AS (
  SELECT m."partition", m."offset", m.ActivityDate, COUNT(DISTINCT l.Id) AS candidates,
    CASE WHEN COUNT(DISTINCT l.Id) = 1 THEN MIN(l.Id) END AS Id
  FROM feed_classified m LEFT JOIN activity_typed l ON l.ActivityDate = m.ActivityDate
    AND l.TotalSteps IS NOT DISTINCT FROM m.TotalSteps
    AND l.TotalDistance IS NOT DISTINCT FROM m.TotalDistance
    AND l.TrackerDistance IS NOT DISTINCT FROM m.TrackerDistance
    AND l.LoggedActivitiesDistance IS NOT DISTINCT FROM m.LoggedActivitiesDistance
    AND l.VeryActiveDistance IS NOT DISTINCT FROM m.VeryActiveDistance
    AND l.ModeratelyActiveDistance IS NOT DISTINCT FROM m.ModeratelyActiveDistance
    AND l.LightActiveDistance IS NOT DISTINCT FROM m.LightActiveDistance
    AND l.SedentaryActiveDistance IS NOT DISTINCT FROM m.SedentaryActiveDistance
    AND l.VeryActiveMinutes IS NOT DISTINCT FROM m.VeryActiveMinutes
    AND l.FairlyActiveMinutes IS NOT DISTINCT FROM m.FairlyActiveMinutes
    AND l.LightlyActiveMinutes IS NOT DISTINCT FROM m.LightlyActiveMinutes
    AND l.SedentaryMinutes IS NOT DISTINCT FROM m.SedentaryMinutes
    AND l.Calories IS NOT DISTINCT FROM m.Calories
  WHERE m.reason = 'missing_id' AND m.ActivityDate IS NOT NULL AND m.TotalSteps >= 0 AND m.Calories >= 0 AND isfinite(m.Calories)
  GROUP BY ALL
)
SELECT o."partition", o."offset", o.ActivityDate, o.candidates, o.Id, o.Id IS NOT NULL AND c.Id IS NULL AS adds_day
FROM owners o LEFT JOIN clean c ON c.Id = o.Id AND c.ActivityDate = o.ActivityDate
