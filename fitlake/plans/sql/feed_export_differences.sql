-- uses: clean, activity_typed
WITH lines AS (
  SELECT Id, ActivityDate, count(*) AS export_lines, max(TotalSteps) AS export_steps FROM activity_typed
  WHERE ActivityDate IS NOT NULL GROUP BY Id, ActivityDate
),
compared AS (
  SELECT COALESCE(c.Id, l.Id) AS Id, COALESCE(c.ActivityDate, l.ActivityDate) AS ActivityDate,
    c.Id IS NOT NULL AS in_feed, c.TotalSteps AS feed_steps, COALESCE(export_lines, 0) AS export_lines, export_steps,
    EXISTS (SELECT 1 FROM activity_typed a WHERE a.Id = c.Id AND a.ActivityDate = c.ActivityDate
      AND a.TotalSteps IS NOT DISTINCT FROM c.TotalSteps AND a.Calories IS NOT DISTINCT FROM c.Calories
      AND a.VeryActiveMinutes IS NOT DISTINCT FROM c.VeryActiveMinutes
      AND a.SedentaryMinutes IS NOT DISTINCT FROM c.SedentaryMinutes) AS agrees
  FROM clean c FULL JOIN lines l ON c.Id = l.Id AND c.ActivityDate = l.ActivityDate
)
SELECT Id, ActivityDate,
  CASE WHEN NOT in_feed THEN 'missing_in_feed' WHEN export_lines = 0 THEN 'missing_in_export' ELSE 'different' END AS status,
  feed_steps, export_lines, export_steps,
  EXISTS (SELECT 1 FROM activity_typed a JOIN valid_rows v ON a.Id = v.Id AND a.ActivityDate = v.ActivityDate
    WHERE a.Id = compared.Id AND a.ActivityDate = compared.ActivityDate
      AND a.TotalSteps IS NOT DISTINCT FROM v.TotalSteps AND a.Calories IS NOT DISTINCT FROM v.Calories
      AND a.VeryActiveMinutes IS NOT DISTINCT FROM v.VeryActiveMinutes
      AND a.SedentaryMinutes IS NOT DISTINCT FROM v.SedentaryMinutes) AS arrived
FROM compared WHERE NOT (in_feed AND agrees)
