-- uses: sleep_totals, activity_typed
SELECT s.Id, s.ActivityDate, s.TotalSleepRecords, s.TotalMinutesAsleep, s.TotalTimeInBed,
  s.Id IN (SELECT Id FROM activity_typed) AS user_has_activity
FROM sleep_totals s
WHERE NOT EXISTS (SELECT 1 FROM activity_typed a WHERE a.Id = s.Id AND a.ActivityDate = s.ActivityDate)
