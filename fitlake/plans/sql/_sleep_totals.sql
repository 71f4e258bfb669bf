-- uses: sleep_typed
sleep_totals AS (
  SELECT Id, ActivityDate,
    CAST(COALESCE(SUM(TotalSleepRecords), 0) AS BIGINT) AS TotalSleepRecords,
    CAST(COALESCE(SUM(TotalMinutesAsleep), 0) AS BIGINT) AS TotalMinutesAsleep,
    CAST(COALESCE(SUM(TotalTimeInBed), 0) AS BIGINT) AS TotalTimeInBed
  FROM sleep_typed WHERE Id IS NOT NULL AND ActivityDate IS NOT NULL
  GROUP BY Id, ActivityDate
)
