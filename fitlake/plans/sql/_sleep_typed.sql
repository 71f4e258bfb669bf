sleep_typed AS (
  SELECT Id, ts AS SleepDay, CAST(ts AS DATE) AS ActivityDate,
    CASE WHEN regexp_full_match(trim(TotalSleepRecords), '[+-]?[0-9]+') THEN TRY_CAST(trim(TotalSleepRecords) AS INTEGER) END AS TotalSleepRecords,
    CASE WHEN regexp_full_match(trim(TotalMinutesAsleep), '[+-]?[0-9]+') THEN TRY_CAST(trim(TotalMinutesAsleep) AS INTEGER) END AS TotalMinutesAsleep,
    CASE WHEN regexp_full_match(trim(TotalTimeInBed), '[+-]?[0-9]+') THEN TRY_CAST(trim(TotalTimeInBed) AS INTEGER) END AS TotalTimeInBed
  FROM (
    SELECT *, COALESCE(
      CASE WHEN regexp_full_match(SleepDay, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
           THEN try_strptime(SleepDay, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(SleepDay, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN try_strptime(SleepDay, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(SleepDay, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(SleepDay, '%Y-%m-%d %H:%M:%S') END) AS ts
    FROM sleep_day)
)
