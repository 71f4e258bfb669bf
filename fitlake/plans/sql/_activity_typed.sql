activity_typed AS (
  SELECT Id,
    CASE WHEN regexp_full_match(ActivityDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(ActivityDate, '%m/%d/%Y') AS DATE) END AS ActivityDate,
    CASE WHEN regexp_full_match(trim(TotalSteps), '[+-]?[0-9]+') THEN TRY_CAST(trim(TotalSteps) AS INTEGER) END AS TotalSteps,
    TRY_CAST(trim(TotalDistance) AS DOUBLE) AS TotalDistance,
    TRY_CAST(trim(TrackerDistance) AS DOUBLE) AS TrackerDistance,
    TRY_CAST(trim(LoggedActivitiesDistance) AS DOUBLE) AS LoggedActivitiesDistance,
    TRY_CAST(trim(VeryActiveDistance) AS DOUBLE) AS VeryActiveDistance,
    TRY_CAST(trim(ModeratelyActiveDistance) AS DOUBLE) AS ModeratelyActiveDistance,
    TRY_CAST(trim(LightActiveDistance) AS DOUBLE) AS LightActiveDistance,
    TRY_CAST(trim(SedentaryActiveDistance) AS DOUBLE) AS SedentaryActiveDistance,
    CASE WHEN regexp_full_match(trim(VeryActiveMinutes), '[+-]?[0-9]+') THEN TRY_CAST(trim(VeryActiveMinutes) AS INTEGER) END AS VeryActiveMinutes,
    CASE WHEN regexp_full_match(trim(FairlyActiveMinutes), '[+-]?[0-9]+') THEN TRY_CAST(trim(FairlyActiveMinutes) AS INTEGER) END AS FairlyActiveMinutes,
    CASE WHEN regexp_full_match(trim(LightlyActiveMinutes), '[+-]?[0-9]+') THEN TRY_CAST(trim(LightlyActiveMinutes) AS INTEGER) END AS LightlyActiveMinutes,
    CASE WHEN regexp_full_match(trim(SedentaryMinutes), '[+-]?[0-9]+') THEN TRY_CAST(trim(SedentaryMinutes) AS INTEGER) END AS SedentaryMinutes,
    TRY_CAST(trim(Calories) AS DOUBLE) AS Calories
  FROM daily_activity
)
