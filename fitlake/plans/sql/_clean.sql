-- uses: feed_classified
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Id, ActivityDate
      ORDER BY produced IS NULL, produced, kafka_timestamp, ingestion_timestamp NULLS FIRST,
        TotalSteps NULLS FIRST, TotalDistance NULLS FIRST, TrackerDistance NULLS FIRST,
        LoggedActivitiesDistance NULLS FIRST, VeryActiveDistance NULLS FIRST,
        ModeratelyActiveDistance NULLS FIRST, LightActiveDistance NULLS FIRST,
        SedentaryActiveDistance NULLS FIRST, VeryActiveMinutes NULLS FIRST,
        FairlyActiveMinutes NULLS FIRST, LightlyActiveMinutes NULLS FIRST,
        SedentaryMinutes NULLS FIRST, Calories NULLS FIRST) AS rn
    FROM valid_rows)
  WHERE rn = 1
),
kpis AS (
  SELECT Id, ActivityDate,
    CAST(TotalSteps AS BIGINT) AS total_steps, Calories AS total_calories,
    CAST(VeryActiveMinutes AS BIGINT) AS very_active_minutes,
    CAST(SedentaryMinutes AS BIGINT) AS sedentary_minutes,
    TotalSteps / 10000 * 50 + (1440 - SedentaryMinutes) / 480 * 50 AS wellness_score
  FROM clean
)
