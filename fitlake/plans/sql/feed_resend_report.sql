-- uses: feed_classified
WITH versions AS (
  SELECT Id, ActivityDate, COUNT(*) AS versions FROM (
    SELECT DISTINCT Id, ActivityDate, TotalSteps, TotalDistance, TrackerDistance, LoggedActivitiesDistance,
      VeryActiveDistance, ModeratelyActiveDistance, LightActiveDistance, SedentaryActiveDistance, VeryActiveMinutes,
      FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories FROM valid_rows)
  GROUP BY Id, ActivityDate
)
SELECT v.Id, v.ActivityDate, COUNT(*) AS messages, ANY_VALUE(n.versions) AS versions,
  arg_min(ingestion_timestamp, (produced, ingestion_timestamp)) FILTER (WHERE produced IS NOT NULL) AS first_ingestion,
  arg_max(ingestion_timestamp, (produced, ingestion_timestamp)) FILTER (WHERE produced IS NOT NULL) AS last_ingestion,
  MIN(kafka_timestamp) AS first_broker, MAX(kafka_timestamp) AS last_broker
FROM valid_rows v JOIN versions n ON v.Id = n.Id AND v.ActivityDate = n.ActivityDate
GROUP BY v.Id, v.ActivityDate
