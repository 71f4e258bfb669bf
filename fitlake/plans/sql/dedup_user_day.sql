-- uses: clean
SELECT Id, ActivityDate, TotalSteps, TotalDistance, TrackerDistance, LoggedActivitiesDistance, VeryActiveDistance,
  ModeratelyActiveDistance, LightActiveDistance, SedentaryActiveDistance, VeryActiveMinutes, FairlyActiveMinutes,
  LightlyActiveMinutes, SedentaryMinutes, Calories, ingestion_timestamp, kafka_timestamp
FROM clean
