feed_decoded AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp, payload, COALESCE(octet_length(value), 0) AS payload_bytes, json_ok,
    json_extract_string(obj, '$.Id') AS Id,
    json_extract_string(obj, '$.ActivityDate') AS ActivityDate,
    json_extract_string(obj, '$.TotalSteps') AS TotalSteps,
    json_extract_string(obj, '$.TotalDistance') AS TotalDistance,
    json_extract_string(obj, '$.TrackerDistance') AS TrackerDistance,
    json_extract_string(obj, '$.LoggedActivitiesDistance') AS LoggedActivitiesDistance,
    json_extract_string(obj, '$.VeryActiveDistance') AS VeryActiveDistance,
    json_extract_string(obj, '$.ModeratelyActiveDistance') AS ModeratelyActiveDistance,
    json_extract_string(obj, '$.LightActiveDistance') AS LightActiveDistance,
    json_extract_string(obj, '$.SedentaryActiveDistance') AS SedentaryActiveDistance,
    json_extract_string(obj, '$.VeryActiveMinutes') AS VeryActiveMinutes,
    json_extract_string(obj, '$.FairlyActiveMinutes') AS FairlyActiveMinutes,
    json_extract_string(obj, '$.LightlyActiveMinutes') AS LightlyActiveMinutes,
    json_extract_string(obj, '$.SedentaryMinutes') AS SedentaryMinutes,
    json_extract_string(obj, '$.Calories') AS Calories,
    json_extract_string(obj, '$.ingestion_timestamp') AS ingestion_timestamp
  FROM (
    SELECT *, CASE WHEN json_ok THEN payload END AS obj FROM (
      SELECT *, decode(value) AS payload,
        COALESCE(json_valid(decode(value)) AND json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false) AS json_ok
      FROM activity_feed))
)
