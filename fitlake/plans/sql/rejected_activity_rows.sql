-- uses: feed_classified
SELECT "partition", "offset", kafka_timestamp, reason, Id, ActivityDateText AS ActivityDate, payload
FROM feed_classified WHERE reason IS NOT NULL
