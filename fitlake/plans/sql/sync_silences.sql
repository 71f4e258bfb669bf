-- uses: feed_decoded
WITH messages AS (
  SELECT trim(Id) AS Id, kafka_timestamp AS silent_from,
    lead(kafka_timestamp) OVER (PARTITION BY trim(Id) ORDER BY kafka_timestamp) AS silent_until
  FROM feed_decoded WHERE Id IS NOT NULL
),
spans AS (
  SELECT *, (epoch_us(COALESCE(silent_until, (SELECT MAX(kafka_timestamp) FROM feed_decoded))) - epoch_us(silent_from)) / 3600000000 AS hours
  FROM messages
)
SELECT Id, silent_from, silent_until, hours FROM spans WHERE hours > 72
