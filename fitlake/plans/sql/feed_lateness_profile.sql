-- uses: feed_classified
WITH counted AS (
  SELECT CAST(CAST(timezone('UTC', kafka_timestamp) AS DATE) - ActivityDate AS INTEGER) AS lateness_days, COUNT(*) AS messages
  FROM feed_typed WHERE ActivityDate IS NOT NULL GROUP BY 1
)
SELECT lateness_days, messages, messages / SUM(messages) OVER () AS share FROM counted
