-- uses: feed_classified
SELECT date_trunc('hour', kafka_timestamp) AS window_start, count(*) AS messages,
  count(*) FILTER (reason IS NOT NULL) AS rejected, count(*) FILTER (reason = 'bad_json') AS bad_json,
  count(*) FILTER (reason IS NOT NULL) / count(*) AS reject_share, CAST(sum(payload_bytes) AS BIGINT) AS payload_bytes
FROM feed_classified GROUP BY 1
