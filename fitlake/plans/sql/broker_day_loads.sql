-- uses: feed_classified
WITH messages AS (
  SELECT CAST(kafka_timestamp AS DATE) AS load_date, Id, ActivityDate, reason IS NULL AS valid FROM feed_classified
),
firsts AS (
  SELECT Id, ActivityDate, min(load_date) AS load_date FROM messages WHERE valid GROUP BY Id, ActivityDate
),
sent AS (
  SELECT load_date, count(*) AS messages, count(*) FILTER (NOT valid) AS rejected FROM messages GROUP BY load_date
),
added AS (
  SELECT load_date, count(*) AS new_user_days, count(DISTINCT ActivityDate) AS touched_days FROM firsts GROUP BY load_date
)
SELECT load_date, messages, rejected, COALESCE(new_user_days, 0) AS new_user_days,
  messages - rejected - COALESCE(new_user_days, 0) AS repeats, COALESCE(touched_days, 0) AS touched_days,
  CAST(sum(COALESCE(new_user_days, 0)) OVER (ORDER BY load_date) AS BIGINT) AS clean_rows
FROM sent LEFT JOIN added USING (load_date)
