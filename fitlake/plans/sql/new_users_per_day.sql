-- uses: star
WITH c AS (SELECT first_seen_date, COUNT(*) AS new_users FROM dim_user GROUP BY first_seen_date)
SELECT first_seen_date, new_users, SUM(new_users) OVER (ORDER BY first_seen_date) AS cumulative_users FROM c
