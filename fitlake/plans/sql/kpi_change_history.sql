-- uses: feed_classified
WITH compared AS (
  SELECT *, struct_pack(a := TotalSteps, b := Calories, c := VeryActiveMinutes, d := SedentaryMinutes) AS now,
    lag(struct_pack(a := TotalSteps, b := Calories, c := VeryActiveMinutes, d := SedentaryMinutes)) OVER messages AS before,
    row_number() OVER messages AS nth
  FROM valid_rows
  WINDOW messages AS (PARTITION BY Id, ActivityDate ORDER BY kafka_timestamp, "partition", "offset")
)
SELECT Id, ActivityDate, row_number() OVER versions AS version, CAST(TotalSteps AS BIGINT) AS total_steps, Calories AS total_calories,
  CAST(VeryActiveMinutes AS BIGINT) AS very_active_minutes, CAST(SedentaryMinutes AS BIGINT) AS sedentary_minutes,
  TotalSteps / 10000 * 50 + (1440 - SedentaryMinutes) / 480 * 50 AS wellness_score,
  kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER versions AS valid_to
FROM compared
WHERE nth = 1 OR now IS DISTINCT FROM before
WINDOW versions AS (PARTITION BY Id, ActivityDate ORDER BY kafka_timestamp, "partition", "offset")
