-- uses: clean, sleep_totals
user_days AS (
  SELECT Id, ActivityDate FROM clean UNION ALL SELECT Id, ActivityDate FROM sleep_totals
),
dim_user AS (
  SELECT Id AS user_id, MIN(ActivityDate) AS first_seen_date FROM user_days GROUP BY Id
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
    dayname(d) AS day_name, CAST(isodow(d) AS INTEGER) AS day_of_week, monthname(d) AS month_name,
    CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(MIN(ActivityDate), MAX(ActivityDate), INTERVAL 1 DAY)) AS DATE) AS d
        FROM user_days)
),
fact_daily_activity AS (
  SELECT Id || '_' || CAST(year(ActivityDate) * 10000 + month(ActivityDate) * 100 + day(ActivityDate) AS VARCHAR) AS activity_id,
    Id AS user_id,
    CAST(year(ActivityDate) * 10000 + month(ActivityDate) * 100 + day(ActivityDate) AS INTEGER) AS date_key,
    TotalSteps AS total_steps, TotalDistance AS total_distance, TrackerDistance AS tracker_distance,
    LoggedActivitiesDistance AS logged_activities_distance, VeryActiveDistance AS very_active_distance,
    ModeratelyActiveDistance AS moderately_active_distance, LightActiveDistance AS light_active_distance,
    SedentaryActiveDistance AS sedentary_active_distance, VeryActiveMinutes AS very_active_minutes,
    FairlyActiveMinutes AS fairly_active_minutes, LightlyActiveMinutes AS lightly_active_minutes,
    SedentaryMinutes AS sedentary_minutes, Calories AS calories
  FROM clean
),
fact_sleep AS (
  SELECT Id || '_' || CAST(year(ActivityDate) * 10000 + month(ActivityDate) * 100 + day(ActivityDate) AS VARCHAR) AS sleep_id,
    Id AS user_id,
    CAST(year(ActivityDate) * 10000 + month(ActivityDate) * 100 + day(ActivityDate) AS INTEGER) AS date_key,
    CAST(TotalSleepRecords AS INTEGER) AS total_sleep_records,
    CAST(TotalMinutesAsleep AS INTEGER) AS total_minutes_asleep,
    CAST(TotalTimeInBed AS INTEGER) AS total_time_in_bed
  FROM sleep_totals
),
fact_wellness_kpi AS (
  SELECT a.user_id, a.date_key,
    a.total_steps / 10000 * 50 + COALESCE(s.total_minutes_asleep, 0) / 60 / 8 * 50 AS wellness_score,
    CASE WHEN a.total_steps < 5000 THEN 'Sedentary' WHEN a.total_steps < 10000 THEN 'Active'
         WHEN a.total_steps >= 10000 THEN 'Highly Active' END AS activity_level
  FROM fact_daily_activity a
  LEFT JOIN fact_sleep s ON a.user_id = s.user_id AND a.date_key = s.date_key
),
star_view AS (
  SELECT f.*, u.first_seen_date, d.full_date, d.day_name, d.day_of_week, d.month_name, d.month, d.year, d.is_weekend
  FROM fact_daily_activity f
  LEFT JOIN dim_user u ON f.user_id = u.user_id
  LEFT JOIN dim_date d ON f.date_key = d.date_key
)
