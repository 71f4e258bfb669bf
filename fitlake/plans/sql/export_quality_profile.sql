WITH texts AS (
  SELECT 'daily_activity' AS table_name, column_name, text
  FROM daily_activity UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
  UNION ALL
  SELECT 'sleep_day', column_name, text
  FROM sleep_day UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
),
numbers AS (
  SELECT *,
    CASE WHEN column_name IN ('Id', 'ActivityDate', 'SleepDay') THEN NULL
         WHEN column_name = 'Calories' OR column_name LIKE '%Distance' THEN TRY_CAST(trim(text) AS DOUBLE)
         WHEN regexp_full_match(trim(text), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(text) AS INTEGER) AS DOUBLE) END AS number
  FROM texts
),
judged AS (
  SELECT *, text IS NOT NULL AND text <> '' AND CASE column_name
    WHEN 'Id' THEN true
    WHEN 'ActivityDate' THEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(text, '%m/%d/%Y') IS NOT NULL
    WHEN 'SleepDay' THEN COALESCE(
      CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
           THEN try_strptime(text, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(text, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL
    ELSE number IS NOT NULL END AS readable
  FROM numbers
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (text IS NULL) AS nulls, count(*) FILTER (text = '') AS empty_texts,
  count(*) FILTER (text <> '' AND NOT readable) AS unreadable, count(*) FILTER (readable) AS readable,
  count(*) FILTER (readable AND (isnan(number) OR isinf(number))) AS not_finite,
  count(*) FILTER (readable AND NOT isnan(number) AND NOT isinf(number) AND number < 0) AS negative,
  count(DISTINCT text) AS distinct_values
FROM judged GROUP BY table_name, column_name
