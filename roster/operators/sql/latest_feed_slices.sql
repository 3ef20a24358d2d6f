-- Per feed and day, the newest successful landed answer covering that day.
WITH d AS (
  SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id
), days AS (
  SELECT feed, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day,
         response_id, fetched_at
  FROM d WHERE status = 200 AND json_valid(body)
)
SELECT feed, day, arg_max(response_id, (fetched_at, response_id)) AS response_id, max(fetched_at) AS fetched_at
FROM days GROUP BY feed, day
