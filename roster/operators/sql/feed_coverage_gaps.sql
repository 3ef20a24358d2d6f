-- Days from 2024-11-01 to 2025-01-31 without a successful landed answer, per feed.
WITH d AS (
  SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id
), cal AS (
  SELECT f.feed, CAST(g.day AS DATE) AS day
  FROM (VALUES ('removed_products'), ('removed_small_image')) f(feed),
       (SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-01-31', INTERVAL 1 DAY)) AS day) g
)
SELECT cal.feed, cal.day FROM cal
WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.feed = cal.feed AND d.status = 200 AND json_valid(d.body)
    AND cal.day BETWEEN d.start_date AND d.end_date)
