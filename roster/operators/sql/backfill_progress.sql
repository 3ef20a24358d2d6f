-- Per requested range: its days, those that answers fetched since then cover, and when the last of them was.
WITH ok AS (
    SELECT DISTINCT feed, start_date, end_date, fetched_at FROM feed_responses
    WHERE status = 200 AND coalesce(try(json_valid(body)), false)
),
valid AS (
    SELECT * FROM feed_ranges WHERE feed IN ('removed_products', 'removed_small_image') AND start_date <= end_date
),
days AS (
    SELECT range_id, feed, requested_at, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM valid
),
first_cover AS (
    SELECT d.range_id, d.day, min(o.fetched_at) AS fetched_at
    FROM days d LEFT JOIN ok o ON o.feed = d.feed AND d.day BETWEEN o.start_date AND o.end_date AND o.fetched_at >= d.requested_at
    GROUP BY d.range_id, d.day
),
summed AS (
    SELECT range_id, count(*) AS days, count(fetched_at) AS covered_days,
           CASE WHEN count(*) = count(fetched_at) THEN max(fetched_at) END AS completed_at
    FROM first_cover GROUP BY range_id
)
SELECT r.range_id, s.days, s.covered_days, s.completed_at FROM feed_ranges r LEFT JOIN summed s ON s.range_id = r.range_id
