-- Per feed and first day, the newest successful answer as received.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id)
SELECT feed, start_date, response_id, end_date, fetched_at, body
FROM d
WHERE status = 200 AND coalesce(try(json_valid(body)), false)
QUALIFY row_number() OVER (PARTITION BY feed, start_date ORDER BY fetched_at DESC, response_id DESC) = 1
