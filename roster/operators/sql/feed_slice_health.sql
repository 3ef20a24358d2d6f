-- Per feed and requested range: calls, successes, failures, most attempts and the latest outcome.
WITH d AS (
  SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id
), s AS (
  SELECT *, coalesce(status = 200 AND json_valid(body), false) AS ok FROM d
)
SELECT feed, start_date, end_date, count(*) AS calls, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed, max(attempts) AS max_attempts,
       arg_max({'s': status}, (fetched_at, response_id)).s AS last_status,
       arg_max(ok, (fetched_at, response_id)) AS last_ok
FROM s GROUP BY feed, start_date, end_date
