-- One row per record of every successful answer: array elements with
-- their position, any other JSON value as itself at position 0.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id),
ok AS (SELECT * FROM d WHERE status = 200 AND coalesce(try(json_valid(body)), false))
SELECT response_id, feed, start_date, end_date, CAST(i AS INTEGER) AS ordinal,
       CAST(json_extract(body, '$[' || i || ']') AS VARCHAR) AS record
FROM ok, range(CAST(json_array_length(body) AS BIGINT)) t(i)
WHERE json_type(body) = 'ARRAY'
UNION ALL
SELECT response_id, feed, start_date, end_date, 0, body
FROM ok WHERE json_type(body) <> 'ARRAY'
