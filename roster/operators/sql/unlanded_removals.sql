-- Products that the service holds for a feed and day more often than the
-- answer chosen for that day carries them (by removal day at UTC+6).
WITH d AS (SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id),
ok AS (SELECT * FROM d WHERE status = 200 AND coalesce(try(json_valid(body)), false)),
days AS (
    SELECT feed, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day,
           response_id, fetched_at
    FROM ok
),
chosen AS (
    SELECT feed, day, arg_max(response_id, (fetched_at, response_id)) AS response_id FROM days GROUP BY feed, day
),
recs AS (
    SELECT response_id, json_extract(body, '$[' || i || ']') AS j
    FROM ok, range(CAST(json_array_length(body) AS BIGINT)) t(i) WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT response_id, CAST(body AS JSON) FROM ok WHERE json_type(body) <> 'ARRAY'
),
ats AS (
    SELECT response_id, CASE WHEN json_type(j, '$.productId') IN ('UBIGINT', 'BIGINT')
                     OR (json_type(j, '$.productId') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.productId'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.productId') AS BIGINT) END AS product_id,
           json_type(j, '$.removedAt') AS at_type, json_extract_string(j, '$.removedAt') AS at_text
    FROM recs WHERE json_type(j) = 'OBJECT'
),
stamped AS (
    SELECT response_id, product_id,
           CASE WHEN at_type = 'VARCHAR' AND regexp_full_match(at_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
                     THEN CAST(TRY_CAST(at_text AS TIMESTAMPTZ) AS TIMESTAMP)
                WHEN at_type = 'VARCHAR' AND regexp_full_match(at_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN TRY_CAST(at_text AS TIMESTAMP)
                WHEN at_type IN ('UBIGINT', 'BIGINT') THEN epoch_ms(TRY_CAST(at_text AS BIGINT)) END AS removed_at
    FROM ats
),
landed AS (
    SELECT c.feed, c.day, s.product_id, count(*) AS landed
    FROM chosen c JOIN stamped s ON s.response_id = c.response_id
    WHERE CAST(s.removed_at + INTERVAL 6 HOUR AS DATE) = c.day
    GROUP BY ALL
),
products AS (
    SELECT feed, removed_on AS day, CASE WHEN json_type(record, '$.productId') IN ('UBIGINT', 'BIGINT')
                     OR (json_type(record, '$.productId') = 'VARCHAR' AND regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT) END AS product_id
    FROM feed_store WHERE json_valid(record)
),
served AS (SELECT feed, day, product_id, count(*) AS served FROM products WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT s.feed, s.day, s.product_id, s.served - coalesce(l.landed, 0) AS missing
FROM served s LEFT JOIN landed l ON s.feed = l.feed AND s.day = l.day AND s.product_id = l.product_id
WHERE s.served > coalesce(l.landed, 0)
