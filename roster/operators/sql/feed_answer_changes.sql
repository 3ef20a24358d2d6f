-- Products that exactly one of two successive answers for the same days holds.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id),
ok AS (
    SELECT *, lag(response_id) OVER (PARTITION BY feed, start_date, end_date ORDER BY fetched_at, response_id) AS previous_id
    FROM d WHERE status = 200 AND coalesce(try(json_valid(body)), false)
),
recs AS (
    SELECT response_id, json_extract(body, '$[' || i || ']') AS j
    FROM ok, range(CAST(json_array_length(body) AS BIGINT)) t(i) WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT response_id, CAST(body AS JSON) FROM ok WHERE json_type(body) <> 'ARRAY'
),
p AS (
    SELECT DISTINCT response_id, try_cast(json_extract_string(j, '$.productId') AS BIGINT) AS product_id FROM recs
    WHERE json_type(j, '$.productId') IN ('BIGINT', 'UBIGINT')
       OR (json_type(j, '$.productId') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.productId'), '[0-9]+'))
),
known AS (SELECT * FROM p WHERE product_id IS NOT NULL)
SELECT ok.response_id, k.product_id, ok.previous_id, 'added' AS change
FROM ok JOIN known k ON k.response_id = ok.response_id
WHERE previous_id IS NOT NULL
  AND NOT EXISTS (FROM known o WHERE o.response_id = ok.previous_id AND o.product_id = k.product_id)
UNION ALL
SELECT ok.response_id, k.product_id, ok.previous_id, 'dropped'
FROM ok JOIN known k ON k.response_id = ok.previous_id
WHERE NOT EXISTS (FROM known o WHERE o.response_id = ok.response_id AND o.product_id = k.product_id)
