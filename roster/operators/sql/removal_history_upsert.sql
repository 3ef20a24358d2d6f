-- De-duplicated removal history: per feed, product and removal time, the
-- record of the newest successful answer, first by position.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM feed_responses ORDER BY response_id),
ok AS (SELECT * FROM d WHERE status = 200 AND coalesce(try(json_valid(body)), false)),
recs AS (
    SELECT response_id, feed, fetched_at, i AS ordinal, json_extract(body, '$[' || i || ']') AS j
    FROM ok, range(CAST(json_array_length(body) AS BIGINT)) t(i)
    WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT response_id, feed, fetched_at, 0, CAST(body AS JSON) FROM ok WHERE json_type(body) <> 'ARRAY'
),
f AS (
    SELECT *,
           json_type(j, '$.productId') AS pid_type, json_extract_string(j, '$.productId') AS pid,
           json_type(j, '$.removedAt') AS at_type, json_extract_string(j, '$.removedAt') AS at_text
    FROM recs WHERE json_type(j) = 'OBJECT'
),
typed AS (
    SELECT response_id, feed, fetched_at, ordinal, CAST(j AS VARCHAR) AS record,
           CASE WHEN pid_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(pid AS BIGINT)
                WHEN pid_type = 'VARCHAR' AND regexp_full_match(pid, '[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS product_id,
           CASE WHEN at_type = 'VARCHAR' AND regexp_full_match(at_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
                     THEN CAST(TRY_CAST(at_text AS TIMESTAMPTZ) AS TIMESTAMP)
                WHEN at_type = 'VARCHAR' AND regexp_full_match(at_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN TRY_CAST(at_text AS TIMESTAMP)
                WHEN at_type IN ('UBIGINT', 'BIGINT') THEN epoch_ms(TRY_CAST(at_text AS BIGINT)) END AS removed_at
    FROM f
)
SELECT feed, product_id, removed_at, response_id, record
FROM typed
WHERE product_id IS NOT NULL AND removed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, product_id, removed_at
                           ORDER BY fetched_at DESC, response_id DESC, ordinal) = 1
