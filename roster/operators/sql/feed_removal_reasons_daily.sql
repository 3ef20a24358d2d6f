-- Records per feed, day and reason, marking the first day of each reason.
WITH r AS (
    SELECT feed, removed_on, record FROM feed_store UNION ALL SELECT feed, removed_on, record FROM feed_store_later
),
f AS (
    SELECT feed, removed_on,
           CASE WHEN coalesce(try(json_type(record)) = 'OBJECT'
                              AND try(len(json_keys(record)) = len(list_distinct(json_keys(record)))), false)
                 AND json_type(record, '$.reason') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(record, '$.reason') END AS reason
    FROM r
)
SELECT feed, removed_on, reason, count(*) AS records,
       removed_on = min(removed_on) OVER (PARTITION BY feed, reason) AS first_seen
FROM f GROUP BY feed, removed_on, reason
