-- Records and distinct product ids per feed and removed_on of the records the service holds.
WITH r AS (
  SELECT feed, removed_on,
    CASE
      WHEN json_type(record, '$.productId') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(json_extract(record, '$.productId') AS BIGINT)
      WHEN json_type(record, '$.productId') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+')
        THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT)
    END AS product_id
  FROM feed_store
)
SELECT feed, removed_on, count(*) AS records, count(DISTINCT product_id) AS products
FROM r GROUP BY feed, removed_on
