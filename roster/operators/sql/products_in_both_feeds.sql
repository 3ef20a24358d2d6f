-- Day and product pairs present in both removed-product feeds.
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
SELECT DISTINCT a.removed_on, a.product_id
FROM r a JOIN r b ON a.removed_on = b.removed_on AND a.product_id = b.product_id
WHERE a.feed = 'removed_products' AND b.feed = 'removed_small_image'
